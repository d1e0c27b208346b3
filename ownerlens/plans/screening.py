"""Screening jobs: the scores of a tables folder, filtered and summarised.

The screen's parameters default to what an analyst opening the screen sees:
individuals if any exist, every tier and a minimum score of 50.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerlens import workspace
from ownerlens.operators import screening as ops
from ownerlens.operators.choice_metrics import choice_metrics, score_summaries
from ownerlens.operators.saved_screens import ALL_TIERS, Screen, screened_rows
from ownerlens.operators.scoring import best_first
from ownerlens.plans import sqlparts as sql
from ownerlens.plans.scoring import score_filings, scores, tables_key
from ownerlens.schemas import DISPLAY_COLUMNS, KEYS, SCORE_COLUMNS
from ownerlens.sources import csv_io

ENTITY_ONLY = ("Entity",)
TOP_TIERS = ("Tier 1: Very Strong Public Equity Signal", "Tier 2: Strong Public Equity Signal")


def screen_filter(
    spark: SparkSession,
    tables_dir: str,
    owner_types=ENTITY_ONLY,
    tiers=TOP_TIERS,
    min_score: float = 75.0,
) -> DataFrame:
    return ops.screen_filter(scores(spark, tables_dir), owner_types, tiers, min_score)


def default_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default selection over scores that are written first, since it reads them twice."""
    return ops.default_screen(workspace.materialize(scores(spark, tables_dir), "scores"))


def text_search(
    spark: SparkSession, tables_dir: str, name: str = "mc", company: str = "hold", ticker: str = ""
) -> DataFrame:
    return ops.text_search(scores(spark, tables_dir), name, company, ticker)


def display_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.display_projection(default_screen(spark, tables_dir))


def profile_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_labels(default_screen(spark, tables_dir))


def profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_lookup(default_screen(spark, tables_dir))


def profile_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_details(default_screen(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.facet_values(scores(spark, tables_dir))


def screen_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.screen_metrics(default_screen(spark, tables_dir))


def approx_screen_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_screen_metrics(default_screen(spark, tables_dir))


def export_filtered_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the default screen as a CSV folder and return it read back."""
    path = output or workspace.new_run_dir(spark, "exports")
    csv_io.export_filtered_csv(default_screen(spark, tables_dir), path)
    return csv_io.read_scores_csv(spark, path)


def write_scores_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the scores as a CSV folder (replacing it) and return it read back."""
    path = output or f"{workspace.job_dir(spark, 'scores_csv')}/{tables_key(tables_dir)}"
    csv_io.write_scores_csv(scores(spark, tables_dir), path)
    return csv_io.read_scores_csv(spark, path)


def scan_scores_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the scores of a tables folder as CSV (in a folder of its own, so
    a scan never races a concurrent rewrite), then scan that CSV back with the
    declared 22-column schema."""
    path = workspace.new_run_dir(spark, "scores_csv")
    csv_io.write_scores_csv(scores(spark, tables_dir), path)
    return csv_io.read_scores_csv(spark, path)


def screening_session(
    spark: SparkSession,
    tables_dir: str,
    name: str = "mc",
    company: str = "",
    ticker: str = "",
    output: str | None = None,
) -> DataFrame:
    """The screen end to end over the stored scores table.

    Builds (or replaces) the stored scores table, reads it back with its
    declared schema, applies the default selection and the text search,
    exports the kept rows as CSV and their profiles as a table, and returns the
    displayed rows with the summary figures repeated on each row.
    """
    out = output or workspace.new_run_dir(spark, "screening_session")
    stored = score_filings(spark, tables_dir, output=f"{out}/scores", report=False)
    kept = ops.text_search(ops.default_screen(stored), name, company, ticker)
    csv_io.export_filtered_csv(kept.select(*SCORE_COLUMNS), f"{out}/export")
    ops.profile_lookup(kept).write.mode("overwrite").parquet(f"{out}/profiles")
    return ops.with_metrics(best_first(kept)).select(
        *DISPLAY_COLUMNS, "records", "unique_owners", "unique_companies", "top_score"
    )


# Screens of a research desk: people to approach, funds and trusts, and companies to watch.
SAVED_SCREENS = (
    Screen("people", ("Individual",), TOP_TIERS, 70.0),
    Screen("funds", ENTITY_ONLY, min_score=50.0, person="fund|trust"),
    Screen("watch", tiers=(ALL_TIERS[2],), min_score=60.0, company="inc"),
)


def export_screens(scored: DataFrame, screens, path: str) -> None:
    """Write each screen's rows, all score columns, as CSV in the folder ``path``/screen=NAME, best first."""
    rows = screened_rows(scored, screens).select("screen", "position", *SCORE_COLUMNS)
    ordered = rows.repartitionByRange("screen", "position").sortWithinPartitions("screen", "position")
    ordered.drop("position").write.mode("overwrite").partitionBy("screen").options(**csv_io.WRITE_OPTIONS).csv(path)


def saved_screens(spark: SparkSession, tables_dir: str, screens=SAVED_SCREENS) -> DataFrame:
    """The rows that each saved screen keeps, numbered best first."""
    found = screened_rows(scores(spark, tables_dir), screens)
    return found.select("screen", "position", *KEYS, "capacity_signal_score", "capacity_tier")


def screen_choice_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary figures of every choice that the screen offers."""
    return choice_metrics(workspace.materialize(score_summaries(scores(spark, tables_dir)), "score-summaries"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

_SCORES = sql.SCORE_COLUMNS_SQL
_TOP_TIERS_SQL = ", ".join(sql.lit(t) for t in TOP_TIERS)

SCREEN_FILTER_SQL = sql.with_scores(
    f"SELECT {_SCORES} FROM scores WHERE owner_type IN ('Entity') "
    f"AND capacity_tier IN ({_TOP_TIERS_SQL}) AND capacity_signal_score >= 75.0"
)
DEFAULT_SCREEN_SQL = sql.with_scores(f"SELECT {_SCORES} FROM default_screen", sql.DEFAULT_SCREEN_CTE)
TEXT_SEARCH_SQL = sql.with_scores(
    f"SELECT {_SCORES} FROM scores WHERE regexp_matches(person_name, '(?i)mc') "
    "AND regexp_matches(company_name, '(?i)hold')"
)
DISPLAY_PROJECTION_SQL = sql.with_scores(
    f"SELECT {sql.DISPLAY_COLUMNS_SQL} FROM default_screen", sql.DEFAULT_SCREEN_CTE
)
PROFILE_LABELS_SQL = sql.with_scores(
    "SELECT person_name, owner_type, company_name, ticker, "
    "person_name || ' — ' || company_name AS label FROM default_screen",
    sql.DEFAULT_SCREEN_CTE,
)
PROFILE_LOOKUP_SQL = sql.with_scores(
    "SELECT label, ticker, capacity_signal_score, capacity_tier, why_surfaced FROM ("
    "SELECT *, person_name || ' — ' || company_name AS label, row_number() OVER ("
    "PARTITION BY person_name || ' — ' || company_name "
    "ORDER BY capacity_signal_score DESC, ticker) AS rn FROM default_screen) WHERE rn = 1",
    sql.DEFAULT_SCREEN_CTE,
)
PROFILE_DETAILS_SQL = sql.with_scores(
    "SELECT person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier, "
    "role_score, why_surfaced, filing_count, "
    + ", ".join(
        f"'$' || format('{{:,.0f}}', {c}) AS {c}"
        for c in (
            "total_reported_transaction_value", "max_transaction_value",
            "open_market_transaction_value", "grant_award_value", "option_exercise_value",
            "gift_value",
        )
    )
    + " FROM default_screen",
    sql.DEFAULT_SCREEN_CTE,
)
FACET_VALUES_SQL = sql.with_scores(
    "SELECT DISTINCT 'owner_type' AS facet, owner_type AS value FROM scores WHERE owner_type IS NOT NULL "
    "UNION SELECT DISTINCT 'capacity_tier', capacity_tier FROM scores WHERE capacity_tier IS NOT NULL"
)
SCREEN_METRICS_SQL = sql.with_scores(
    "SELECT count(*)::BIGINT AS records, count(DISTINCT person_name)::BIGINT AS unique_owners, "
    "count(DISTINCT company_name)::BIGINT AS unique_companies, max(capacity_signal_score) AS top_score "
    "FROM default_screen",
    sql.DEFAULT_SCREEN_CTE,
)
EXPORT_FILTERED_CSV_SQL = DEFAULT_SCREEN_SQL
WRITE_SCORES_CSV_SQL = sql.with_scores(f"SELECT {_SCORES} FROM scores")
SCAN_SCORES_CSV_SQL = WRITE_SCORES_CSV_SQL
SCREENING_SESSION_SQL = sql.with_scores(
    f"SELECT {sql.DISPLAY_COLUMNS_SQL}, count(*) OVER ()::BIGINT AS records, "
    "(SELECT count(DISTINCT person_name) FROM kept)::BIGINT AS unique_owners, "
    "(SELECT count(DISTINCT company_name) FROM kept)::BIGINT AS unique_companies, "
    "max(capacity_signal_score) OVER () AS top_score FROM kept",
    sql.DEFAULT_SCREEN_CTE,
    "kept AS (SELECT * FROM default_screen WHERE regexp_matches(person_name, '(?i)mc'))",
)

_SCREEN_CONDITIONS = {
    "people": "owner_type = 'Individual' AND capacity_tier[:6] IN ('Tier 1', 'Tier 2') AND capacity_signal_score >= 70",
    "funds": "owner_type = 'Entity' AND capacity_signal_score >= 50 AND regexp_matches(person_name, '(?i)fund|trust')",
    "watch": "capacity_tier[:6] = 'Tier 3' AND capacity_signal_score >= 60 AND regexp_matches(company_name, '(?i)inc')",
}
SAVED_SCREENS_SQL = sql.with_scores(
    " UNION ALL ".join(
        f"SELECT '{name}' AS screen, row_number() OVER (ORDER BY capacity_signal_score DESC, person_name, "
        "company_name, ticker) AS position, person_name, owner_type, company_name, ticker, capacity_signal_score, "
        f"capacity_tier FROM scores WHERE {condition}"
        for name, condition in _SCREEN_CONDITIONS.items()
    )
)
