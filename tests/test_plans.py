"""Physical plans: no Python in the scoring, pruned scans, and no
single-partition window over rollup rows on the large ranking path."""

from __future__ import annotations

from ownerlens.operators.ranking import percentile_ranks
from ownerlens.operators.rollup import owner_company_rollup
from ownerlens.operators.scoring import add_scores
from ownerlens.sources.tables import read_filing_tables


def plan_text(df) -> str:
    """The executed physical plan (after adaptive re-planning, if it ran)."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_scoring_runs_without_python(spark, sf_small):
    t = read_filing_tables(spark, sf_small)
    rollup = owner_company_rollup(t.submission, t.reporting_owner, t.nonderiv_trans).cache()
    scored = add_scores(percentile_ranks(rollup))
    text = plan_text(scored) + plan_text(rollup)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_scans_read_only_needed_columns(spark, sf_small):
    t = read_filing_tables(spark, sf_small)
    text = plan_text(owner_company_rollup(t.submission, t.reporting_owner, t.nonderiv_trans))
    assert "security_title" not in text
    assert "remarks" not in text
    assert "rptowner_city" not in text


def test_large_path_partitions_the_ranking(spark):
    df = spark.range(2000).selectExpr("id", "cast(id % 97 as double) as v").cache()
    ranked = percentile_ranks(df, (("p", "v"),))
    ranked.collect()
    text = plan_text(ranked)
    # Only the tiny per-bucket offsets table may be gathered into one partition.
    assert text.count("SinglePartition") <= 1


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf_small):
    from ownerlens.plans import reports, screening

    for job in (reports.top_records_per_tier, screening.profile_lookup):
        text = plan_text(job(spark, sf_small))
        assert "WindowGroupLimit" in text


def busy_filing(spark, rows: int):
    """Made-up transactions: filing "a" has nearly all of them, null and "b" have a few."""
    return spark.range(rows).selectExpr(
        "case when id % 1000 = 1 then 'b' when id % 1000 = 2 then null else 'a' end as accession_number",
        "cast(id div 2 as string) as nonderiv_trans_sk",
        "'P' as trans_code",
        "'1' as trans_shares",
        "'2' as trans_pricepershare",
        "'02-JAN-2024' as trans_date",
        "'E' as trans_timeliness",
    )


def test_row_level_join_spreads_a_busy_filing(spark):
    from ownerlens.operators.joins import join_transactions

    owners = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "z"), ("c", "z")], "accession_number string, rptownername string")
    trans = busy_filing(spark, 20_000)
    plain = owners.alias("o").join(trans.alias("t"), owners["accession_number"].eqNullSafe(trans["accession_number"]), "left")
    columns = ["o.accession_number", "rptownername", "nonderiv_trans_sk"]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        joined = join_transactions(owners, trans, part_rows=1000)
        tasks = joined.where("accession_number = 'a'").selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
        assert len(tasks) >= 4 and max(t["count"] for t in tasks) < 0.6 * 40_000
        got = joined.select("accession_number", "rptownername", "nonderiv_trans_sk")
        assert got.exceptAll(plain.select(columns)).isEmpty()
        assert plain.select(columns).exceptAll(got).isEmpty()
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_split_the_transactions_of_a_busy_filing(spark):
    from ownerlens.operators.reports import filing_lag, orphan_transactions

    submission = spark.range(3000).selectExpr(
        "case id when 0 then 'a' else 's' || id end as accession_number", "'05-JAN-2024' as filing_date"
    )
    owners = submission.where("accession_number <> 'a'")
    trans = busy_filing(spark, 200_000).repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for report in (filing_lag(trans, submission), orphan_transactions(submission, owners, trans)):
            assert len(report.collect()) >= 199_000
            assert "skew=true" in plan_text(report)
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_screens_rank_the_population_once(spark, sf_small):
    from ownerlens.plans import reports, screening
    from ownerlens.plans.scoring import scores

    def joins(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    once = joins(scores(spark, sf_small))
    assert joins(screening.facet_values(spark, sf_small)) <= once
    assert joins(reports.role_score_distribution(spark, sf_small)) <= once
    # The default screen filters scores that are already written.
    assert joins(screening.default_screen(spark, sf_small)) == 0
    assert joins(screening.screen_metrics(spark, sf_small)) == 0
