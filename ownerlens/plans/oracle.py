"""DuckDB statements stating what each job returns, keyed by job name.

Each statement runs over views named ``submission``, ``reporting_owner`` and
``nonderiv_trans`` on the same Parquet tables the job reads.  Jobs whose
result depends on archive bytes or on estimates (the approximate jobs) have
no statement.
"""

from __future__ import annotations

from ownerlens.plans import history, holdings, reports, scoring, screening
from ownerlens.streaming import filings


def duckdb_sql() -> dict[str, str]:
    return {
        "score_filings": scoring.SCORE_FILINGS_SQL,
        "join_owner_filings": scoring.JOIN_OWNER_FILINGS_SQL,
        "join_transactions": scoring.JOIN_TRANSACTIONS_SQL,
        "owner_company_rollup": scoring.OWNER_COMPANY_ROLLUP_SQL,
        "percentile_ranks": scoring.PERCENTILE_RANKS_SQL,
        "capacity_score": scoring.CAPACITY_SCORE_SQL,
        "capacity_tier": scoring.CAPACITY_TIER_SQL,
        "why_surfaced": scoring.WHY_SURFACED_SQL,
        "entity_adjustment": scoring.ENTITY_ADJUSTMENT_SQL,
        "rank_records": scoring.RANK_RECORDS_SQL,
        "top_records": scoring.TOP_RECORDS_SQL,
        "owner_type_distribution": scoring.OWNER_TYPE_DISTRIBUTION_SQL,
        "tier_distribution": scoring.TIER_DISTRIBUTION_SQL,
        "lenient_number": scoring.LENIENT_NUMBER_SQL,
        "transaction_value": scoring.TRANSACTION_VALUE_SQL,
        "value_buckets": scoring.VALUE_BUCKETS_SQL,
        "transaction_type": scoring.TRANSACTION_TYPE_SQL,
        "title_case_names": scoring.TITLE_CASE_NAMES_SQL,
        "upper_ticker": scoring.UPPER_TICKER_SQL,
        "owner_type": scoring.OWNER_TYPE_SQL,
        "role_score": scoring.ROLE_SCORE_SQL,
        "screen_filter": screening.SCREEN_FILTER_SQL,
        "default_screen": screening.DEFAULT_SCREEN_SQL,
        "text_search": screening.TEXT_SEARCH_SQL,
        "display_projection": screening.DISPLAY_PROJECTION_SQL,
        "profile_labels": screening.PROFILE_LABELS_SQL,
        "profile_lookup": screening.PROFILE_LOOKUP_SQL,
        "profile_details": screening.PROFILE_DETAILS_SQL,
        "facet_values": screening.FACET_VALUES_SQL,
        "screen_metrics": screening.SCREEN_METRICS_SQL,
        "export_filtered_csv": screening.EXPORT_FILTERED_CSV_SQL,
        "write_scores_csv": screening.WRITE_SCORES_CSV_SQL,
        "scan_scores_csv": screening.SCAN_SCORES_CSV_SQL,
        "screening_session": screening.SCREENING_SESSION_SQL,
        "saved_screens": screening.SAVED_SCREENS_SQL,
        "reported_holdings": holdings.REPORTED_HOLDINGS_SQL,
        "filings_without_owner": reports.FILINGS_WITHOUT_OWNER_SQL,
        "orphan_transactions": reports.ORPHAN_TRANSACTIONS_SQL,
        "filings_without_submission": reports.FILINGS_WITHOUT_SUBMISSION_SQL,
        "duplicate_row_report": reports.DUPLICATE_ROW_REPORT_SQL,
        "unparseable_amounts": reports.UNPARSEABLE_AMOUNTS_SQL,
        "filing_fanout": reports.FILING_FANOUT_SQL,
        "transaction_type_summary": reports.TRANSACTION_TYPE_SUMMARY_SQL,
        "company_signal_summary": reports.COMPANY_SIGNAL_SUMMARY_SQL,
        "case_variant_names": reports.CASE_VARIANT_NAMES_SQL,
        "spacing_variant_names": reports.SPACING_VARIANT_NAMES_SQL,
        "amendment_report": reports.AMENDMENT_REPORT_SQL,
        "filing_lag": reports.FILING_LAG_SQL,
        "joint_filing_report": reports.JOINT_FILING_REPORT_SQL,
        "owner_multi_company": reports.OWNER_MULTI_COMPANY_SQL,
        "issuer_identity_variants": reports.ISSUER_IDENTITY_VARIANTS_SQL,
        "score_histogram": reports.SCORE_HISTOGRAM_SQL,
        "tier_by_owner_type": reports.TIER_BY_OWNER_TYPE_SQL,
        "role_score_distribution": reports.ROLE_SCORE_DISTRIBUTION_SQL,
        "top_records_per_tier": reports.TOP_RECORDS_PER_TIER_SQL,
        "upsert_scores_history": history.UPSERT_SCORES_HISTORY_SQL,
        "quarter_score_trend": history.QUARTER_SCORE_TREND_SQL,
        "stream_filing_counts": filings.STREAM_FILING_COUNTS_SQL,
        "stream_filing_values": filings.STREAM_FILING_VALUES_SQL,
        "stream_late_acceptances": filings.STREAM_LATE_ACCEPTANCES_SQL,
        "stream_scores_refresh": filings.STREAM_SCORES_REFRESH_SQL,
    }
