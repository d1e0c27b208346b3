"""CSV sink and source for the scores table.

Spark's CSV writer trims surrounding spaces and escapes quotes with a
backslash by default; both would change names on a round trip.  Scores are
written with quote-doubling and no trimming, and read back with the declared
22-column schema and multi-line records, so text with commas, quotes, tabs,
newlines and surrounding spaces survives, and doubles come back equal in
value.  Tokens such as ``None`` or ``NA`` stay text: only an empty unquoted
field reads as null, and no score column is ever null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerlens.operators.scoring import best_first
from ownerlens.schemas import SCORE_COLUMNS, SCORES, nullable

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_scores_csv(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV folder at ``path`` with the scores, best score first.

    Parts are written in parallel in sorted order; ``single_file`` coalesces
    to one part for small exports a person will download.
    """
    ordered = best_first(scores.select(*SCORE_COLUMNS))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """The scores table from a CSV folder, with the declared schema."""
    return spark.read.schema(nullable(SCORES)).options(**READ_OPTIONS).csv(path)


def export_filtered_csv(screened: DataFrame, path: str, single_file: bool = False) -> None:
    """Export screened rows with all 22 score columns, best score first."""
    write_scores_csv(screened, path, single_file=single_file)
