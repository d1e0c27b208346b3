"""Comparing delivered archives with the filing tables of the same quarter, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens import workspace
from ownerlens.plans.archive_history import QuarterHistory
from ownerlens.plans.archives import ArchiveStore
from ownerlens.plans.history import quarter_of
from ownerlens.plans.scoring import tables_key
from ownerlens.sources import archives as arc
from ownerlens.sources.tables import FilingTables, read_archives, read_filing_tables
from ownerlens.sources.tsv_archive import NULL_TOKENS
from ownerlens.workspace import materialize

# Fields that make two rows equal, per table.
COMPARED = {
    "submission": ("accession_number", "issuername", "issuertradingsymbol"),
    "reporting_owner": ("accession_number", "rptownercik", "rptownername"),
    "nonderiv_trans": ("accession_number", "nonderiv_trans_sk", "trans_code", "trans_shares", "trans_pricepershare"),
}
TABLES_SOURCE = "tables"


def _compared(rows: DataFrame, table: str) -> DataFrame:
    """(quarter, source, member, fields): the compared fields as text, with null tokens as nulls."""
    text = [F.col(c).cast("string") for c in COMPARED[table]]
    fields = F.array(*[F.when(~t.isin(*NULL_TOKENS), t) for t in text])
    return rows.select("quarter", "source", F.lit(arc.MEMBERS[table]).alias("member"), fields.alias("fields"))


def _table_rows(tables: FilingTables) -> DataFrame:
    """Rows of the tables in the quarter of their filing; those without a valid date are left out."""
    dated = tables.submission.select("accession_number", quarter_of(F.col("filing_date")).alias("quarter"))
    # Written out, so that the joins can split the rows of a busy filing.
    dated = materialize(
        dated.where("quarter IS NOT NULL").groupBy("accession_number").agg(F.min("quarter").alias("quarter")),
        "filing-quarters",
    )
    found = None
    for table in COMPARED:
        rows = getattr(tables, table).join(dated, "accession_number").withColumn("source", F.lit(TABLES_SOURCE))
        rows = _compared(rows, table)
        found = rows if found is None else found.unionByName(rows)
    return found


class Reconciliation:
    """Both sides' rows with how often they occur and whether the other side has an equal one.

    Rows move once, to where their equals are; there they are counted and matched.  Only unmatched rows keep their fields.
    """

    def __init__(self, store: ArchiveStore, tables: FilingTables):
        self.spark = store.spark
        delivered = QuarterHistory(store).deliveries().withColumnRenamed("path", "source")
        self.archives = materialize(delivered.select("quarter", "source"), "counted-archives")
        landing = store.read_landing().withColumnRenamed("path", "source").join(self.archives, "source")
        rows = _table_rows(tables).join(self.archives.select("quarter").distinct(), "quarter", "left_semi")
        for table in COMPARED:
            rows = rows.unionByName(_compared(landing.where(F.col("table_name") == table), table))
        row = ["quarter", "member", "fields"]
        # Within an array, nulls are equal.
        counted = rows.repartition(*row).groupBy(*row, "source").agg(F.count(F.lit(1)).alias("rows"))
        of_tables = F.col("source") == TABLES_SOURCE
        has = lambda side: F.bool_or(side).over(Window.partitionBy(*row))
        matched = counted.withColumn("matched", has(of_tables) & has(~of_tables))
        self.rows = materialize(
            matched.select("quarter", "source", "member", F.when(~F.col("matched"), F.col("fields")).alias("fields"), "rows", "matched"),
            "matched-rows",
        )

    def summary(self) -> DataFrame:
        """(quarter, source, member, rows, unmatched), also for members without a row."""
        sources = self.archives.unionByName(
            self.archives.select("quarter").distinct().withColumn("source", F.lit(TABLES_SOURCE))
        )
        expected = sources.withColumn("member", F.explode(F.array(*map(F.lit, arc.MEMBERS.values()))))
        key = ["quarter", "source", "member"]
        counts = self.rows.groupBy(*key).agg(
            F.sum("rows").alias("rows"), F.sum(F.when(~F.col("matched"), F.col("rows"))).alias("unmatched")
        )
        none = F.lit(0).cast("long")
        return expected.join(counts, key, "left").select(
            *key, F.coalesce("rows", none).alias("rows"), F.coalesce("unmatched", none).alias("unmatched")
        )

    def write_unmatched(self, path: str) -> None:
        """The rows that only one side has, with their source, fields and number of repeats."""
        self.rows.where("not matched").drop("matched").write.mode("overwrite").partitionBy("quarter").parquet(path)


def archive_member_reconciliation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How many rows each usable archive and the tables have, and how many the other side lacks.

    An archive's row is matched by an equal one in its quarter's table, a table's row by an equal one in any
    archive of the quarter.  The unmatched rows are written to ``output``.
    """
    root = f"{workspace.job_dir(spark, 'quarter_archives')}/{tables_key(tables_dir)}"
    store = ArchiveStore(spark, root)
    store.ingest(read_archives(spark, tables_dir, "quarter_archives"))
    found = Reconciliation(store, read_filing_tables(spark, tables_dir))
    found.write_unmatched(output or f"{root}/unmatched")
    return found.summary()
