"""Scores of every quarter from its delivered archives, corrected by later deliveries.

Archives come with the quarter they were delivered for.  Each is loaded once (see
``ownerlens.plans.archives``).  A filing may arrive in several archives of a quarter; the
latest delivery then stands for all of its lines, whichever was loaded first.  A
quarter is scored anew only when it has deliveries that its scores don't know, and
its rows alone are replaced in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ownerlens import workspace
from ownerlens.operators.scoring import score_owner_companies
from ownerlens.plans.archives import ArchiveStore
from ownerlens.plans.history import merge_history
from ownerlens.plans.scoring import tables_key
from ownerlens.schemas import KEYS
from ownerlens.sources import archives as arc
from ownerlens.sources.tables import read_archives
from ownerlens.workspace import materialize

HISTORY_COLUMNS = (
    "quarter", *KEYS, "filing_count", "total_reported_transaction_value", "capacity_signal_score", "capacity_tier",
)
_STORED = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [
        T.StructField("filing_count", T.LongType()),
        T.StructField("total_reported_transaction_value", T.DoubleType()),
        T.StructField("capacity_signal_score", T.DoubleType()),
        T.StructField("capacity_tier", T.StringType()),
        T.StructField("quarter", T.StringType()),
    ]
)
_SCORED = "quarter string, deliveries decimal(38,0), count bigint, scored_at timestamp"


class QuarterHistory:
    """The score history of one store of archives."""

    def __init__(self, store: ArchiveStore):
        self.store, self.spark = store, store.spark
        self.path = f"{store.root}/history"
        self.scored = f"{store.root}/scored_quarters"

    def deliveries(self) -> DataFrame:
        """Loaded archives with their quarter; those without one belong to no population."""
        return self.store.read_ledger().where("status = 'loaded' AND quarter IS NOT NULL").select(
            "path", "quarter", "modification_time"
        )

    def changed_quarters(self) -> list[str]:
        """Quarters with deliveries that their scores in the history don't cover."""
        now = self.deliveries().groupBy("quarter").agg(
            F.sum(F.xxhash64("path", "modification_time").cast("decimal(20,0)")).cast("decimal(38,0)").alias("deliveries"),
            F.count(F.lit(1)).alias("count"),
        )
        try:
            known = self.spark.read.schema(_SCORED).parquet(self.scored)
        except AnalysisException:
            known = self.spark.createDataFrame([], _SCORED)
        latest = known.groupBy("quarter").agg(F.max_by(F.struct("deliveries", "count"), "scored_at").alias("known"))
        changed = now.join(latest, "quarter", "left").where(
            ~F.struct("deliveries", "count").eqNullSafe(F.col("known"))
        )
        self._now = materialize(changed.select("quarter", "deliveries", "count"), "changed-quarters")
        return sorted(r.quarter for r in self._now.select("quarter").collect())

    def latest_lines(self, quarters: list[str]) -> DataFrame:
        """Lines of the quarters' filings, each filing from its latest delivery alone.

        Repeated lines of that delivery stay; lines without a filing are left out.  Filings are
        named by their quarter too, since one may be delivered for several.
        """
        landing = self.store.read_landing().where(F.col("table_name").isin(*arc.TABLES))
        delivered = self.deliveries().where(F.col("quarter").isin(*quarters))
        lines = landing.where("valid AND accession_number IS NOT NULL").join(delivered, "path")
        latest = lines.groupBy("quarter", "accession_number").agg(
            F.max(F.struct("modification_time", "path"))["path"].alias("path")
        )
        # Written out, so that the join can split the lines of a busy filing.
        latest = materialize(latest, "latest-deliveries")
        return lines.join(latest, ["quarter", "accession_number", "path"], "left_semi").withColumn(
            "accession_number", F.concat_ws(" ", "quarter", "accession_number")
        )

    def update(self) -> None:
        """Score the changed quarters, each as its own population, and replace their rows.

        A run stopped before its end leaves a quarter marked as changed.
        """
        quarters = self.changed_quarters()
        if not quarters:
            return
        lines = self.latest_lines(quarters)
        submission, owners, trans = (
            arc.member_table(lines, "submission"),
            arc.member_table(lines, "reporting_owner", "quarter"),
            arc.member_table(lines, "nonderiv_trans"),
        )
        scores = score_owner_companies(submission, owners, trans, by=("quarter",))
        merge_history(scores.select(*HISTORY_COLUMNS), self.path)
        self._now.withColumn("scored_at", F.current_timestamp()).write.mode("append").parquet(self.scored)

    def read(self) -> DataFrame:
        try:
            stored = self.spark.read.schema(_STORED).parquet(self.path)
        except AnalysisException:
            stored = self.spark.createDataFrame([], _STORED)
        return stored.select(*HISTORY_COLUMNS)


def update_score_history(archives: DataFrame, root: str) -> DataFrame:
    """Load new archives (path, content, modification_time, quarter) into ``root`` and return the history."""
    store = ArchiveStore(archives.sparkSession, root)
    store.ingest(archives)
    history = QuarterHistory(store)
    history.update()
    return history.read()


def archive_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every quarter from the archives stored in a folder's table."""
    root = f"{workspace.job_dir(spark, 'quarter_archives')}/{tables_key(tables_dir)}"
    return update_score_history(read_archives(spark, tables_dir, "quarter_archives"), root)
