"""Scores kept up to date from stored per-filing counts and sums, never from old raw rows.

Names, roles, numbers and codes are read from a raw row once, when it arrives.  What scoring needs of it
is added to counts and sums per filing, which are stored by delivery.  They merge by adding up, also when
a filing's rows arrive in several deliveries, so the whole population is scored from tables that
hold about one row per filing and owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ownerlens.operators.ranking import percentile_ranks
from ownerlens.operators.rollup import (
    SUMS,
    companies_per_filing,
    fill_large_sums,
    filings_in_groups,
    owners_per_filing,
    rollup_filings,
    transactions_per_range,
)
from ownerlens.operators.scoring import add_scores
from ownerlens.schemas import SCORE_COLUMNS
from ownerlens.workspace import materialize

_SUMMED = ("n_trans", "n_codes", *SUMS.values())
# Keys, added and maximal columns of each stored table.
PARTS = {
    "owners": ("accession_number string, person_name string, owner_type string", ("owner_rows",), ("role_score",)),
    "companies": ("accession_number string, company_name string, ticker string", ("submission_rows",), ()),
    "transactions": ("accession_number string, range int", _SUMMED, ("max_value",)),
}
_LOG = "delivery string, replaced array<string>"
_TYPES = {"role_score": "bigint", "max_value": "double"} | dict.fromkeys(SUMS.values(), "decimal(38,6)")


def _schema(part: str) -> str:
    keys, summed, greatest = PARTS[part]
    return ", ".join([keys, *[f"{c} {_TYPES.get(c, 'bigint')}" for c in (*summed, *greatest)], "delivery string"])


class ScoreState:
    """Stored counts and sums of all deliveries under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, delivery: str, submission: DataFrame, owners: DataFrame, trans: DataFrame) -> None:
        """Store what a delivery's raw rows add up to; a delivery that is added again is replaced."""
        parts = {
            "owners": owners_per_filing(owners),
            "companies": companies_per_filing(submission),
            "transactions": transactions_per_range(trans),
        }
        for part, rows in parts.items():
            types = {f.name: f.dataType for f in T.StructType.fromDDL(_schema(part)).fields}
            rows = rows.select(*[F.col(c).cast(t).alias(c) for c, t in types.items() if c != "delivery"])
            rows.write.mode("overwrite").parquet(f"{self.root}/{part}/delivery={delivery}")
        self._complete(delivery, [])

    def _complete(self, delivery: str, replaced: list[str]) -> None:
        """Written last: a delivery counts once all its tables are complete."""
        self.spark.createDataFrame([(delivery, replaced)], _LOG).write.mode("append").parquet(f"{self.root}/complete")

    def deliveries(self) -> set[str]:
        """Complete deliveries, less those that ``merge`` has put into one."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/complete").collect()
        except AnalysisException:
            return set()
        return {r.delivery for r in log} - {d for r in log for d in r.replaced}

    def merge(self, deliveries: list[str]) -> None:
        """Store several deliveries as one, which then stands for them."""
        name = f"merged-{uuid.uuid4().hex}"
        for part in PARTS:
            self._merged(part, deliveries).write.parquet(f"{self.root}/{part}/delivery={name}")
        self._complete(name, deliveries)

    def _merged(self, part: str, deliveries: list[str]) -> DataFrame:
        keys, summed, greatest = PARTS[part]
        stored = self.spark.read.schema(_schema(part)).parquet(f"{self.root}/{part}")
        return (
            stored.where(F.col("delivery").isin(*deliveries))
            .groupBy(*[k.split()[0] for k in keys.split(", ")])
            .agg(*[F.sum(c).cast(_TYPES.get(c, "bigint")).alias(c) for c in summed], *[F.max(c).alias(c) for c in greatest])
        )

    def scores(self, deliveries: list[str]) -> DataFrame:
        """The scores table of the population that these deliveries form together."""
        filings = filings_in_groups(self._merged("owners", deliveries), self._merged("companies", deliveries))
        ranged = self._merged("transactions", deliveries)
        ordinary = F.col("range") == 0
        t = ranged.groupBy("accession_number").agg(
            F.sum(F.when(ordinary, 0).otherwise(F.col("n_trans"))).alias("large_values"),
            F.max("max_value").alias("max_value"),
            *[F.sum(F.when(ordinary, F.col(c))).cast("decimal(38,6)").alias(c) for c in SUMS.values()],
            F.sum("n_codes").alias("n_codes"),
        )
        rollup = materialize(rollup_filings(filings, t), "rollup")
        summed = fill_large_sums(rollup, filings, ranged)
        rollup = rollup if summed is rollup else materialize(summed, "rollup")
        return add_scores(percentile_ranks(rollup)).select(*SCORE_COLUMNS)
