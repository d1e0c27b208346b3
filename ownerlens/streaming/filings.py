"""Structured Streaming jobs over arriving filing rows.

Every job reads a filing table as a file stream, keeps its state and
progress in a checkpoint under the shared folder, and writes each micro-batch
with ``foreachBatch`` into a folder named by the batch id.  A restarted query
re-runs an unfinished batch under the same id, so its output folder is simply
overwritten: rows are neither lost nor counted twice.

* ``stream_filing_counts`` - filings per accepted UTC date and form type.  No
  watermark: late rows, however late, update their own date.  The state holds
  one row per (date, form type), a bounded set, so complete mode rewrites a
  small table each batch.
* ``stream_filing_values`` - running transaction count, exact total and
  maximum per filing.  Update mode writes only the filings a batch changed;
  the current table is the latest update of each filing.
* ``stream_late_acceptances`` - filings accepted on a later UTC date than
  their stated filing date, each emitted once (streaming deduplication on the
  accession; only late filings enter the state).
* ``stream_scores_refresh`` - adds new rows of all three tables to stored counts
  and sums per filing and, in the same batch, scores the whole population seen
  so far from those, publishing each complete scores version by appending it to a
  publication log.  No raw row is read twice.  As every refresh ranks the whole
  population, a batch takes all files that have arrived, however many are waiting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ownerlens import workspace
from ownerlens.functions.numbers import exact, total_of_ranges, transaction_value, value_range
from ownerlens.operators.reports import parse_filing_date
from ownerlens.operators.score_state import ScoreState
from ownerlens.operators.scoring import write_scores_table
from ownerlens.plans import sqlparts as sql
from ownerlens.plans.scoring import tables_key
from ownerlens.schemas import SCORES, TABLE_SCHEMAS, nullable

# Stored batches are merged into one when there are this many.
MERGED_BATCHES = 64

MICROS_PER_DAY = 86_400_000_000


def stream_path(tables_dir: str, name: str) -> str:
    """A glob matching exactly ``<name>.parquet`` (a file or a folder), which
    the streaming file source accepts in both cases."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = 16) -> DataFrame:
    """Rows of a table as its files arrive, ``max_files`` at a time or, if None, all that are there."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(tables_dir, name))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, mode: str, sink, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{workspace.job_dir(spark, 'streams')}/{job}/{tables_key(tables_dir)}"


def _read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], full)


# ---------------------------------------------------------------------------


def filing_counts(submission: DataFrame) -> DataFrame:
    return submission.groupBy(
        utc_date(F.col("accepted_at")).alias("accepted_date"), "document_type"
    ).agg(F.count(F.lit(1)).alias("filings"))


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("accepted_date", T.DateType()),
        T.StructField("document_type", T.StringType()),
        T.StructField("filings", T.LongType()),
    ]
)


def stream_filing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _state_dir(spark, "filing_counts", tables_dir)
    out = f"{root}/out"
    _run(filing_counts(read_stream(spark, tables_dir, "submission")), "complete", _batch_writer(out), f"{root}/checkpoint")
    batches = _read_batches(spark, out, COUNTS_SCHEMA)
    latest = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == latest).select(*COUNTS_SCHEMA.fieldNames())


def filing_values(trans: DataFrame) -> DataFrame:
    """Counts, exact sums and maxima per filing and range of value sizes (almost always one)."""
    v = transaction_value("trans_shares", "trans_pricepershare")
    valued = trans.select("accession_number", v.alias("v")).withColumn("range", value_range(F.col("v")))
    return valued.groupBy("accession_number", "range").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(exact("v", F.col("range"))).alias("part"),
        F.max("v").alias("max_value"),
    )


VALUES_SCHEMA = T.StructType(
    [
        T.StructField("accession_number", T.StringType()),
        T.StructField("range", T.IntegerType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("part", T.DecimalType(38, 6)),
        T.StructField("max_value", T.DoubleType()),
    ]
)


def stream_filing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _state_dir(spark, "filing_value_ranges", tables_dir)
    out = f"{root}/out"
    _run(filing_values(read_stream(spark, tables_dir, "nonderiv_trans")), "update", _batch_writer(out), f"{root}/checkpoint")
    updates = _read_batches(spark, out, VALUES_SCHEMA)
    latest = updates.groupBy("accession_number", "range").agg(
        F.max_by(F.struct("transactions", "part", "max_value"), "batch_id").alias("s")
    )
    return latest.groupBy("accession_number").agg(
        F.sum("s.transactions").alias("transactions"),
        total_of_ranges(F.collect_list(F.struct("range", F.col("s.part").alias("part")))).alias("total_value"),
        F.max("s.max_value").alias("max_value"),
    )


def late_acceptances(submission: DataFrame) -> DataFrame:
    filed = parse_filing_date(F.col("filing_date"))
    accepted = utc_date(F.col("accepted_at"))
    late = submission.select(
        "accession_number",
        "filing_date",
        "accepted_at",
        F.datediff(accepted, filed).cast("long").alias("days_late"),
    ).where(F.col("days_late") > 0)
    return late.dropDuplicates(["accession_number"])


LATE_SCHEMA = T.StructType(
    [
        T.StructField("accession_number", T.StringType()),
        T.StructField("filing_date", T.StringType()),
        T.StructField("accepted_at", T.TimestampType()),
        T.StructField("days_late", T.LongType()),
    ]
)


def stream_late_acceptances(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _state_dir(spark, "late_acceptances", tables_dir)
    out = f"{root}/out"
    _run(late_acceptances(read_stream(spark, tables_dir, "submission")), "append", _batch_writer(out), f"{root}/checkpoint")
    return _read_batches(spark, out, LATE_SCHEMA).select(*LATE_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------

FILING_TABLES = ("submission", "reporting_owner", "nonderiv_trans")


def _union_columns() -> list[T.StructField]:
    seen: dict[str, T.StructField] = {}
    for t in FILING_TABLES:
        for f in TABLE_SCHEMAS[t].fields:
            seen.setdefault(f.name, f)
    return list(seen.values())


def tagged_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three filing streams as one, each row tagged with its table."""
    cols = _union_columns()
    out = None
    for t in FILING_TABLES:
        s = read_stream(spark, tables_dir, t, max_files=None)
        present = set(s.columns)
        s = s.select(
            F.lit(t).alias("table_name"),
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in cols
            ],
        )
        out = s if out is None else out.unionByName(s)
    return out


class ScoresRefresher:
    """foreachBatch sink: add the batch to the stored counts and sums, score from those, publish.

    A batch that is delivered again after a stop replaces what it had stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = ScoreState(spark, f"{root}/state")
        self.versions = f"{root}/scores"
        self.log = f"{root}/published"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables = [
            batch.where(F.col("table_name") == t).select(*TABLE_SCHEMAS[t].fieldNames()) for t in FILING_TABLES
        ]
        self.state.add(str(batch_id), *tables)
        earlier = sorted(self.state.deliveries() - {str(batch_id)})
        if len(earlier) >= MERGED_BATCHES:
            self.state.merge(earlier)
        version = f"{self.versions}/{batch_id}-{uuid.uuid4().hex}"
        write_scores_table(self.state.scores(sorted(self.state.deliveries())), version)
        self.spark.createDataFrame(
            [(batch_id, version)], "batch_id bigint, version string"
        ).write.mode("append").parquet(self.log)

    def latest(self) -> DataFrame:
        log = self.spark.read.schema("batch_id bigint, version string").parquet(self.log)
        row = log.orderBy(F.col("batch_id").desc(), F.col("version").desc()).first()
        return self.spark.read.schema(nullable(SCORES)).parquet(row["version"])


def stream_scores_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _state_dir(spark, "score_state", tables_dir)
    refresher = ScoresRefresher(spark, root)
    _run(tagged_stream(spark, tables_dir), "append", refresher, f"{root}/checkpoint")
    return refresher.latest()


# ---------------------------------------------------------------------------
# DuckDB statements of the batch results the streams converge to.

STREAM_FILING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', accepted_at) AS DATE) AS accepted_date, document_type,
       count(*)::BIGINT AS filings
FROM submission GROUP BY 1, 2
"""

STREAM_FILING_VALUES_SQL = f"""
SELECT accession_number, count(*)::BIGINT AS transactions,
       {sql.exact_sum('v')} AS total_value, max(v) AS max_value
FROM (SELECT accession_number, {sql.value('trans_shares', 'trans_pricepershare')} AS v FROM nonderiv_trans)
GROUP BY accession_number
"""

STREAM_LATE_ACCEPTANCES_SQL = """
SELECT accession_number, any_value(filing_date) AS filing_date, any_value(accepted_at) AS accepted_at,
       any_value(days_late)::BIGINT AS days_late
FROM (
  SELECT accession_number, filing_date, accepted_at,
         date_diff('day', try_strptime(filing_date, '%d-%b-%Y')::DATE,
                   CAST(timezone('UTC', accepted_at) AS DATE)) AS days_late
  FROM submission
  WHERE regexp_matches(filing_date, '^[0-9]{2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{4}$')
)
WHERE days_late > 0
GROUP BY accession_number
"""

STREAM_SCORES_REFRESH_SQL = sql.with_scores(f"SELECT {sql.SCORE_COLUMNS_SQL} FROM scores")
