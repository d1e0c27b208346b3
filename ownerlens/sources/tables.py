"""Readers for the filing tables stored as Parquet.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Tables are read with their declared schema, so nothing is
inferred, and the required columns are checked against the stored schema
first so a missing column fails with a clear message instead of reading as
nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.schemas import (
    FILING_ARCHIVES,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
)


class MissingColumnError(ValueError):
    """A table lacks a column the job needs."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(df, name: str, required: tuple[str, ...]) -> None:
    """Raise when a required column is absent from ``df`` (or a schema)."""
    schema = df if isinstance(df, T.StructType) else df.schema
    present = {f.name.lower() for f in schema.fields}
    absent = [c for c in required if c.lower() not in present]
    if absent:
        raise MissingColumnError(f"table {name!r} lacks required column(s): {', '.join(absent)}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One filing table with its declared column types, after checking columns.

    Declared columns the table does not store are left out; the required ones
    must be present.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    check_columns(schema, name, REQUIRED_COLUMNS.get(name, ()))
    stored = spark.read.schema(schema).parquet(path)
    stored_names = {f.name for f in schema.fields}
    return stored.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in TABLE_SCHEMAS[name].fields
            if f.name in stored_names
        ]
    )


@dataclass(frozen=True)
class FilingTables:
    """The three raw filing tables."""

    submission: DataFrame
    reporting_owner: DataFrame
    nonderiv_trans: DataFrame


def read_filing_tables(spark: SparkSession, tables_dir: str) -> FilingTables:
    return FilingTables(
        submission=read_table(spark, tables_dir, "submission"),
        reporting_owner=read_table(spark, tables_dir, "reporting_owner"),
        nonderiv_trans=read_table(spark, tables_dir, "nonderiv_trans"),
    )


def read_archives(spark: SparkSession, tables_dir: str, name: str = "filing_archives") -> DataFrame:
    """The delivered archive files: path, modification time, length, bytes, and quarter if stored."""
    stored = spark.read.parquet(table_path(tables_dir, name))
    check_columns(stored, name, ("path", "content"))
    quarter = ["quarter"] if "quarter" in stored.columns else []
    return stored.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILING_ARCHIVES.fields], *quarter
    )


# A quarter in a path, such as 2026Q1, 2026q1 or 2026-q1.
QUARTER_IN_PATH = r"([0-9]{4})[-_]?[qQ]([1-4])(?![0-9])"


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ZIP files below a folder in storage, in the same shape as the table.

    ``quarter`` is the last one named in a file's path, null without any.  Each file is one row, so
    parallelism comes from the number of archives.  Spark reads files of up to 2 GiB this way.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(folder)
    )
    named = F.element_at(F.regexp_extract_all("path", F.lit(QUARTER_IN_PATH), F.lit(0)), -1)
    quarter = F.regexp_replace(F.upper(named), "[-_]", "")
    found = F.size(F.regexp_extract_all("path", F.lit(QUARTER_IN_PATH), F.lit(0))) > 0
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content",
        F.when(found, quarter).alias("quarter"),
    )
