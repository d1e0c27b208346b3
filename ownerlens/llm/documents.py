"""Reading the text tables that the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.sources.tables import table_path
from ownerlens.workspace import materialize

# Metadata of the column that names each row.  Parquet files keep it, so a table
# that was named once needs no new names when it is read again.
_NAMES_ROWS = {"names_rows": True}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def row_column(docs: DataFrame) -> str | None:
    """The column of ``docs`` that ``with_row_ids`` added, if any; other columns don't count, whatever their name."""
    return next((f.name for f in docs.schema if f.metadata == _NAMES_ROWS), None)


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row, and that column's name, which no other column has.

    The table is written out, so that names stay the same in every use.
    """
    if found := row_column(docs):
        return docs, found
    name, taken = "row_id", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    names = F.monotonically_increasing_id().alias(name, metadata=_NAMES_ROWS)
    return materialize(docs.select("*", names), "document-rows"), name
