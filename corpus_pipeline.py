"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes every stage's
result as Parquet in the shared folder and reads it back for the next one, so a lost executor costs
at most a part of one stage.  Rows are kept or dropped one by one, also where ids repeat or are missing;
the first stage adds a column that names them, whose name no other column has.  An empty table passes
through every stage, and columns besides doc_id, text, lang and source may have any name and type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents, with_row_ids
from ownerlens.llm.exact_copies import exact_copies
from ownerlens.llm.language import identify_languages
from ownerlens.llm.mixing import mixed_documents
from ownerlens.llm.packing import pack_documents
from ownerlens.llm.simhash import near_copies
from ownerlens.workspace import materialize


def _keyed(docs: DataFrame, row: str) -> DataFrame:
    """(key, text) per row; keys order rows by id, those without one last."""
    return docs.select(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", row).alias("key"), "text")


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``dropped``, which are written first so that their size is known."""
    return docs.join(materialize(dropped.select(row), "dropped-documents"), row, "left_anti").select(
        *[f"`{c}`" for c in docs.columns]
    )


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus is meant to hold; null and empty texts are in none."""
    docs, row = with_row_ids(docs)
    return _without(docs, row, identify_languages(docs, row).where("not kept"))


def first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: the smallest id, and one row of those that repeat it.

    Null texts count as empty ones.
    """
    docs, row = with_row_ids(docs)
    return _without(docs, row, exact_copies(_keyed(docs, row), "key").where("not kept").select("key.*"))


def near_copy_heads(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, chosen as for exact ones.

    Texts without a word are near copies of each other.
    """
    docs, row = with_row_ids(docs)
    return _without(docs, row, near_copies(_keyed(docs, row), "key").where("key <> component_id").select("key.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights.

    A null source is a source of its own.  Texts without a word are left out.
    """
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents in token sequences; a text without a word has its end mark only."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("exact copies", first_copies),
    ("near copies", near_copy_heads),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
