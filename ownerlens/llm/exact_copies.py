"""Exact duplicate texts, found in two passes over a Bloom filter.

The first pass counts how often each filter bit is hit; bits hit at least twice
make a filter of possibly repeated hashes.  In the second pass every document is
looked up in that filter: those that miss cannot have a copy and pass straight
through, and only the others are shuffled and grouped by their full digest.

The filter has ``2 ** FILTER_BITS`` bits, so at most ``2 ** (FILTER_BITS - 6)``
words of 64 bits are broadcast (two million rows) however large the corpus is.
A corpus that fills the filter shuffles more digests, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.workspace import materialize

FILTER_BITS = 27

EXACT_COPIES_SQL = r"""
with d as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
    doc_id = min(doc_id) over w as kept, text_sha256
from d window w as (partition by text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with each run of white space written as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def _bits(digest: Column) -> tuple[Column, Column, Column]:
    """The filter word of a digest and the places of its two bits in that word."""
    h = F.xxhash64(digest)
    word = F.shiftrightunsigned(h, 64 - (FILTER_BITS - 6))
    return word, h.bitwiseAND(F.lit(63)), F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(63))


def _one(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def repeated_hash_filter(digests: DataFrame) -> DataFrame:
    """Filter words (word, bits) with the bits that at least two rows hit."""
    word, first, second = _bits(F.col("digest"))
    hits = digests.select(
        F.explode(F.array_distinct(F.array(word * 64 + first, word * 64 + second))).alias("slot")
    )
    twice = hits.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return twice.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(_one(F.col("slot").bitwiseAND(F.lit(63)))).alias("bits")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays for its text.

    Of rows with equal normalised text the one with the smallest id stays, rows
    without an id last; of rows repeated with the same id exactly one is kept.
    Null texts are empty texts, and equal to each other.  An empty table gives no rows.
    Returns ``id_col``, keep_id, group_size, kept and text_sha256.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"),
        ),
        "text-digests",
    )
    word, first, second = _bits(F.col("digest"))
    mask = _one(first).bitwiseOR(_one(second))
    probed = digests.withColumn("word", word).join(
        F.broadcast(repeated_hash_filter(digests)), "word", "left"
    )
    possible = F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False))
    probed = materialize(probed.select("id", "row", "digest", possible.alias("possible")), "probed")
    single = probed.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest",
    )
    # Written out, so that the join below can split the rows of a very common text.
    groups = materialize(
        probed.where("possible")
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .select("digest", "group_size", "first.id", "first.row")
        .withColumnsRenamed({"id": "keep_id", "row": "keep_row"}),
        "copy-groups",
    )
    repeated = (
        probed.where("possible")
        .join(groups, "digest")
        .select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    )
    return single.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each text stays."""
    return exact_copies(read_documents(spark, tables_dir))
