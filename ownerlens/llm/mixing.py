"""Mixing sources to target weights by capped water-filling.

The mix holds ``SHARE`` times the words of all documents, dealt to the sources by
weight.  A source whose share exceeds ``EPOCHS`` times its own words is held there, and
what it leaves is dealt again among the others, until none is above its cap.

A source then takes every document as often as its target holds its words in
full.  The rest of the target is a stretch of the source's documents in a seeded
order: those inside are taken once more, and the one at its end in part.  Each
source so meets its target to the word, and at most one document of it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents, with_row_ids
from ownerlens.llm.ordering import numbered
from ownerlens.workspace import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
EPOCHS = 2
SEED = 20
# Parts of a source's seeded order; only the part where the stretch ends is sorted.
PARTS = 4096


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with the words each should give (target).

    Sources are weighed 5, 2, 1, 5, ... in the order of their code points, null last.
    """
    placed = numbered(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("position") % len(WEIGHTS) + 1).cast("int"))
    weighed = materialize(
        placed.select("source", "source_size", weight.alias("weight")), "weighed-sources"
    )
    cap = F.col("source_size") * EPOCHS
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = weighed.agg(
            F.count(F.when(full, 1)).alias("held"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("open"),
        ).first()
        if row.held == held or not row.open:
            break
        held = row.held
        level = max(level, (SHARE * total - row.taken) / row.open)
    target = F.least(cap.cast("double"), F.col("weight") * F.lit(level))
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None
) -> DataFrame:
    """How many words of each document the mix takes.

    Size counts the words of a text (none in a null one).  Null sources count as one source.
    Returns ``id_col``, size, source_size, target (of the source) and taken (repeats
    counted, at most EPOCHS times the size).  Repeated rows are documents of their own.
    The same rows give the same mix on every run.  With ``row_col``, which names each row, that
    column is returned instead of ``id_col``.
    """
    # Rows without an id are drawn by their text, so that they spread over the parts.
    unnamed = F.when(F.col(id_col).isNull(), F.col(text_col))
    sizes = docs.select(
        F.col(row_col or id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), F.col(id_col), unnamed).alias("draw"),
    )
    sizes = materialize(sizes.withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")), "document-sizes")
    parts = materialize(
        sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "source-parts"
    )
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = materialize(source_targets(sources), "source-targets")

    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.select("*", whole.alias("whole"), (words - whole * F.col("source_size")).alias("rest"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = parts.withColumn("before", before)
    plan = materialize(
        parts.join(targets, same(parts, targets)).select(
            targets["source"], "part", "part_size", "before", "source_size", "target", "whole", "rest"
        ),
        "mixing-plan",
    )
    dealt = sizes.join(plan, same(sizes, plan) & (sizes["part"] == plan["part"])).select(
        "id", "size", "draw", plan["source"], "part_size", "before", "source_size", "target", "whole", "rest"
    )
    left = F.col("rest") - F.col("before")
    ends_here = (left > 0) & (left < F.col("part_size"))
    taken = F.col("whole") * F.col("size")
    columns = ["id", "size", "source_size", "target"]
    clear = dealt.where(~ends_here).select(
        *columns, (taken + F.when(left > 0, F.col("size")).otherwise(0)).alias("taken")
    )
    order = Window.partitionBy("source").orderBy("draw", "id", "size")
    earlier = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cut = dealt.where(ends_here).withColumn("earlier", earlier).select(
        *columns,
        (taken + F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("earlier")))).alias("taken"),
    )
    return clear.unionByName(cut).withColumnRenamed("id", row_col or id_col)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: one row for each time a document is taken, with its own columns.

    The document that a source takes in part gives its first words in that row.  Rows that
    repeat a doc_id or have none are documents of their own; null and empty texts have no words
    to take.  Columns may have any name.
    """
    named, row = with_row_ids(docs)
    taken = mix_sources(named, row_col=row).where("taken > 0").select(F.col(row).alias("row"), "size", "taken")
    taken = materialize(taken, "taken-documents")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    # One column holds the document's own, so that none can clash with those added here.
    columns = [c for c in docs.columns if c != row]
    whole = named.select(F.col(row).alias("row"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    rows = whole.join(taken, "row").withColumn("time", F.explode(F.sequence(F.lit(1), times)))
    words = (F.col("taken") - (F.col("time") - 1) * F.col("size")).cast("int")
    text = F.col("doc")["text"]
    part = F.array_join(F.slice(F.split(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), " "), 1, words), " ")
    taken_text = F.when(words < F.col("size"), part).otherwise(text)
    return rows.select(*[(taken_text if c == "text" else F.col("doc")[c]).alias(c) for c in columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(read_documents(spark, tables_dir))
