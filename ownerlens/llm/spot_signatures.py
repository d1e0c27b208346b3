"""Fingerprints of texts from the content words that follow common words.

Every common word ("the", "of", ...) marks a spot in the text, and the next two content words
after it form a signature.  The set of a text's signatures changes little when parts of the text do.  Sets are compared by their Jaccard likeness;
sets whose lengths alone rule out the likeness asked for are not intersected.

``similar_texts`` finds all similar texts of a corpus.  Distinct sets meet in an index over their
rarest signatures, kept apart by length: two sets that are alike enough share one of these, as
no more than the rest of either set can be missing from the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.components import connected_components
from ownerlens.llm.documents import read_documents
from ownerlens.llm.ordering import numbered
from ownerlens.workspace import materialize

# Function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to a in is it that for on with as was by are be this from at or an which "
    "de la le et les des en un du une que est pour qui dans par sur pas au plus avec "
    "der die und den von zu das mit sich dem auf für ist im nicht ein eine als auch "
    "el y los se del las por con no su para es al lo como"
).split()

RARE = 8
# Jaccard likeness from which texts count as similar.
LEAST = 0.5
_MARK = "\u0001"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also when ``use`` names it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column) -> Column:
    """The set of signature hashes of a text, sorted.

    One content word in RARE, chosen by its hash, marks a spot too, for lists and junk.  A text without
    any spot has a signature at every word; one without words is a single signature of its own.  A null
    text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.trim(F.regexp_replace(F.lower(text), r"\P{L}+", " "))
    marked = F.regexp_replace(words, rf"(?<![^ ])(?:{'|'.join(COMMON_WORDS)})(?: |$)", _MARK)

    chain = lambda plain, i: F.xxhash64(F.get(plain, i), F.get(plain, i + 1))

    def chains(marked: Column) -> Column:
        spots, plain = F.split(marked, " "), F.split(F.translate(marked, _MARK, ""), " ")
        return _once(F.struct(spots.alias("spots"), plain.alias("plain")), lambda s: _once(
            F.array_compact(F.transform(s.spots, lambda w, i: F.when(
                F.startswith(w, F.lit(_MARK)) | (F.pmod(F.xxhash64(F.get(s.plain, i)), F.lit(RARE)) == 0), chain(s.plain, i)
            ))),
            lambda found: F.when(F.size(found) > 0, found).otherwise(F.transform(s.plain, lambda w, i: chain(s.plain, i))),
        ))

    found = _once(marked, lambda m: F.when(m == "", F.array(F.xxhash64(text))).otherwise(chains(m)))
    return F.sort_array(F.array_distinct(found))


def fingerprint(found: Column) -> Column:
    """32 hex digits that name a sorted signature set."""
    half = lambda seed: F.lpad(F.hex(F.xxhash64(F.lit(seed), found)), 16, "0")
    return F.lower(F.concat(half(1), half(2)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets; 0 where it cannot reach ``least``.

    The shorter set's length over the longer one's bounds the likeness, so sets of
    too different lengths are not intersected.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    share = _once(F.size(F.array_intersect(a, b)), lambda common: common / (short + long - common))
    return F.when(short < long * least, 0.0).otherwise(share)


def rare_signatures(sets: DataFrame, least: float) -> DataFrame:
    """Index entries (part, signature, node, size, left, home) of the sets (node, found).

    A set has entries for its rarest signatures, as many as it takes to share one with every set that
    is alike enough; ``left`` counts the signatures from this one on, by rarity.  Sets of a part have
    similar lengths.  Each set is at home in one part and a guest in the next, where the longer sets are
    that it can still be like.
    """
    entries = sets.select("node", F.size("found").alias("size"), F.explode("found").alias("signature"))
    shared = entries.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written out, so that the join can split the rows of a very common signature.
    shared = materialize(shared, "shared-signatures")
    ranked = entries.join(shared, "signature").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("ranked")
    )
    # Signatures of one set only are the rarest, and cannot be shared.
    needed = F.ceil(F.col("size") * least - 1e-9)
    rare = F.slice("ranked", 1, F.greatest(F.lit(0), F.size("ranked") - needed + 1).cast("int"))
    part = F.floor(F.log("size") / (1e-9 - math.log(least)))
    entries = ranked.select("node", "size", F.size("ranked").alias("n"), part.alias("own"), F.posexplode(rare).alias("at", "entry"))
    places = F.array(
        F.struct(F.col("own").alias("part"), F.lit(True).alias("home")),
        F.struct((F.col("own") + 1).alias("part"), F.lit(False).alias("home")),
    )
    return entries.select(
        "node", "size", (F.col("n") - F.col("at")).alias("left"), "entry.signature", F.inline(places)
    )


def _can_be_alike(a: str, b: str, least: float) -> Column:
    """Whether two entries of a signature leave room for the likeness, by lengths and by what follows."""
    size = lambda of: F.col(f"{of}.size")
    return (
        (F.least(size(a), size(b)) >= F.greatest(size(a), size(b)) * least - 1e-9)
        & (F.least(F.col(f"{a}.left"), F.col(f"{b}.left")) * (1 + least) >= (size(a) + size(b)) * least - 1e-9)
    )


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect all distinct sets (node, found) with a likeness of ``least`` or more.

    Every set is first compared with one other set of each index entry.  Only sets that this leaves
    unconnected are then compared with each other, so a large group of similar sets does not
    yield all its pairs.
    """
    index = materialize(rare_signatures(sets, least), "rare-signatures")
    key = ["part", "signature"]
    entry = F.struct("node", "size", "left", "home")

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(_can_be_alike("x", "y", least)).select(
            F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
        ).where("a <> b").distinct()
        side = lambda end: sets.select(F.col("node").alias(end), F.col("found").alias(f"found_{end}"))
        near = likeness(F.col("found_a"), F.col("found_b"), least) >= least
        return materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b"), "similar-sets")

    heads = materialize(index.where("home").groupBy(key).agg(F.min(entry).alias("y")), "index-heads")
    links = alike(index.select(*key, entry.alias("x")).join(heads, key))
    groups = connected_components(links)
    grouped = index.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = materialize(grouped.groupBy(*key, "component").agg(F.collect_list(entry).alias("entries")), "grouped-entries")
    other = grouped.select(*key, F.col("component").alias("other"), F.col("entries").alias("others"))
    met = grouped.join(other, key).where("component < other")
    met = met.select(F.explode("entries").alias("x"), "others").select("x", F.explode("others").alias("y"))
    return links.unionByName(alike(met.where("x.home or y.home")))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """(id, class_id) per document: the smallest id among the texts that likenesses of ``least`` or more lead to.

    ``least`` is above 0.  Null texts are empty.  Rows without an id get the class of their text; an empty table gives no rows.
    """
    marked = docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("found"))
    marked = materialize(marked.withColumn("name", fingerprint(F.col("found"))), "spot-signatures")
    sets = marked.groupBy("name").agg(F.min("id").alias("first"), F.first("found").alias("found"))
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "signature-sets")
    groups = connected_components(similar_sets(sets, least))
    named = sets.join(groups, "node", "left").select("name", "first", F.coalesce("component", "node").alias("component"))
    named = materialize(named, "named-sets")
    smallest = named.groupBy("component").agg(F.min("first").alias("class_id"))
    # Written out, so that the last join can split the rows of a very common set.
    named = materialize(named.join(smallest, "component").select("name", "class_id"), "set-classes")
    return marked.join(named, "name").select(F.col("id").alias(id_col), "class_id")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, found, next_text, next_found) with the next document by descending id, the first after the last.

    The ids are cut into as many stretches as the session has shuffle partitions.  Each text moves to
    its stretch once, and the first of a stretch also to the one before it, whose last text it follows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = numbered(docs.select(F.col(id_col).alias("id")), F.col("id").desc_nulls_last())
    each = max(1, -(-placed.count() // parts))
    # One id per shuffle partition.
    heads = [r.id for r in placed.where((F.col("position") % each == 0) & F.col("id").isNotNull()).sort("position").collect()]
    last = max(len(heads), 1)
    kind = docs.schema[id_col].dataType
    heads = F.array(*[F.lit(h) for h in heads]).cast(f"array<{kind.simpleString()}>")
    own = F.when(F.col("id").isNull(), last).otherwise(F.size(F.filter(heads, lambda h: h >= F.col("id"))))
    earlier = F.when(own == 1, last).otherwise(own - 1)
    stay = F.struct(own.alias("stretch"), F.lit(False).alias("guest"))
    visit = F.struct(earlier.alias("stretch"), F.lit(True).alias("guest"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    moved = texts.withColumn(
        "at", F.explode(F.when(F.array_contains(heads, F.col("id")), F.array(stay, visit)).otherwise(F.array(stay)))
    ).select("id", "text", "at.stretch", "at.guest")
    order = Window.partitionBy("stretch").orderBy("guest", F.col("id").desc_nulls_last())
    following = moved.repartition(parts, "stretch").withColumn("found", signatures(F.col("text"))).withColumns(
        {"next_text": F.lead("text").over(order), "next_found": F.lead("found").over(order)}
    )
    return following.where("not guest").drop("stretch", "guest")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and how it holds when the text's last third is replaced.

    The edited text ends in the first characters of the next document by descending id.  near_edited and
    near_next are the likeness of a document's signatures to those of its edited text and of the next document.
    Null texts are empty; ids name one row each; a single document follows itself; an empty table gives no rows.
    """
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.expr("left(text, n_chars - cut)"), F.expr("left(next_text, cut)"))
    rows = with_next_text(docs, id_col, text_col).withColumns({"n_chars": size, "cut": cut})
    compared = _once(edited, lambda text: _once(signatures(text), lambda found: F.struct(
        F.sha2(text, 256).alias("edited_sha256"),
        fingerprint(found).alias("edited_fingerprint"),
        likeness(F.col("found"), found).alias("near_edited"),
    )))
    rows = rows.select(
        F.col("id").alias(id_col),
        F.col("n_chars").cast("long").alias("n_chars"),
        fingerprint(F.col("found")).alias("fingerprint"),
        F.inline(F.array(compared)),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )
    return rows.select(
        id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_documents(spark, tables_dir))
