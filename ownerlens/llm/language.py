"""Language identification that weighs the text against what surrounds it.

Four kinds of evidence are combined by Bayes' rule: the likelihood of the text's byte
trigrams, the language its markup declares, and how often each language occurs on its host
and under its host's address suffix.  Hosts with few documents lean on their suffix, and
suffixes on the whole corpus.  The trigram model is counted over all documents by their declared
language; a language "unknown", under which all trigrams are alike, stands for texts that fit none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import Texts, ascii_lower, sum_by_text, text_slices
from ownerlens.workspace import materialize

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "unknown"
BINS = 1 << 14
# Trigrams overlap, so each counts as a third of an independent observation.
TRIGRAM_WEIGHT = 1 / 3
# Chance that markup declares the language of its text.
DECLARED_RIGHT = 0.9
# Documents that a suffix's, or the corpus', shares count as in a host's prior.
PRIOR_WEIGHT = 10
UNKNOWN_PRIOR = 0.001
LEAST_CONFIDENCE = 0.5


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all byte trigrams within texts, and each text's first one (with the end last)."""
    data = ascii_lower(texts.data).astype(np.uint32)
    size = len(data)
    if size < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    bins = (code * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    inside = np.ones(size, bool)
    for back in (1, 2):
        at = texts.offsets[1:] - back
        inside[at[at >= 0]] = False
    lengths = np.maximum(np.diff(texts.offsets) - 2, 0)
    # A text of one byte must not hide a trigram of the text before it.
    first = np.concatenate([[0], np.cumsum(lengths)])
    return bins[inside[: size - 2]], first


def trigram_model(docs: DataFrame, text_col: str, declared_col: str) -> np.ndarray:
    """Log probabilities (bin, language), the last column for unknown text.

    Counted over all documents; each task sends one count per bin and language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(LANGUAGES) * BINS, np.int64)
        for batch in batches:
            spoken = np.array([LANGUAGES.index(x) if x in LANGUAGES else -1 for x in batch.column(1).to_pylist()], int)
            for row, texts in text_slices(batch.column(0)):
                bins, first = trigrams(texts)
                own = np.repeat(spoken[row : row + len(texts)], np.diff(first))
                seen += np.bincount(own[own >= 0] * BINS + bins[own >= 0], minlength=len(seen))
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "n"])

    rows = docs.select(text_col, F.lower(F.substring(F.col(declared_col), 1, 2))).mapInArrow(count, "slot bigint, n bigint")
    counts = np.zeros((len(LANGUAGES), BINS))
    # At most one row per bin and language.
    for slot, n in rows.groupBy("slot").agg(F.sum("n")).collect():
        counts.flat[slot] = n
    counts += 0.5
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.vstack([shares, np.full(BINS, -math.log(BINS))]).T.astype(np.float32).copy()


def text_evidence(docs: DataFrame, model: np.ndarray, id_col: str, text_col: str, declared_col: str, host_col: str) -> DataFrame:
    """(id, host, declared, evidence): evidence is the weighted log likelihood per language."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, model.shape[1]))]
            for _, texts in text_slices(batch.column(3)):
                bins, first = trigrams(texts)
                parts.append(sum_by_text(model[bins], first) * TRIGRAM_WEIGHT)
            flat = pa.array(np.concatenate(parts).astype(np.float64).ravel())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * model.shape[1])
            evidence = pa.ListArray.from_arrays(ends, flat)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], evidence], ["id", "host", "declared", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col), F.coalesce(F.col(host_col), F.lit("")), F.lower(F.substring(F.col(declared_col), 1, 2)), F.col(text_col)
    ).mapInArrow(score, f"id {kind}, host string, declared string, evidence array<double>")


def host_priors(scored: DataFrame) -> DataFrame:
    """(host, prior): log shares of the languages on a host, smoothed by its suffix and the corpus."""
    spoken = F.array_position("evidence", F.array_max("evidence"))
    counts = [F.count_if(spoken == i + 1).alias(f"n{i}") for i in range(len(LANGUAGES))]
    suffix = F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise("")
    hosts = materialize(scored.groupBy("host").agg(*counts).withColumn("suffix", suffix), "hosts")
    names = [f"n{i}" for i in range(len(LANGUAGES))]
    sums = [F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]
    whole = hosts.agg(*sums).first()
    shares = [(whole[n] + 1) / (sum(whole) + len(names)) for n in names]
    smooth = lambda own, above: (own + PRIOR_WEIGHT * above)
    total = sum(F.col(n) for n in names) + PRIOR_WEIGHT
    suffixes = materialize(
        hosts.groupBy("suffix").agg(*sums).select(
            "suffix", *[(smooth(F.col(n), F.lit(s)) / total).alias(f"s{n}") for n, s in zip(names, shares)]
        ),
        "suffixes",
    )
    own = [F.log(smooth(F.col(n), F.col(f"s{n}")) / total) for n in names]
    return materialize(
        hosts.join(suffixes, "suffix").select("host", F.array(*own, F.lit(math.log(UNKNOWN_PRIOR))).alias("prior")),
        "host-priors",
    )


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang", host_col: str = "source"
) -> DataFrame:
    """(id, declared, language, confidence, kept) per row.

    ``kept`` is false for texts that fit no known language, that are shorter than a trigram (null and
    empty ones included), or whose best language has a chance below LEAST_CONFIDENCE.  A missing
    declaration or host is no evidence.  Repeated rows get equal results; an empty table gives no rows.
    """
    model = trigram_model(docs, text_col, declared_col)
    scored = materialize(text_evidence(docs, model, id_col, text_col, declared_col, host_col), "text-evidence")
    wrong = math.log((1 - DECLARED_RIGHT) / (len(LANGUAGES) - 1))
    said = [
        F.when(~F.col("declared").isin(*LANGUAGES) | F.col("declared").isNull(), 0.0)
        .when(F.col("declared") == name, math.log(DECLARED_RIGHT)).otherwise(wrong)
        for name in LANGUAGES
    ]
    names = F.array(*map(F.lit, (*LANGUAGES, UNKNOWN)))
    everything = F.zip_with(
        F.zip_with("evidence", "prior", lambda a, b: a + b),
        F.array(*said, F.lit(math.log(1 / len(LANGUAGES)))), lambda a, b: a + b,
    )
    weighed = scored.join(host_priors(scored), "host").select("id", "declared", "evidence", everything.alias("all"))
    best = F.array_max("all")
    odds = F.aggregate("all", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - best))
    language = F.element_at(names, F.array_position("all", best).cast("int"))
    blank = F.array_max("evidence") == 0
    return weighed.select(
        F.col("id").alias(id_col), "declared",
        F.when(blank, UNKNOWN).otherwise(language).alias("language"),
        (1 / odds).alias("confidence"),
    ).withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with its source as host."""
    return identify_languages(read_documents(spark, tables_dir))
