"""Personal data in texts: fixed patterns, and a conditional random field for looser forms.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
regular form.  A linear-chain conditional random field over word shapes adds what people
write in other ways, such as "(555) 010-4477" or "ann [at] example [dot] org".  It is trained
on the small labelled table EXAMPLES and decoded by Viterbi for many stretches of text at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import Texts, Words, ascii_lower, find_words, text_slices, xxh64

KINDS = ("email", "ip", "card", "phone")

# Invented texts; {kind ...} marks the words of one piece of personal data.
EXAMPLES = (
    "call me at {phone (555) 010-4477} after five",
    "my number is {phone (555) 010-4477}.",
    "Phone: {phone (020) 555-0199}",
    "tel. {phone 555-010-4477} or {phone 555-010-9921}",
    "Reach Ann on {phone 555-010-4477}, any day",
    "fax {phone 555.010.4477} thanks",
    "the desk ({phone 555.010.4477}) is open",
    "mobile {phone 0170 555 0199} please",
    "{phone (555) 010-4477}",
    "{phone 555-010-4477}",
    "write to {email ann [at] example [dot] org} today",
    "mail {email ann.lee [at] mail [dot] example [dot] org}.",
    "Contact: {email bob (at) example (dot) com}",
    "{email carl99 (at) example (dot) net} answered",
    "or {email dora[at]example[dot]org}, she said",
    "send it to {email eve[at]example.org} now",
    "use {email finn(at)example.com} instead",
    "we met at the dot com office at noon",
    "look at the [old] sign at (the) gate",
    "He was at home. The dot is red.",
    "It cost 12.50 or 1,250.00 in 2026, about 15% more.",
    "on 2026-01-10 we sold 300 units for $450",
    "pages 100-200 (see 12) and 45-67, 1999-2004",
    "version 2.0.1 of 10.4 and 3.11.",
    "Section 5 (a) and (12) apply, 1st to 3rd",
    "(1998) (2) (456) 12 345 6 78",
    "order 12345678 and item 99-1234 were late",
    "The quick fox, it said; \"go on\" - and went!",
    "a | b | 12 | 345 | c",
    "THE!! BIG!! SALE!! 50%% off### now***",
    'key = "9f2c4a" id = "77ab01c9"',
    "Le café est ouvert de 9 à 17 h. Où est-il ?",
    "Die Tür ist zu; das Büro öffnet um 8 Uhr.",
    "mañana a las 10:30, señor",
    "http://example.org/a/12?b=3 and www.example.com",
    "licensed under the Apache-2.0 terms, 2.0.",
    "",
)

# Tags: outside, then the first and the further words of an e-mail address and a phone number.
TAGS = ("o", "email", "email+", "phone", "phone+")
_FEATURES = 5


class Crf:
    """Weights of hashed word features and of tag changes."""

    SLOTS = 1 << 18

    def __init__(self, known: np.ndarray, weights: np.ndarray, changes: np.ndarray):
        # Row 0 is for features that no example has.
        self.known, self.weights, self.changes = known, weights, changes
        self.slot = np.zeros(self.SLOTS, np.int32)
        self.slot[(known[1:] >> np.uint64(46)).astype(np.int64)] = np.arange(1, len(known))
        # The most that tag changes can gain by another tag than outside, between any two neighbours.
        into, out = changes[:, 1:] - changes[:, :1], changes[1:] - changes[:1]
        self.sure = float((into.max(axis=0) + out.max(axis=1)).max()) + 1e-4

    def rows(self, features: np.ndarray) -> np.ndarray:
        """The weight row of each feature hash."""
        row = self.slot[(features >> np.uint64(46)).astype(np.int64)]
        return np.where(self.known[row] == features, row, 0)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Tag scores (word, tag) from (feature, word) hashes."""
        out = np.zeros((features.shape[1], len(TAGS)), np.float32)
        for f in features:
            row = self.rows(f)
            hit = np.flatnonzero(row)
            out[hit] += self.weights[row[hit]]
        out[:, 0] += self.weights[0, 0]
        return out


_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91] = 65
_CLASS[97:123] = 97
_CLASS[48:58] = 57
_CLASS[128:] = 97


def word_features(texts: Texts, words: Words) -> np.ndarray:
    """Hashes (feature, word): own shape, the shapes around it, and both own and next shape.

    A shape writes runs of lower-case letters as one a and of capitals as one A, and each digit as 9.  The
    words "at" and "dot" in brackets keep their letters.
    """
    n = len(words.starts)
    if not n:
        return np.zeros((_FEATURES, 0), np.uint64)
    kind = _CLASS[texts.data]
    keep = np.ones(len(kind) + 1, bool)
    keep[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] < 65) | ((kind[1:] != 65) & (kind[1:] != 97))
    keep[words.starts] = True
    place = np.cumsum(keep, dtype=np.int64) - keep
    starts, ends = place[words.starts], place[words.ends]
    shape = xxh64(kind[keep[:-1]], starts, ends)
    # Bracketed words are few; their own letters tell "(at)" from "(old)".
    first = texts.data[words.starts]
    named = np.flatnonzero(((first == 40) | (first == 91)) & (words.ends - words.starts <= 6))
    shape[named] = xxh64(ascii_lower(texts.data), words.starts[named], words.ends[named], 7)
    opens = np.zeros(n, bool)
    opens[words.first[:-1][words.first[:-1] < n]] = True
    edge = np.uint64(1)
    before = np.concatenate([[edge], shape[:-1]])
    before[opens] = edge
    after = np.concatenate([shape[1:], [edge]])
    after[:-1][opens[1:]] = edge
    salt = [np.uint64(0x9E3779B97F4A7C15 * k & (1 << 64) - 1) for k in range(1, 6)]
    with np.errstate(over="ignore"):
        mix = lambda x, k: (x ^ salt[k]) * np.uint64(0xD6E8FEB86659FD93)
        return np.stack([mix(shape, 0), mix(before, 1), mix(after, 2), mix(shape ^ (before << np.uint64(1)), 3), mix(shape ^ (after << np.uint64(2)), 4)])


def read_examples(examples: tuple[str, ...]) -> tuple[pa.Array, list[np.ndarray]]:
    """Plain texts of the labelled ones, and the tag of each word."""
    texts, tags = [], []
    for example in examples:
        text, own = "", []
        for part in re.split(r"(\{[^}]*\}\S*)", example):
            kind = re.match(r"\{(\w+) ", part)
            plain = part[kind.end() :].replace("}", "") if kind else part
            glued = bool(text and not text[-1].isspace() and plain and not plain[0].isspace())
            tag = [TAGS.index(kind[1])] + [TAGS.index(kind[1] + "+")] * len(plain.split()) if kind else [0] * len(plain.split())
            own = own[:-1] if glued else own
            own += tag[: len(plain.split())]
            text += plain
        texts.append(text)
        tags.append(np.array(own, int))
    return pa.array(texts), tags


def train_crf(examples: tuple[str, ...] = EXAMPLES, rounds: int = 120) -> Crf:
    """Maximum conditional likelihood by forward-backward sums and gradient steps."""
    texts, tags = read_examples(examples)
    _, part = next(text_slices(texts))
    words = find_words(part)
    features = word_features(part, words)
    known = np.concatenate([np.zeros(1, np.uint64), np.unique(features)])
    weights, changes = np.zeros((len(known), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    row = np.searchsorted(known, features)
    truth = np.eye(len(TAGS))
    fast_w, fast_c = np.zeros_like(weights), np.zeros_like(changes)
    for _ in range(rounds):
        up_w, up_c = -0.01 * weights, -0.01 * changes
        for i, own in enumerate(tags):
            if not len(own):
                continue
            at = slice(words.first[i], words.first[i + 1])
            emit = np.exp(weights[row[:, at]].sum(axis=0) + weights[0] * truth[0])
            step = np.exp(changes)
            ahead, back = np.zeros_like(emit), np.ones_like(emit)
            ahead[0] = emit[0] * step[0]
            for t in range(1, len(own)):
                ahead[t] = ahead[t - 1] @ step * emit[t]
                ahead[t] /= ahead[t].sum()
            for t in range(len(own) - 2, -1, -1):
                back[t] = step @ (back[t + 1] * emit[t + 1])
                back[t] /= back[t].sum()
            share = ahead * back
            share /= share.sum(axis=1, keepdims=True)
            miss = truth[own] - share
            for r in row[:, at]:
                np.add.at(up_w, r, miss)
            up_w[0] += miss.sum(axis=0) * truth[0]
            up_c[0] += miss[0]
            for t in range(1, len(own)):
                both = ahead[t - 1][:, None] * step * (emit[t] * back[t])[None]
                up_c -= both / both.sum()
                up_c[own[t - 1], own[t]] += 1
        fast_w, fast_c = 0.8 * fast_w + up_w, 0.8 * fast_c + up_c
        weights, changes = weights + 0.04 * fast_w, changes + 0.01 * fast_c
    return Crf(known, weights.astype(np.float32), changes)


def decode(model: Crf, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best tag of every word.

    A word that beats all other tags by more than any tag changes can give back is outside in the best
    path.  The chains are cut at such words, and the stretches between them decoded side by side.
    """
    tags = np.zeros(len(scores), np.int64)
    open_ = scores[:, 0] - scores[:, 1:].max(axis=1, initial=-np.inf) <= model.sure
    if not open_.any():
        return tags
    begins = np.zeros(len(scores) + 1, bool)
    begins[first] = True
    start = np.flatnonzero(open_ & (begins[:-1] | ~np.concatenate([[False], open_[:-1]])))
    stop = np.flatnonzero(open_ & (begins[1:] | ~np.concatenate([open_[1:], [False]]))) + 1
    order = np.argsort(start - stop, kind="stable")
    start, length = start[order], (stop - start)[order]
    ends_text = begins[start + length]
    best = scores[start] + model.changes[0]
    came = []
    for t in range(1, int(length[0])):
        live = int(np.searchsorted(-length, -t, "left"))
        paths = best[:live, :, None] + model.changes[None]
        came.append(paths.argmax(axis=1))
        best[:live] = paths.max(axis=1) + scores[start[:live] + t]
    tag = (best + np.where(ends_text[:, None], 0, model.changes[:, 0][None])).argmax(axis=1)
    tags[start + length - 1] = tag
    for t in range(int(length[0]) - 1, 0, -1):
        live = int(np.searchsorted(-length, -t, "left"))
        tag[:live] = came[t - 1][np.arange(live), tag[:live]]
        tags[start[:live] + t - 1] = tag[:live]
    return tags


_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(rb"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(rb"[0-9]")


def _passes_luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the regular forms, in bytes; each step is linear in the text."""
    found = []
    at = text.find(b"@")
    free = 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find(b"@", free)
    if _DIGIT.search(text):
        for run in _DOTTED.finditer(text):
            if run[0].count(b".") >= 3:
                parts, start = run[0].split(b"."), run.start()
                for i in range(0, len(parts) - 3, 4):
                    end = start + sum(map(len, parts[i : i + 4])) + 3
                    if all(len(p := x.lstrip(b"0")) < 4 and int(p or b"0") < 256 for x in parts[i : i + 4]):
                        found.append((start, 1, end))
                    start = end + 1
        for run in _CARD.finditer(text):
            digits = run[0].replace(b" ", b"").replace(b"-", b"")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((run.start(), 2, run.end()))
        for run in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(run[0])) <= 15:
                found.append((run.start(), 3, run.end()))
    return sorted(found)


def _looser_spans(model: Crf, texts: Texts) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the model tags, by text; marks around a span are left out."""
    words = find_words(texts)
    tags = decode(model, model.scores(word_features(texts, words)), words.first)
    found: dict[int, list[tuple[int, int, int]]] = {}
    hits = np.flatnonzero(tags)
    for i in hits[tags[hits] % 2 == 1]:
        text = int(np.searchsorted(words.first, i, "right")) - 1
        last = i
        while last + 1 < words.first[text + 1] and tags[last + 1] == tags[i] + 1:
            last += 1
        start, end = int(words.starts[i]), int(words.ends[last])
        piece = texts.data[start:end].tobytes()
        end -= len(piece) - len(piece.rstrip(b".,;:!?#$%&*|\"'"))
        kind = KINDS.index(TAGS[tags[i]])
        if kind == 3 and not 7 <= len(_DIGIT.findall(piece)) <= 15:
            continue
        base = int(texts.offsets[text])
        found.setdefault(text, []).append((start - base, kind, end - base))
    return found


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: Crf, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of pattern matches of each kind, their digest, and all spans.

    Spans are kind:start:end in characters, by start and then kind, joined by commas; base_sha256 is the digest of those
    that the patterns find.  The model adds spans that overlap none of them.  Null and empty texts have no span.
    Repeated rows get equal results; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, texts in text_slices(batch.column(1)):
                looser = _looser_spans(model, texts)
                for i in range(len(texts)):
                    text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
                    base = pattern_spans(text)
                    more = [s for s in looser.get(i, ()) if all(s[2] <= b[0] or s[0] >= b[2] for b in base)]
                    if (base or more) and not text.isascii():
                        places = np.cumsum((texts.data[texts.offsets[i] : texts.offsets[i + 1]] & 0xC0) != 0x80)
                        # Spans begin at a character's first byte and end after a character's last one.
                        move = lambda s: (int(places[s[0]]) - 1, s[1], int(places[s[2] - 1]))
                        base, more = list(map(move, base)), list(map(move, more))
                    digest = hashlib.sha256(_written(base).encode()).hexdigest()
                    counts = [sum(s[1] == k for s in base) for k in range(len(KINDS))]
                    rows.append((*counts, digest, _written(sorted(base + more)) if more else _written(base)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, {counts}, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_documents(spark, tables_dir), train_crf())
