"""Exact average-tie percentile ranks over a whole population, distributed.

For a measure, a row with ``L`` rows strictly below it and ``T`` rows equal to
it (itself included) out of ``N`` gets ``(L + (T + 1) / 2) / N * 100``.  This
is neither ``percent_rank`` nor ``cume_dist``, and a plain
``Window.orderBy(measure)`` would pull the whole population into one task.

Instead, per measure, in one plan with no driver round-trip:

1. Count rows per distinct value (``T``).  Partial aggregation collapses large
   ties, such as the many rows at zero, before the shuffle.
2. Put each distinct value in an ordered bucket with a fixed monotone
   function, ``floor(C * sign(v) * log1p(|v|))`` with 256 buckets per doubling.
   ``log1p`` is semi-monotonic in Java, so the bucket order never contradicts
   the value order, and any double falls in one of at most about 524,000
   buckets: the per-bucket totals table has a proven size bound.
3. Running totals over the bucket totals (one small window, broadcast back)
   give each bucket's starting offset and ``N``.
4. Running counts within each bucket, computed in parallel per bucket, give
   ``L`` for each distinct value.
5. The value -> percentile lookup joins back on the value.  Its size grows
   with the number of distinct values, so no broadcast is forced.  Values that
   very many rows share (such as zero) are few: their rows are dealt to all tasks,
   each with a copy of the lookup's row, so that no task gets a value's rows alone.

Buckets only affect balance, never the result.  With ``by`` columns, every
group is ranked as its own population.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.schemas import RANKED_MEASURES, SMALL_DOMAIN_MEASURES

BUCKETS_PER_DOUBLING = 256
_SCALE = BUCKETS_PER_DOUBLING / math.log(2.0)
# |log1p(v)| of any finite double is below 710.
_LOG_CLAMP = 710.0
# A value with more rows than this is common.
COMMON_ROWS = 100_000
# Groups into which the rows of a common value are dealt.
DEALT = 256


def bucket_sql(value: str) -> str:
    """SQL for a bucket number that never decreases as the value grows."""
    x = f"CAST({value} AS DOUBLE)"
    signed = f"CASE WHEN {x} < 0.0D THEN -log1p(-{x}) ELSE log1p({x}) END"
    clamped = f"least(greatest({signed}, {-_LOG_CLAMP!r}D), {_LOG_CLAMP!r}D)"
    return f"CAST(floor({clamped} * {_SCALE!r}D) AS BIGINT)"


def value_bucket(value: Column) -> Column:
    """The bucket number of a value column, as a Column (same as ``bucket_sql``)."""
    x = value.cast("double")
    signed = F.when(x < F.lit(0.0), -F.log1p(-x)).otherwise(F.log1p(x))
    clamped = F.least(F.greatest(signed, F.lit(-_LOG_CLAMP)), F.lit(_LOG_CLAMP))
    return F.floor(clamped * F.lit(_SCALE)).cast("long")


def _pct_sql(below: str, ties: str, n: str) -> str:
    """(below + (ties + 1) / 2) / n * 100 in doubles, in this order."""
    return (
        f"((CAST({below} AS DOUBLE) + (CAST({ties} AS DOUBLE) + 1.0D) / 2.0D)"
        f" / CAST({n} AS DOUBLE) * 100.0D)"
    )


def _q(name: str) -> str:
    return f"`{name}`"


def ranking_sql(
    columns: list[str],
    measures: tuple[tuple[str, str], ...],
    by: tuple[str, ...],
    small_domain: tuple[str, ...],
    dealt_by: list[str],
) -> str:
    """One statement adding a percentile column per measure to ``{rollup}``.

    Rows of common values are dealt to tasks by what they hold in the columns ``dealt_by``.
    """
    part = ", ".join(_q(b) for b in by)
    part_by = f"PARTITION BY {part} " if by else ""
    by_cols = "".join(f"{_q(b)}, " for b in by)
    before = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    row = ", ".join(_q(c) for c in dealt_by)
    ctes = [f"base AS (SELECT *, pmod(xxhash64({row}), {DEALT}) AS __dealt FROM {{rollup}})"]
    source, joins, outs = "base", [], []
    for i, (out, m) in enumerate(measures):
        counts = (
            f"c{i} AS (SELECT {by_cols}{_q(m)} AS v, count(1) AS t, {bucket_sql(_q(m))} AS b "
            f"FROM base GROUP BY {by_cols}{_q(m)})"
        )
        if m in small_domain:
            # Proven small domain: one window over the distinct values.
            ctes.append(counts)
            ctes.append(
                f"l{i} AS (SELECT {by_cols}v, "
                + _pct_sql(
                    f"coalesce(sum(t) OVER ({part_by}ORDER BY v {before}), 0)",
                    "t",
                    f"sum(t) OVER ({part_by.strip()})",
                )
                + f" AS p FROM c{i})"
            )
            hint = f"/*+ BROADCAST(l{i}) */"
        else:
            ctes.append(counts)
            # One row per (group, bucket): bounded by the bucket range.
            ctes.append(
                f"o{i} AS (SELECT {by_cols}b, "
                f"coalesce(sum(bt) OVER ({part_by}ORDER BY b {before}), 0) AS off, "
                f"sum(bt) OVER ({part_by.strip()}) AS n "
                f"FROM (SELECT {by_cols}b, sum(t) AS bt FROM c{i} GROUP BY {by_cols}b))"
            )
            on = " AND ".join([f"c.{_q(b)} = o.{_q(b)}" for b in by] + ["c.b = o.b"])
            cpart = ", ".join([f"c.{_q(b)}" for b in by] + ["c.b"])
            cby = "".join(f"c.{_q(b)}, " for b in by)
            ctes.append(
                f"l{i} AS (SELECT /*+ BROADCAST(o) */ {cby}c.v, c.t, "
                + _pct_sql(
                    f"(o.off + coalesce(sum(c.t) OVER (PARTITION BY {cpart} ORDER BY c.v {before}), 0))",
                    "c.t",
                    "o.n",
                )
                + f" AS p FROM c{i} c JOIN o{i} o ON {on})"
            )
            same = " AND ".join(f"r.{_q(c)} = {{0}}.{v}" for c, v in [(m, "v"), *[(b, _q(b)) for b in by]])
            ctes.append(f"k{i} AS (SELECT {by_cols}v FROM c{i} WHERE t > {COMMON_ROWS})")
            ctes.append(
                f"d{i} AS (SELECT /*+ BROADCAST(k{i}) */ r.*, CASE WHEN k{i}.v IS NULL THEN 0L ELSE r.__dealt END AS __place "
                f"FROM {source} r LEFT JOIN k{i} ON {same.format(f'k{i}')})"
            )
            ctes.append(
                f"p{i} AS (SELECT {by_cols}v, p, "
                f"explode(sequence(0L, CASE WHEN t > {COMMON_ROWS} THEN {DEALT - 1}L ELSE 0L END)) AS place FROM l{i})"
            )
            ctes.append(
                f"r{i} AS (SELECT r.* EXCEPT (__place), p{i}.p AS __p{i} "
                f"FROM d{i} r JOIN p{i} ON {same.format(f'p{i}')} AND r.__place = p{i}.place)"
            )
            source = f"r{i}"
            outs.append(f"r.__p{i} AS {_q(out)}")
            continue
        cond = " AND ".join([f"r.{_q(m)} = l{i}.v"] + [f"r.{_q(b)} = l{i}.{_q(b)}" for b in by])
        joins.append((hint, f"JOIN l{i} ON {cond}"))
        outs.append(f"l{i}.p AS {_q(out)}")
    hints = " ".join(h for h, _ in joins)
    select = ", ".join([f"r.{_q(c)}" for c in columns] + outs)
    return (
        "WITH " + ",\n".join(ctes)
        + f"\nSELECT {hints} {select} FROM {source} r "
        + " ".join(j for _, j in joins)
    )


def percentile_ranks(
    df: DataFrame,
    measures: tuple[tuple[str, str], ...] = RANKED_MEASURES,
    by: tuple[str, ...] = (),
    small_domain: tuple[str, ...] = SMALL_DOMAIN_MEASURES,
) -> DataFrame:
    """``df`` with one percentile column per (output, measure) pair, ranked
    over all rows, or within each group of the ``by`` columns.  Empty input
    gives empty output.

    Measures named in ``small_domain`` have a proven bound on their distinct
    values and take a single small window with a broadcast lookup; the others
    take the bucketed route described above.  The plan is written as one SQL
    statement over ``df``, which Spark analyses once.
    """
    # Maps and variants have no hash.
    dealt_by = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    query = ranking_sql(df.columns, tuple(measures), tuple(by), tuple(small_domain), dealt_by)
    return df.sparkSession.sql(query, rollup=df)


def count_cuts(df: DataFrame, value: Column, cuts: tuple[float, ...], out: str, strict: bool = False) -> DataFrame:
    """``df`` plus ``out``: how many of the sorted ``cuts`` (repeats counted)
    lie at or below the value, or strictly below it when ``strict``.

    Uses Spark ML's ``Bucketizer``, a binary search over the distinct cuts in
    the JVM, then maps the bucket to the cumulative count of cuts with a
    literal lookup array; no per-row Python and no large generated code.
    """
    from pyspark.ml.feature import Bucketizer

    distinct = sorted(set(cuts))
    cumulative = [0]
    for c in distinct:
        cumulative.append(cumulative[-1] + cuts.count(c))
    tmp_in, tmp_bucket = f"__in_{out}", f"__bucket_{out}"
    if strict:
        # Cuts strictly below v = all cuts minus those at or above v; the
        # latter are the cuts at or below -v after negation.
        neg = sorted(-c for c in distinct)
        neg_cum = [0]
        for c in neg:
            neg_cum.append(neg_cum[-1] + cuts.count(-c))
        splits = [float("-inf"), *neg, float("inf")]
        source = -value.cast("double")
        lookup = [len(cuts) - k for k in neg_cum]
    else:
        splits = [float("-inf"), *distinct, float("inf")]
        source = value.cast("double")
        lookup = cumulative
    staged = df.withColumn(tmp_in, source)
    bucketed = Bucketizer(splits=splits, inputCol=tmp_in, outputCol=tmp_bucket).transform(staged)
    idx = F.col(tmp_bucket).cast("int") + F.lit(1)
    return bucketed.withColumn(
        out, F.element_at(F.array(*[F.lit(int(x)) for x in lookup]), idx)
    ).drop(tmp_in, tmp_bucket)


def approx_percentile_ranks(
    df: DataFrame,
    measures: tuple[tuple[str, str], ...] = RANKED_MEASURES,
    quantiles: int = 500,
    accuracy: int = 100_000,
) -> DataFrame:
    """Percentiles estimated from ``quantiles`` approximate cut points.

    One aggregate pass builds a quantile sketch per measure; then each row's
    percentile is the midpoint of the fractions of cut points strictly below
    and at or below its value, found by binary search.  No distinct-value
    aggregation, no join back, no shuffle of the rows.  The error is about
    ``100 / quantiles`` points plus the sketch's rank error (``100 /
    accuracy`` points), well under one point with the defaults.
    """
    probs = [(i + 0.5) / quantiles for i in range(quantiles)]
    aggs = [
        F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(f"__q{i}")
        for i, (_, m) in enumerate(measures)
    ]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("__n")).first()
    # An average-tie rank counts half of the row itself.
    half_rank = 50.0 / max(row["__n"], 1)
    result = df
    for i, (out, m) in enumerate(measures):
        qs = tuple(sorted(row[f"__q{i}"] or []))
        if not qs:
            result = result.withColumn(out, F.lit(None).cast("double"))
            continue
        result = count_cuts(result, F.col(m), qs, f"__le_{out}")
        result = count_cuts(result, F.col(m), qs, f"__lt_{out}", strict=True)
        result = result.withColumn(
            out,
            (F.col(f"__lt_{out}") + F.col(f"__le_{out}")).cast("double")
            / F.lit(2.0 * len(qs))
            * F.lit(100.0)
            + F.lit(half_rank),
        ).drop(f"__le_{out}", f"__lt_{out}")
    return result
