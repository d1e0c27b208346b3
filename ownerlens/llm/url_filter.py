"""Allow and block rules for URLs, matched by hash prefixes of URL expressions.

Each URL is expanded into expressions: a suffix of its host followed by a prefix of its
path, in the label counts and path lengths that the rules have.  Expressions and rules meet
in an equi-join on the first 32 bits of their SHA-256 digests; the full digests then confirm
a match, and the longest matching rule decides.  A URL without a matching rule is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.sources.tables import table_path

# (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

URL_VERDICTS_SQL = r"""
with p as (
    select row_number() over () as n, page_id,
        translate(coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 2), '') as path
    from pages
), r(rule, host, path, verdict) as (values
    ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
    ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
)
select p.page_id, p.host, p.path, max_by(r.rule, length(r.rule)) as rule,
    coalesce(max_by(r.verdict, length(r.rule)), 'allow') as verdict
from p left join r on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
group by p.n, p.page_id, p.host, p.path
"""


def url_rules(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: host, path, the longest matching rule (or null) and the verdict.

    ``rules`` has columns verdict, host and path.  A rule matches its host and all hosts below it
    when the path starts with the rule's.  URLs that are null or lack ``://`` have an empty
    host and path, and are allowed.  Repeated rows stay repeated; of equally long rules, the last
    by text and verdict decides.
    """
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    ).first()
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url_col, pattern, i), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"),
    )
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted(shapes.labels)]))
    paths = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in sorted(shapes.lengths)]))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, F.lit("\n"), p))))
    if not shapes.labels:
        expressions = F.array(F.lit(""))
    expanded = urls.withColumn("digest", F.explode(F.transform(expressions, lambda e: F.sha2(e, 256))))
    listed = rules.select(
        F.sha2(F.concat("host", F.lit("\n"), "path"), 256).alias("listed"),
        F.concat("host", "path").alias("rule"), "verdict",
    ).withColumn("short", _short(F.col("listed")))
    found = expanded.withColumn("short", _short(F.col("digest"))).join(listed, "short", "left")
    match = F.when(
        F.col("digest") == F.col("listed"), F.struct(F.length("rule").alias("length"), "rule", "verdict")
    )
    return (
        found.groupBy("row", "id", "host", "path")
        .agg(F.max(match).alias("best"))
        .select(
            F.col("id").alias(id_col), "host", "path", "best.rule",
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by RULES."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages, url_rules(spark))
