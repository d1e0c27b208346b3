"""Command line: build scores, keep their history, or screen and export them.

    python -m ownerlens score    --tables DIR --output SCORES_DIR
    python -m ownerlens archives (--files DIR | --tables DIR) --output SCORES_DIR
    python -m ownerlens history  --files DIR --output STORE_DIR
    python -m ownerlens screen   --scores SCORES_DIR --export CSV_DIR [--owner-types T ...]
                                 [--tiers 1-4 ...] [--min-score N] [--name RE] [--company RE]
                                 [--ticker RE]
    python -m ownerlens screens  --scores SCORES_DIR --screens FILE --export CSV_DIR

(or ``spark-submit --py-files ownerlens.zip ownerlens/__main__.py ...`` on a
cluster).  Paths may be on any file system Spark reads; shared intermediate
folders come from ``spark.checkpoint.dir``.  ``--files`` names a folder of ZIP archives as
they were delivered.  ``--screens`` names a JSON file with a list of screens, whose fields are those of
``ownerlens.operators.saved_screens.Screen``; each is exported to a folder of its own.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import DataFrame, SparkSession

from ownerlens.config import ENTITY, INDIVIDUAL
from ownerlens.operators import screening
from ownerlens.operators.saved_screens import ALL_TIERS, Screen
from ownerlens.plans.archive_history import update_score_history
from ownerlens.plans.archives import score_archives
from ownerlens.plans.scoring import report_scores, score_filings
from ownerlens.schemas import SCORES, nullable
from ownerlens.plans.screening import export_screens
from ownerlens.sources import csv_io
from ownerlens.sources.tables import read_archive_files, read_archives


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ownerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("score", help="score the filing tables in a folder")
    s.add_argument("--tables", required=True)
    s.add_argument("--output", required=True)
    a = sub.add_parser("archives", help="score straight from ZIP archives")
    source = a.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of ZIP files")
    source.add_argument("--tables", help="folder with the archives as a table")
    a.add_argument("--output", required=True)
    h = sub.add_parser("history", help="load new ZIP archives and score their quarters")
    h.add_argument("--files", required=True)
    h.add_argument("--output", required=True, help="folder that keeps what was loaded, and the history")
    c = sub.add_parser("screen", help="screen a stored scores table and export CSV")
    c.add_argument("--owner-types", nargs="+", choices=(INDIVIDUAL, ENTITY))
    c.add_argument("--tiers", nargs="+", type=int, choices=(1, 2, 3, 4))
    c.add_argument("--name", default="")
    c.add_argument("--company", default="")
    c.add_argument("--ticker", default="")
    c.add_argument("--min-score", type=float, default=screening.DEFAULT_MIN_SCORE)
    m = sub.add_parser("screens", help="run saved screens over a stored scores table and export CSV")
    m.add_argument("--screens", required=True)
    for p in (c, m):
        p.add_argument("--scores", required=True)
        p.add_argument("--export", required=True)
    return parser.parse_args(argv)


def _chosen(scores: DataFrame, owner_types: list[str] | None, tiers: list[int] | None, min_score: float) -> DataFrame:
    """The default screen, or the choice of owner types and tiers where one is given."""
    found = screening.default_screen(scores, min_score) if owner_types is None else scores
    labels = [ALL_TIERS[t - 1] for t in tiers or (1, 2, 3, 4)]
    return screening.screen_filter(found, owner_types or (INDIVIDUAL, ENTITY), labels, min_score)


def main(argv: list[str] | None = None) -> None:
    args = _arguments(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(f"ownerlens-{args.command}").getOrCreate()
    if args.command == "score":
        score_filings(spark, args.tables, output=args.output, report=True)
    elif args.command == "archives":
        archives = read_archive_files(spark, args.files) if args.files else read_archives(spark, args.tables)
        report_scores(score_archives(archives, args.output))
    elif args.command == "history":
        history = update_score_history(read_archive_files(spark, args.files), args.output)
        for row in history.groupBy("quarter").count().orderBy("quarter").collect():
            logging.info("quarter %s: %s scored rows", *row)
    else:
        stored = spark.read.schema(nullable(SCORES)).parquet(args.scores)
        if args.command == "screens":
            listed = spark.read.option("multiLine", True).json(args.screens).toJSON().collect()
            export_screens(stored, [Screen(**json.loads(s)) for s in listed], args.export)
            return
        kept = screening.text_search(
            _chosen(stored, args.owner_types, args.tiers, args.min_score), args.name, args.company, args.ticker
        )
        csv_io.export_filtered_csv(kept, args.export)
        for row in screening.screen_metrics(kept).collect():
            logging.info("screen: %s", row.asDict())


if __name__ == "__main__":
    main()
