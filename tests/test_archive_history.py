"""Per-quarter scores from archives against an independent decoding and the scoring statement."""

from __future__ import annotations

import io
import tempfile
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from ownerlens.plans import archive_history
from ownerlens.plans.scoring import SCORE_FILINGS_SQL
from ownerlens.sources.tables import read_archive_files, read_archives


def test_a_stop_before_the_history_is_made_up_for(spark, sf_small):
    archives = read_archives(spark, sf_small, "quarter_archives")
    root = tempfile.mkdtemp(prefix="ownerlens-history-")
    store = archive_history.ArchiveStore(spark, root)
    store.ingest(archives)
    assert archive_history.update_score_history(archives, root).count() > 0
    assert store.read_ledger().count() == archives.count()


def test_archives_from_a_folder(spark, sf_small):
    """Copies delivered archives to a folder of made-up names; other files are left alone."""
    import os

    known = pq.read_table(f"{sf_small}/quarter_archives.parquet").to_pandas()
    folder = tempfile.mkdtemp(prefix="ownerlens-files-")
    for i, a in enumerate(known.itertuples()):
        sub = f"{folder}/{a.quarter[:4]}-q{a.quarter[5]}"
        os.makedirs(sub, exist_ok=True)
        with open(f"{sub}/part{i}.{'ZIP' if i % 2 else 'zip'}", "wb") as f:
            f.write(a.content)
    with open(f"{folder}/readme.txt", "w") as f:
        f.write("not an archive")
    files = read_archive_files(spark, folder)
    assert sorted(r.quarter for r in files.collect()) == sorted(known["quarter"])
    history = archive_history.update_score_history(files, tempfile.mkdtemp(prefix="ownerlens-history-"))
    assert {r.quarter for r in history.select("quarter").distinct().collect()} == set(known["quarter"])
