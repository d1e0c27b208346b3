"""The scores CSV keeps every value on a round trip."""

from __future__ import annotations

import tempfile

from ownerlens.schemas import SCORES
from ownerlens.sources import csv_io


def test_round_trip_keeps_awkward_text(spark):
    base = {f.name: (1.5 if f.dataType.typeName() == "double" else 2 if f.dataType.typeName() == "long" else "x")
            for f in SCORES.fields}
    # Names made up for the test: commas, quotes, tabs, newlines, surrounding
    # spaces and words that other readers turn into nulls.
    names = ['Smith, "Bob"', "\tTab\tName ", " lead and trail ", "line\nbreak", "None", "NA", "Ünïcödé"]
    rows = []
    for i, n in enumerate(names):
        r = dict(base, person_name=n, company_name=f"Co {i}", total_reported_transaction_value=12345678.9 * i)
        rows.append(tuple(r[f.name] for f in SCORES.fields))
    df = spark.createDataFrame(rows, SCORES)
    path = tempfile.mkdtemp(prefix="ownerlens-csv-") + "/scores"
    csv_io.write_scores_csv(df, path)
    back = csv_io.read_scores_csv(spark, path)
    assert back.columns == list(SCORES.fieldNames())
    got = sorted((r.person_name, r.total_reported_transaction_value) for r in back.collect())
    assert got == sorted((n, 12345678.9 * i) for i, n in enumerate(names))
    header = open(next(p for p in __import__("glob").glob(path + "/part-*.csv")), encoding="utf-8").readline()
    assert header.strip().split(",")[:2] == ["person_name", "owner_type"]
