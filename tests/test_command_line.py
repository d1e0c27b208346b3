"""The command line, from a folder of ZIP archives to exported screens."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq

from ownerlens.__main__ import main
from ownerlens.schemas import SCORE_COLUMNS
from ownerlens.sources.csv_io import READ_OPTIONS, read_scores_csv


def test_archives_to_screens(spark, sf_small):
    root = tempfile.mkdtemp(prefix="ownerlens-cli-")
    files = os.path.join(root, "files")
    os.makedirs(files)
    known = pq.read_table(f"{sf_small}/filing_archives.parquet").to_pandas()
    for i, content in enumerate(known["content"]):
        with open(f"{files}/{i}.zip", "wb") as f:
            f.write(content)
    main(["archives", "--files", files, "--output", f"{root}/scores"])
    scores = spark.read.parquet(f"{root}/scores").toPandas()
    assert len(scores) > 0

    main(["screen", "--scores", f"{root}/scores", "--export", f"{root}/csv", "--owner-types", "Entity",
          "--tiers", "2", "3", "--min-score", "55"])
    kept = scores[(scores.owner_type == "Entity") & scores.capacity_tier.str.contains("Tier [23]") & (scores.capacity_signal_score >= 55)]
    assert read_scores_csv(spark, f"{root}/csv").count() == len(kept) > 0

    with open(f"{root}/screens.json", "w") as f:
        json.dump([{"name": "funds", "owner_types": ["Entity"], "person": "fund|trust"}, {"name": "all", "min_score": 0}], f)
    main(["screens", "--scores", f"{root}/scores", "--screens", f"{root}/screens.json", "--export", f"{root}/screens"])
    exported = spark.read.options(**READ_OPTIONS).csv(f"{root}/screens/screen=all")
    assert exported.columns == list(SCORE_COLUMNS) and exported.count() == len(scores)
    funds = scores[(scores.owner_type == "Entity") & (scores.capacity_signal_score >= 50) & scores.person_name.str.contains("fund|trust", case=False)]
    assert spark.read.options(**READ_OPTIONS).csv(f"{root}/screens/screen=funds").count() == len(funds) > 0
