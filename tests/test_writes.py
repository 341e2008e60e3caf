"""Tables and files that jobs write: indexed text, quarantine, typed named-column table."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from flowlearn.jobs import bot
from flowlearn.sources.tables import read_table


def test_ingest_bot_flows_writes_index_and_report(spark, sf_small, tmp_path):
    out = str(tmp_path / "bot")
    rows = bot.ingest_bot_flows(spark, sf_small, out_dir=out)
    index = spark.read.parquet(os.path.join(out, "label_index"))
    report = spark.read.parquet(os.path.join(out, "unparsable"))
    raw = read_table(spark, sf_small, "bot_flows")
    assert rows.count() == raw.where(F.col("label").isNotNull()).count()
    assert index.count() == raw.where(F.col("label").isNotNull()).select("label").distinct().count()
    assert report.count() > 0 and report.where(F.size("unparsable") == 0).count() == 0
