"""Readers of raw files: numbered text lines and header CSV files."""

from __future__ import annotations

import os

from flowlearn.sources import bot_flows as bf


def test_read_header_csv_keeps_text(spark, tmp_path):
    # made-up named-column rows, one with a leading blank and one with junk
    header = ",".join([*bf.BOT_FEATURES, "label"])
    rows = [",".join(["1"] * 10 + ["DoS"]), ",".join([" 2"] + ["n/a"] * 9 + ["normal"])]
    (tmp_path / "flows.csv").write_text("\n".join([header, *rows]) + "\n")
    df = bf.read_header_csv(spark, str(tmp_path / "flows.csv"))
    got = sorted(r["label"] for r in df.collect())
    assert got == ["DoS", "normal"]
    typed = bf.cast_features(df.withColumn("line_no", df["pkt_seq"].cast("long")))
    vals = sorted((r["pkt_seq"], r["dur_stddev"]) for r in typed.collect())
    assert vals == [(1.0, 1.0), (2.0, None)]
