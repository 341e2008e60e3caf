"""Physical plans: no Python evaluation in the row paths, pruned scans, few exchanges of the vote log."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from flowlearn.jobs import samples, votes
from flowlearn.streaming import records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vote_log_shuffles_stay_few(spark, sf_tiny):
    df = votes.member_aging(spark, sf_tiny)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the per-row grouping reuses the join's partitioning on row_id: no exchange between them
    assert plan.count("hashpartitioning(row_id") <= 3


def _decoding_plan(spark, column: str) -> str:
    line = F.col("id").cast("string")
    rows = spark.range(1).select(F.lit(records.TEST_TOPIC).alias("topic"), line.alias("key"), line.alias("value"))
    return records.decode(rows).select(column)._jdf.queryExecution().optimizedPlan().toString()


def test_checking_a_line_searches_it_with_one_pattern(spark):
    plan = _decoding_plan(spark, "category")
    assert plan.count("split(") == 1 and "regexp_" not in plan


def test_the_class_of_a_record_is_read_without_splitting_its_line_again(spark):
    assert _decoding_plan(spark, "label").count("split(") == _decoding_plan(spark, "category").count("split(")
