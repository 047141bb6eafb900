"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import os

from apotheca.operators import dispense
from apotheca.plans.daily_job import daily_frames
from apotheca.sources.tables import read_table
from tests.conftest import data_root


def _folder() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_published_rows_join_their_summaries_without_a_shuffle(spark):
    frames = daily_frames(read_table(spark, _folder(), "daily_uploads"))
    plan = frames.published._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_feed_scan_prunes_columns_and_pushes_the_quantity_test(spark):
    lines = read_table(spark, _folder(), "dispense_lines")
    classes = read_table(spark, _folder(), "drug_classes")
    valid = dispense.validated_lines(lines, classes, dispense.ROLLUP_COLUMNS)
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert "receipt_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "SortAggregate" not in plan


def test_rollup_has_two_shuffles_and_no_sort_aggregate(spark):
    lines = read_table(spark, _folder(), "dispense_lines")
    classes = read_table(spark, _folder(), "drug_classes")
    days = dispense.daily_rollup(dispense.validated_lines(lines, classes, dispense.ROLLUP_COLUMNS))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
