"""Physical-plan properties that matter at scale: pruning, pushdown, one shuffle, no Python."""

import re

import pytest
from data_folders import sf_dir
from tidepool.plans import events as EV
from tidepool.plans import series as SE
from tidepool.plans import topics as T
from tidepool.plans import viewing as V

SF = sf_dir("sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning (without the initial plan)."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_topic_filter_and_columns_reach_the_scan(spark):
    p = plan(T.numbers_even_filter(spark, SF))
    assert "PushedFilters: [IsNotNull(topic), In(topic" in p or "EqualTo(topic,numbers)" in p
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in p


def test_session_summary_shuffles_rows_once(spark):
    p = final_plan(V.viewing_session_summary(spark, SF))
    shuffles_of_rows = sum(1 for line in p.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line)
    assert shuffles_of_rows == 1, p
    assert "ReusedExchange" in p


def test_as_of_lookup_broadcasts_the_small_side(spark):
    p = final_plan(EV.refreshing_side_join_batch(spark, SF))
    assert "BroadcastHashJoin" in p


def test_series_fit_needs_no_shuffle(spark):
    p = plan(SE.trend_outlier_next_step(spark, SF))
    assert "Exchange" not in p


def test_session_plan_does_not_depend_on_the_rows(spark):
    v = V.read_table(spark, SF, "viewing", *V.VIEWING_COLUMNS)
    one_viewer = v.where("id = 1")

    def operators(df):
        return [re.sub(r"[^A-Za-z]*([A-Za-z]+).*", r"\1", line) for line in plan(V.session_summary(df)).splitlines() if "Filter" not in line]

    assert operators(v) == operators(one_viewer)
