"""Physical plans: one XML parse per scan, no Python in the hot path, no cartesian product."""

from answerlens import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf0001):
    plan = _plan(q.answer_features(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_parses_each_line_once_and_prunes(spark, sf0001):
    df = q.scan_votes(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_xml") == 1
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The row-prefix test reaches the Parquet scan as a pushed filter.
    assert "StringStartsWith(line,  <row )" in plan
