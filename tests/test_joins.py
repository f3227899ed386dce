"""Thinning out a big table before it is joined."""

import pytest

from answerlens.plans import joins


@pytest.mark.parametrize(("most_bits", "most_rows"), [(joins.MOST_BITS, 10_000), (2**15, 20_000)])
def test_possible_matches_keep_all_wanted_rows_and_few_others(spark, monkeypatch, most_bits, most_rows):
    monkeypatch.setattr(joins, "MOST_BITS", most_bits)
    rows = spark.range(-30_000, 30_000).selectExpr("id", "id % 7 AS other")
    rows = rows.unionByName(rows.where("id = 8")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 1L AS other"))
    wanted = spark.range(-30_000, 30_000, 8).select("id")
    got = joins.possible_matches(rows, wanted, "id")
    assert got.columns == rows.columns
    kept = [r.id for r in got.collect()]
    assert {r.id for r in wanted.collect()} <= set(kept) and kept.count(8) == 2
    assert len(kept) < most_rows
    assert joins.possible_matches(rows, wanted.limit(0), "id").count() == 0
