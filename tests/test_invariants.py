"""Results do not depend on partitioning; counts reconcile."""

from __future__ import annotations

import pytest
from wayfarer.operators import groups, ranking, status
from wayfarer.sources.tables import read_table


def test_ids_unique_and_dense(spark, data_dir):
    lines_df = read_table(spark, f"{data_dir}/odd", "upload_lines")
    ids = [r.id for r in ranking.assign_ids(lines_df, ["upload_id"], "line_no").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_positions_number_a_null_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5), ("b", 4)], "g string, v int")
    got = sorted(
        ((r.g, r.v, r.pos) for r in ranking.positions(df.repartition(3), ["v"], "pos", group=["g"]).collect()),
        key=repr,
    )
    assert got == sorted([(None, 1, 1), (None, 3, 2), ("a", 2, 1), ("a", 5, 2), ("b", 4, 1)], key=repr)
    flat = sorted(r.pos for r in ranking.positions(df, ["v"], "pos").collect())
    assert flat == [1, 2, 3, 4, 5]
    totals = ranking.positions(df, ["v"], "pos", group=["g"], total_col="total").select("g", "total").distinct()
    assert {r.g: r.total for r in totals.collect()} == {None: 2, "a": 2, "b": 1}
