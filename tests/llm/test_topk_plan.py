"""The vector search keeps its index off the driver."""

from __future__ import annotations

from churnforge.llm import topk


def test_index_is_never_broadcast(spark):
    vectors = spark.createDataFrame([(i, [i % 7, i % 5, 1]) for i in range(300)], "vec_id long, vector array<long>")
    found = topk.search(topk.build_index(vectors, 3), vectors.where("vec_id % 50 = 0"), 3, 5)
    assert len(found.collect()) == 30
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
