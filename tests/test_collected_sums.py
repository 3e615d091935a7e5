from __future__ import annotations

from foldwise.models.wide_logistic import WideLogistic
from tests.support.traffic import traffic


def test_wide_logistic_collects_one_compact_vector_per_pass(spark):
    df = spark.range(80_000, numPartitions=4).selectExpr(
        "string(id % 40000) AS shop", "rand(1) < 0.3 AS hit", "id"
    )
    with traffic(spark) as stats:
        model = WideLogistic(["id"], ["shop"], max_passes=4).fit(df, "hit")
    assert stats.collected < 16 * 40_000 * model.passes
