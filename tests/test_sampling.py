from collections import Counter

import numpy as np
import pytest

from farpoint import Centers
from farpoint.functions.draws import portable_draw, quick_draw
from farpoint.operators.micro_clusters import Census
from farpoint.operators.sampling import (
    fixed_size_sample,
    compute_sampling_rates,
    stratified_sample,
)

CENSUS = Census(Centers.numbered(np.eye(4)), np.array([3_000, 30, 10, 0]), min_size=0)

SAMPLERS = {
    "portable": lambda df, seed: stratified_sample(
        df, CENSUS, portable_draw("id", seed)
    ),
    "quick": lambda df, seed: stratified_sample(df, CENSUS, quick_draw("id", seed)),
    "fixed size": lambda df, seed: fixed_size_sample(df, "id", seed),
}


def members(spark, n_partitions):
    cluster_expr = (
        "CASE WHEN id < 3000 THEN 0 WHEN id < 3030 THEN 1 ELSE 2 END cluster_id"
    )
    return spark.range(3_040, numPartitions=n_partitions).selectExpr("id", cluster_expr)


def test_sampling_rates_are_capped_at_one():
    assert compute_sampling_rates(CENSUS).tolist() == [0.01, 1, 1, 1]


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_depends_on_seed_but_not_partitioning(spark, draw):
    baseline, repartitioned, reseeded = (
        set(draw(members(spark, n_partitions), seed).collect())
        for n_partitions, seed in [(1, 1), (7, 1), (7, 2)]
    )
    assert baseline == repartitioned != reseeded
    counts = Counter(row.cluster_id for row in baseline)
    assert (counts[0], counts[1], counts[2]) == (pytest.approx(30, abs=16), 30, 10)
