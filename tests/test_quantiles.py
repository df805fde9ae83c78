import random

import numpy as np
import pytest

from walletlake.operators.quantiles import exact_quantiles

FRACTIONS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_per_group_equal_numpy(spark):
    rng = random.Random(3)
    values = {"wide": [rng.randrange(-(10**12), 10**12) for _ in range(501)], "hot": [500] * 900 + [7, 70_000], "one": [-3], "two": [1, 200_000]}
    rows = [(group, value) for group, some in values.items() for value in some] + [("hot", None), ("empty", None), (None, 5)]
    found = {r["group"]: r for r in exact_quantiles(spark.createDataFrame(rows, "group string, value bigint"), "value", FRACTIONS, ["group"]).collect()}
    assert set(found) == set(values)
    for group, some in values.items():
        assert found[group]["n"] == len(some)
        assert found[group]["quantiles"] == pytest.approx(np.quantile(some, FRACTIONS).tolist())


def test_quantiles_without_groups(spark):
    frame = spark.createDataFrame([(n,) for n in (4, 1, 3, 2)], "value bigint")
    assert exact_quantiles(frame, "value", [0.5]).first()["quantiles"] == [2.5]
