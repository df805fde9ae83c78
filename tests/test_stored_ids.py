import pytest

from walletlake.operators.stored_ids import possibly_in


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "_id string")


@pytest.mark.parametrize("most_broadcast", [0, 10_000])
def test_every_common_id_passes_and_few_others_do(spark, most_broadcast):
    stored = [f"TXN_{n}" for n in range(20_000)] + [None, None, "", "TXN_5"]
    wanted = {f"TXN_{n}" for n in range(19_000, 21_000)} | {None}
    found = [row[0] for row in possibly_in(_ids(spark, stored), _ids(spark, wanted), most_broadcast).collect()]
    assert len(found) == len(set(found))
    assert set(found) >= set(stored) & wanted
    assert len(set(found) - wanted) <= (0 if most_broadcast else 19_000 * 0.05)


def test_the_history_is_filtered_before_it_is_shuffled(spark):
    stored, wanted = spark.range(5000).selectExpr("CAST(id AS STRING) _id"), _ids(spark, map(str, range(100)))
    plan = possibly_in(stored, wanted, most_broadcast=0)._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[plan.index("BroadcastHashJoin") : plan.index("Range (0, 5000")]
    assert "hashpartitioning" not in above_scan


def test_empty_sides(spark):
    for stored, wanted in (([], ["a"]), (["a"], []), ([], [])):
        assert possibly_in(_ids(spark, stored), _ids(spark, wanted), 0).count() == 0
