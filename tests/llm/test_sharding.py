from collections import Counter, defaultdict

import pytest

from tokenlake.llm.sharding import permute, shuffle_into_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 10, 99, 1000, 1025])
def test_permutation_is_a_bijection(spark, total):
    from pyspark.sql import functions as F

    got = spark.range(total).select(permute(F.col("id"), F.lit(total).cast("long"), 7).alias("p"))
    assert sorted(r.p for r in got.collect()) == list(range(total))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.createDataFrame([(i % 700, "x" * (i % 5)) for i in range(1000)], "doc_id long, text string")
    first = shuffle_into_shards(rows, 7).collect()
    again = shuffle_into_shards(rows.repartition(13), 7).collect()
    assert Counter(first) == Counter(again)
    assert Counter((r.doc_id, r.text) for r in first) == Counter((r.doc_id, r.text) for r in rows.collect())
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_another_seed_gives_another_order(spark):
    rows = spark.range(500)
    a, b = (shuffle_into_shards(rows, 5, seed=s).orderBy("id").collect() for s in (1, 2))
    assert a != b


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "b")], "shard long, `a.b` string")
    got = shuffle_into_shards(rows, 3)
    assert got.columns == ["a.b", "shard", "slot"]
    assert got.count() == 4
    assert shuffle_into_shards(spark.createDataFrame([], "id long"), 3).count() == 0
