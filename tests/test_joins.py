"""Size-checked joins: the broadcast and the shuffle fallback give the same rows."""

from collections import Counter

import pytest

from skyfold.functions.joins import join_small


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_both_paths_agree(spark, how):
    big = spark.createDataFrame([(i % 7, i) for i in range(200)] + [(None, -1)], "k int, v int")
    keys = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (None, "n")], "k int, tag string")
    if how in ("left_anti", "left_semi"):
        keys = keys.select("k")
    broadcast = Counter(map(tuple, join_small(big, keys, "k", how).collect()))
    fallback = Counter(map(tuple, join_small(big, keys, "k", how, limit=0).collect()))
    plain = Counter(map(tuple, big.join(keys, "k", how).collect()))
    assert broadcast == fallback == plain
