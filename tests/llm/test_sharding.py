import zlib
from collections import Counter

from pyspark.sql import functions as F

from skyfold.llm.sharding import assign_shards, permuted


def test_permutation_covers_every_place(spark):
    for n in (1, 2, 3, 5, 17, 100, 4099):
        places = spark.range(n).select(permuted(F.col("id"), n, key=3).alias("p"))
        assert sorted(r.p for r in places.collect()) == list(range(n))


def test_shards_are_even_gapless_and_reproducible(make_docs):
    texts = [None, "", "é", "same", "same"]
    docs = make_docs([(i if i % 7 else None, texts[i % 5]) for i in range(203)] + [(1, "é")] * 40)
    rows = assign_shards(docs, 8).collect()
    assert len(rows) == 243
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    again = assign_shards(docs.repartition(5), 8).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert sorted(map(repr, rows)) != sorted(map(repr, assign_shards(docs, 8, key=1).collect()))


def test_sizes_and_checksums(make_docs):
    found = {r.doc_id: r for r in assign_shards(make_docs([(1, "né"), (2, None)]).withColumn("shard", F.lit("x"))).collect()}
    assert (found[1]["size"], found[1].text_crc32) == (4, zlib.crc32("né".encode()))
    assert (found[2]["size"], found[2].text_crc32, found[2].grown_shard) == (1, 0, None)


def test_empty_table(make_docs):
    assert assign_shards(make_docs([])).collect() == []
