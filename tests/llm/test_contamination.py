import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from skyfold.llm import contamination
from skyfold.llm.contamination import BenchmarkIndex, is_contaminated, remove_contaminated, search_benchmark, search_shard, words_hit

rng = random.Random(11)
WORDS = [f"w{i}" for i in range(40)] + ["É", "x-y", "Zoë"]


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, width):
    words, hit, found, longest = words_of(text), set(), set(), 0
    for item_id, item in items:
        own = words_of(item)
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(item_id)} - {"None"}
                    n = size
                    while words[j + n : j + n + 1] == own[i + n : i + n + 1] != []:
                        n += 1
                    longest = max(longest, n)
    return len(words), len(hit), sorted(found), longest


def some(n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.mark.parametrize("block", [1 << 25, 300])
def test_matches_a_plain_search(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(contamination, "SHARD_BYTES", 2000)
    items = [(i, some(rng.randint(5, 30))) for i in range(12)] + [(12, None), (13, "..."), (14, "w1 W2 w3"), (None, some(9)), (3, some(9))]
    texts = [None, "", "w1", "!w1 w2, w3"]
    for _ in range(60):
        a, b = rng.choice(items)[1] or "", rng.choice(items)[1] or ""
        texts.append(f"{some(rng.randint(0, 20))} {a[rng.randint(0, 9):].upper()}, {b}; {some(rng.randint(0, 60))}")
    docs = make_docs(enumerate(texts)).selectExpr("*", "1 as items", "2 as row")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = search_benchmark(docs, benchmark, width=7).select("*", words_hit().alias("n_hit"), is_contaminated().alias("bad")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found, longest = plain_search(r["row"]["text"], items, 7)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, found)
        assert r.bad == (hit > 0 and 20 * hit >= n)
        # A block sees its own items only, so a match is as long as the best of them.
        assert r.longest_match == longest


def test_removal_keeps_columns_and_clean_rows(spark, make_docs):
    passage = some(20)
    docs = make_docs([(1, passage), (2, some(50)), (3, None), (None, passage)]).withColumn("spans", F.lit(1))
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0


def test_memory_grows_with_the_words_of_an_item():
    words = [f"n{i}" for i in range(100_000)]
    half = len(words) // 2
    text = " ".join(words[half:] + ["between"] + words[: half + 5])
    tracemalloc.start()
    index = BenchmarkIndex([("long", " ".join(words)), ("short", "n7 n8")], 13)
    found = search_shard([text.encode(), b"n6 n7 n8 n9"], index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == (len(words) + 6, [{"start": 0, "end": half}, {"start": half + 1, "end": len(words) + 6}], ["long", "short"], half + 5)
    assert found[1] == (4, [{"start": 1, "end": 3}], ["short"], 2)
    assert peak < 100 << 20
