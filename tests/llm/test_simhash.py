import random

import numpy as np
import xxhash

from skyfold.llm.components import connected_components
from skyfold.llm.simhash import best_segments, fingerprint, group_near_duplicates, keep_one_of_each_group, near_pairs, segment_keys, text_fingerprints
from skyfold.llm.text import xxh64_of_spans

rng = random.Random(3)


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + k] for i in range(len(words) - k + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_reading():
    for n in (0, 1, 3, 4, 5, 60, 700):
        text = " \n".join(rng.choices(["Aé", "b", "C", "dd", "É"], k=n))
        assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_many_texts_are_hashed_together():
    texts = [" ".join(rng.choices(["Aé", "b" * 9, "C" * 40, "d" * 300], k=n)) for n in (0, 600, 1, 3, 0, 4, 256, 258, 5)]
    assert text_fingerprints([t.encode() for t in texts], 4).tolist() == [plain_fingerprint(t) for t in texts]
    assert text_fingerprints([b"", b" "], 4).tolist() == [0, 0]

    data = rng.randbytes(700)
    ends = np.arange(len(data) + 1)
    expected = [xxhash.xxh64_intdigest(data[n // 2 : n], 42) for n in ends.tolist()]
    assert xxh64_of_spans(data, ends // 2, ends, 42).tolist() == expected


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_pairs_are_exactly_those_within_the_distance(spark):
    values = {rng.getrandbits(64) for _ in range(30)}
    for x in [*values]:
        values |= {x ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 3, 4, 5, 6)}
    values = sorted(map(signed, values))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance, segments in ((4, 3), (4, 2), (3, 5), (0, 2), (8, 4)):
        found = {tuple(r) for r in near_pairs(table, distance, segments).collect()}
        mask = (1 << 64) - 1
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= distance}
    assert sum(len(ball) for *_, ball in segment_keys(3, 4)) == 46


def test_larger_tables_get_longer_segments():
    assert [best_segments(n, 4) for n in (0, 10**6, 10**9)] == [3, 3, 2]
    assert best_segments(10**6, 8) == 4


def test_components(spark):
    n = 300
    links = [(i, i + 1) for i in range(1, n) if i % 50] + [(7, 7), (None, 3), (400, 299), (299, 400)]
    rng.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: (i - 1) // 50 * 50 + 1 for i in range(1, n + 1)} | {400: 251}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups(make_docs):
    base = " ".join(f"w{rng.randint(0, 999)}" for _ in range(800))
    near = base.replace(base.split()[400], "changed", 1)
    docs = make_docs([(5, base), (9, near), (2, base), (7, "quite another text than that"), (8, None), (3, " "), (None, base), (7, "quite another text than that")])
    rows = group_near_duplicates(docs.selectExpr("*", "1 as fingerprint")).collect()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert len(rows) == 8
    assert found == {
        5: (f"{plain_fingerprint(base):016x}", 2), 2: (f"{plain_fingerprint(base):016x}", 2), None: (f"{plain_fingerprint(base):016x}", 2),
        9: (f"{plain_fingerprint(near):016x}", 2), 7: (f"{plain_fingerprint('quite another text than that'):016x}", 7),
        8: ("0" * 16, 3), 3: ("0" * 16, 3),
    }
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "7", "7", "None"]
    assert group_near_duplicates(docs.limit(0)).collect() == []
