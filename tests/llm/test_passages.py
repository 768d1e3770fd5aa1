import random
from collections import defaultdict

from skyfold.llm.passages import find_repeated_passages

rng = random.Random(8)


def words(n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 500)}" for _ in range(n)]


def plain_passages(docs, size):
    texts = defaultdict(set)
    ids = defaultdict(set)
    for doc, text in docs:
        w = (text or "").lower().split()
        for i in range(len(w) - size + 1):
            key = tuple(w[i : i + size])
            texts[key].add(text)
            ids[key].add(doc)
    out = set()
    for doc, text in docs:
        w = (text or "").lower().split()
        copies = [d for d, t in docs if t == text]
        starts = [i for i in range(len(w) - size + 1) if len(texts[tuple(w[i : i + size])]) > 1 or len(set(copies)) > 1]
        spans = []
        for i in starts:
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + size
            else:
                spans.append([i, i + size])
        out |= {(doc, a, b) for a, b in spans}
    return out


def test_matches_a_plain_search(make_docs):
    shared = [words(n) for n in (12, 19, 20, 21, 45, 80)]
    docs = [(i, None if i == 9 else " ".join(words(rng.randint(0, 50)) + rng.choice(shared) + words(rng.randint(0, 70)) + rng.choice(shared)[3:])) for i in range(50)]
    docs += [(60, docs[2][1]), (61, docs[2][1]), (62, docs[4][1].upper()), (63, " ".join(shared[4] * 2)), (64, "")]
    rows = find_repeated_passages(make_docs(docs + [docs[5]]).selectExpr("*", "1 as at"), least_words=20).collect()
    assert len(rows) == len(set(rows))
    assert {(r.doc_id, r.start_word, r.end_word) for r in rows} == plain_passages(docs, 20)
    assert all(r.n_words == r.end_word - r.start_word >= 20 and r.first_doc_id <= r.doc_id for r in rows)


def test_no_documents_and_no_ids(make_docs):
    assert find_repeated_passages(make_docs([])).collect() == []
    text = " ".join(words(60))
    found = find_repeated_passages(make_docs([(None, text + " x"), (7, text)])).collect()
    assert {(r.doc_id, r.n_words, r.first_doc_id) for r in found} == {(None, 60, 7), (7, 60, 7)}
