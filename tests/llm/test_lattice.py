import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.llm import lattice, likelihood
from skyfold.llm.language import identify_languages, training_words
from skyfold.llm.lattice import Lattice, fit, read_pieces
from skyfold.llm.likelihood import score_documents
from skyfold.llm.queries import piece_file

rng = random.Random(6)
PIECES = sorted({bytes([b]) for b in range(256)} | {b" a", b" ab", b"ab", b"ba", b"bab", b"aba", b"abab", b"b" * 5, "é".encode()})
PROBS = np.array([rng.random() for _ in PIECES])
PROBS /= PROBS.sum()


def splits(word):
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if word[:i] in PIECES:
            for rest in splits(word[i:]):
                yield [word[:i], *rest]


def probability(split):
    return math.prod(PROBS[PIECES.index(p)] for p in split)


def test_score_is_the_sum_over_all_splits():
    words = [b" " + "".join(rng.choices("abé", k=rng.randint(0, 9))).encode() for _ in range(60)]
    found = Lattice(PIECES).score(words, np.log(np.stack([PROBS, PROBS], axis=1)))
    for word, score in zip(words, found):
        assert score == pytest.approx(math.log(sum(map(probability, splits(word)))))


def test_long_words_have_the_same_score_as_by_hand():
    word = b" " + b"ab" * 60
    single = {p: PROBS[i] for i, p in enumerate(PIECES)}
    sums = [1.0] + [0.0] * len(word)
    for j in range(1, len(word) + 1):
        sums[j] = sum(sums[i] * single.get(word[i:j], 0) for i in range(max(0, j - 6), j))
    assert Lattice(PIECES).score([word, b" a"], np.log(PROBS)[:, None])[0, 0] == pytest.approx(math.log(sums[-1]))


def test_expected_counts_weigh_the_splits():
    words, times = [b" abab", b" bbbbbba"], np.array([3, 2])
    found = Lattice(PIECES).expected(words, times, np.array([0, 1]), np.log(np.stack([PROBS, PROBS], axis=1)))
    want = np.zeros(found.shape)
    for k, word in enumerate(words):
        total = sum(map(probability, splits(word)))
        for split in splits(word):
            for piece in split:
                want[PIECES.index(piece), k] += times[k] * probability(split) / total
    assert np.allclose(found, want)


def test_long_words_have_the_same_expected_counts(monkeypatch):
    words = [b" " + "".join(rng.choices("abé", k=k)).encode() for k in (3, 50, 60)]
    args = words, np.array([3, 2, 1]), np.array([0, 1, 1]), np.log(np.stack([PROBS, PROBS[::-1]], axis=1))
    found = Lattice(PIECES).expected(*args)
    monkeypatch.setattr(lattice, "LONG", 4)
    assert np.allclose(found, Lattice(PIECES).expected(*args))


def test_fit_raises_the_likelihood(spark):
    counts = [(0, b" abab", 500), (0, b" ba", 300)]
    words = spark.createDataFrame(counts, "model long, word binary, n long")
    scores = Lattice(PIECES).score
    total = lambda logs: sum(n * s for (_, _, n), s in zip(counts, scores([w for _, w, _ in counts], logs)[:, 0]))
    steps = [total(fit(words, 1, PIECES, PROBS, rounds=k, prior=1.0)) for k in range(4)]
    assert steps == sorted(steps) and steps[3] > steps[0] + 100


@pytest.mark.parametrize("block", [1 << 24, 10])
def test_base_score_matches_plain_counts(make_docs, monkeypatch, block):
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", block)
    texts = [None, "", "The cat", "the CAT sat\n\x0bon it", "dog", "x" * 90, "cat cat", "Été été"]
    docs = make_docs([*enumerate(texts), (None, "cat")]).selectExpr("*", "1 as word")
    held = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))
    rows = score_documents(docs.repartition(3), held, piece_file()).collect()
    lower = lambda t: ["".join(c.lower() if c < "\x80" else c for c in w) for w in (t or "").split()] + ["\n"]
    train = [w for i, t in [*enumerate(texts), (None, "cat")] if i is None or i % 4 != 2 for w in lower(t)]
    assert len(rows) == 9
    for r in rows:
        tokens = lower("cat" if r.doc_id is None else texts[r.doc_id])
        base = sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in train for w in tokens), len(train))
        assert r.base_score == pytest.approx(base)
        assert r.held_out == (r.doc_id is not None and r.doc_id % 4 == 2) and -1000 < r.score < 0
    assert score_documents(docs.limit(0), held, piece_file()).collect() == []


def test_training_lowers_the_letters_that_scoring_lowers(make_docs):
    found = training_words(make_docs([(1, "Der ÉTÉ der", "de")]), 100)
    assert sorted(map(tuple, found.collect())) == [("de", "der", 2), ("de", "ÉtÉ", 1)]


def test_languages_of_held_out_texts(make_docs):
    english = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were when".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()
    text = lambda words: " ".join(rng.choices(words, k=40))
    rows = [(i, text(german if i % 2 else english), "de" if i % 2 else "en") for i in range(80)]
    docs = make_docs(rows + [(100, None, "en"), (101, "12 + 3", "de"), (None, text(german), None), (102, "", None)])
    found = identify_languages(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)), piece_file()).collect()
    assert len(found) == 84
    for r in found:
        want = "de" if r.doc_id is None else "und" if r.doc_id >= 100 else rows[r.doc_id][2]
        assert r.lang_pred == want and 0 <= r.score <= 1
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False), piece_file())
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(False), piece_file()).collect() == []


def test_vocabulary_has_every_byte_and_sums_to_one():
    pieces, guess = read_pieces(piece_file())
    assert {bytes([b]) for b in range(256)} <= set(pieces) and guess.sum() == pytest.approx(1) and guess.min() > 0
