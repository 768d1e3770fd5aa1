import hashlib
import random

import pytest

from skyfold.llm import subwords
from skyfold.llm.bpe import token_digests
from skyfold.llm.queries import piece_file
from skyfold.llm.subwords import PieceEncoder, PieceVocabulary, decode_documents, encode_documents


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(piece_file())


def odd_texts():
    r = random.Random(1)
    alphabet = ["a", "th", "the", "ing", "T", "he", " ", "  ", "▁", "\n", "\t", "9", "12", "é", "é", "語", "日本", "🙂", ".", "</s>"]
    alphabet += ["<0x0A>", "\x00", " " * 15, " " * 33]
    mixed = ["".join(r.choices(alphabet, k=r.randint(1, 300))) for _ in range(400)]
    endless = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (255, 256, 257, 3000)]
    return ["", *mixed, *endless, "a" * 2000, "日本語" * 300, *(" " * n + "x" * (n % 2) for n in range(70))]


@pytest.mark.parametrize("block", [subwords.BLOCK, 40])
def test_ids_equal_those_of_the_library(vocabulary, monkeypatch, block):
    monkeypatch.setattr(subwords, "BLOCK", block)
    monkeypatch.setattr(subwords, "REMEMBERED", 100 * block)
    texts = odd_texts()
    found = PieceEncoder(vocabulary).encode(texts)
    assert [ids.tolist() for ids in found] == vocabulary.processor().encode(texts, add_eos=True)


def test_documents_keep_their_rows_and_decode_to_their_text(make_docs, vocabulary):
    texts = [None, *odd_texts()]
    docs = make_docs([*enumerate(texts), (None, "no id"), (3, "again")]).selectExpr("*", "1 as token_ids")
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    decoded = sorted((r.doc_id is None, r.doc_id or 0, r.decoded) for r in rows)
    given = [*((False, i, t or "") for i, t in enumerate(texts)), (False, 3, "again"), (True, 0, "no id")]
    assert decoded == sorted((a, b, text.replace("▁", " ")) for a, b, text in given)


def test_digests_and_empty_table(make_docs, vocabulary):
    encoded = encode_documents(make_docs([(1, "a b"), (2, None)]), vocabulary)
    found = {r.doc_id: r for r in token_digests(decode_documents(encoded, vocabulary)).collect()}
    ids = " ".join(map(str, vocabulary.processor().encode("a b", add_eos=True)))
    assert found[1].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert found[1].decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert (found[2].n_tokens, found[2].decoded_sha256) == (1, hashlib.sha256(b"").hexdigest())
    assert encode_documents(make_docs([]), vocabulary).collect() == []
