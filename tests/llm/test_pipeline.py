import random

from corpus_pipeline import STAGES, run
from skyfold.llm.bpe import Vocabulary
from skyfold.llm.queries import rank_file

rng = random.Random(12)
VOCABULARY = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]


def paragraph(n):
    """Made-up words in random order."""
    return " ".join(rng.choices(VOCABULARY, k=n))


def test_stages_take_effect_and_clean_documents_stay(spark, make_docs, tmp_path):
    clean = ["\n".join(paragraph(30) for _ in range(6)) for _ in range(5)]
    question = paragraph(40)
    shared = "\n".join(paragraph(12) for _ in range(3))
    near = clean[0].replace("\n", " ")  # one line, so only its words give it away
    rows = [*enumerate(clean), (10, "spam " * 200), (11, None), (12, clean[1]), (13, near + " more"), (14, f"{paragraph(60)}\n{question}")]
    rows += [(20, f"{shared}\n{paragraph(80)}"), (21, f"{paragraph(80)}\n{shared}")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 20, 21]
    texts = dict(rows)
    assert all(found[i].text == texts[i] for i in (0, 1, 2, 3, 4, 20))
    assert found[21].text == texts[21].split("\n")[0]
    encode = Vocabulary(rank_file()).encoding().encode_ordinary
    assert all(r.token_ids == encode(r.text) for r in found.values())


def test_all_stages_but_the_last_return_documents(spark, make_docs, data_dir):
    docs = make_docs([(1, paragraph(60))])
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, data_dir).schema.names == docs.columns
