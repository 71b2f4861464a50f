"""The stages on made-up documents, alone and together."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string"


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(1)
    words = {x: [x + "".join(rng.choice("aeiourstn") for _ in range(rng.randrange(1, 7))) for _ in range(800)] for x in "kz"}

    def prose(lang, n):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    item, passage = prose("k", 30), prose("z", 90)
    texts = [prose(x, rng.randrange(20, 300)) for x in "kz" * 60]
    texts += [texts[0], texts[1], None, "", "12 34", "é" * 50_000]
    texts += [prose("k", 40) + " " + item + " " + prose("k", 40), prose("z", 50) + "\n" + passage, passage + "\n" + prose("z", 70)]
    rows = [(i, t, {"k": "kk", "z": "zz"}.get((t or " ")[0]), "s", len(t or ""), "r", "k") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose("k", 50), None, None, None, None, None), (None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts, passage


def test_each_stage_decides_what_it_says(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "near_duplicates", "repeats", "decontamination", "packing"]

    def ids(df):
        assert df.columns == docs.columns
        return sorted(r.doc_id for r in df.select("doc_id").collect() if r.doc_id is not None)

    everyone = ids(docs)
    assert ids(stages["language"](spark, docs, folder)) == [i for i in everyone if i not in (122, 123, 124)]
    left = stages["near_duplicates"](spark, docs, folder)
    assert ids(left) == [i for i in range(len(texts)) if i not in (120, 121, 123)]
    assert left.where("doc_id is null").count() == 1
    cut = {r.doc_id: r for r in stages["repeats"](spark, docs, folder).collect()}
    assert cut[127].text == texts[127][:-len(passage)] and cut[128].text == texts[128][len(passage):]
    assert cut[127].n_chars == len(cut[127].text) and cut[2].text == texts[2] and cut[122].text is None and cut[2].kept == "k"
    assert ids(stages["decontamination"](spark, docs, folder)) == [i for i in everyone if i != 126]


def test_passages_of_just_over_fifty_words_are_cut(spark, corpus):
    folder, texts, _ = corpus
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choice("aeiourstn") for _ in range(rng.randrange(1, 10))) for _ in range(n))

    passage = prose(51)
    assert 250 < len(passage) < 400
    rows = [(i, f"{a}\n{passage}\n{b}", None, None, 0, None, None) for i, (a, b) in enumerate([(prose(60), prose(70)), (prose(80), prose(50))])]
    cut = dict(corpus_pipeline.STAGES)["repeats"](spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert sorted(r.text for r in cut) == sorted(t.replace(f"\n{passage}\n", "") for _, t, *_ in rows)


def test_all_stages_and_an_empty_table(spark, corpus, tmp_path):
    folder, texts, _ = corpus
    out = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in out if r.doc_id is not None) == [i for i in range(len(texts)) if i not in (120, 121, 122, 123, 124, 126)]
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
