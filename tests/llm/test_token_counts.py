"""Token counts against the tokenizer's own encoding of whole texts; the texts are made up."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hourlyframe.llm.token_counts import counter, with_token_counts


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return f"{folder}/piece_bpe_32k.model"


ODD = ["", " ", "   ", "a", " a", "a ", "a  b", "\n\n a\t b\r\n", "<s> </s><unk>", "▁x▁ ▁y", "é é 　  x", "\x00 a\x00", "🙂🙂 🙂", "x" * 5000,
       "ab " * 3000, " - " * 40, "ﬁ ½ ™ ​ z"]


def test_counts_equal_those_of_whole_texts(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abé  \n.,<▁▁🙂\t1") for _ in range(rng.randrange(60))) for _ in range(3000)]
    count = counter(model.serialized_model_proto(), {"a": 1})
    assert [count(t) for t in texts] == [len(model.encode(t)) for t in texts]
    assert count(None) == 0


def test_table_with_nulls_repeats_and_a_clashing_column(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rows = [(i % 9 or None, t, "old") for i, t in enumerate([*ODD, None, "the", "the"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = with_token_counts(df, "text", model_path)
    assert got.columns == df.columns
    assert sorted((r.text or "", r.n_tokens) for r in got.collect()) == sorted((t or "", len(model.encode(t or ""))) for _, t, _ in rows)
    assert with_token_counts(df.where("false"), "text", model_path).count() == 0
