"""Byte-level BPE against another library's encoding of whole texts, and round trips; the texts are made up."""

import os
import random
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from hourlyframe.llm import byte_bpe as B


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return f"{folder}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def plain(ranks_path):
    return tiktoken.Encoding("plain", pat_str=B.PATTERN, mergeable_ranks=B.read_ranks(ranks_path), special_tokens={}).encode_ordinary


ODD = ["", " ", "  \n ", "a", " a  b ", "it's he'd 'S", "<|endoftext|> <s>", "é é 　x y ", "\x00\x1c\x85 z", "🙂🙂 👩‍👩‍👧 🙂", "नमस्ते दुनिया 世界你好",
       "x" * 5000, "ab " * 3000, " - " * 40, "=" * 777, "١٢٣ ½ Ⅷ", "\U0001d400\U00018e27 \U00016ea7a"]


def test_ids_equal_those_of_whole_texts(ranks_path, plain, monkeypatch):
    matches = B.Matches(B.bpe_tokenizer(B.read_ranks(ranks_path)), {})
    rng = random.Random(2)
    letters = ["ab", "hae", "ana ", " \n\t", "=-", "0123 ", "é€a🙂 ", "the 'sS"]
    texts = ODD + ["".join(rng.choice(some) for _ in range(rng.randrange(60))) for some in letters * 500]
    texts += ["".join(f"a{chr(c)}1{chr(c)} {chr(c)}{chr(c)}." for c in range(a, a + 256)) for a in range(0, 0x10000, 256) if not 0xD7 < a >> 8 < 0xE0]
    for piece in (B.PIECE, 50):  # cut in many places as well
        monkeypatch.setattr(B, "PIECE", piece)
        for text in texts:
            ids = array("i")
            matches.encode(text, ids)
            assert ids.tolist() == plain(text), text


def test_table_there_and_back(spark, ranks_path, plain):
    rows = [(i % 9 or None, t, "old") for i, t in enumerate([*ODD, None, "the", "the"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").withColumn("ids", B.token_ids(F.col("text"), ranks_path, spark))
    ids = F.col("ids")
    got = df.select("text", "ids", B.decoded_bytes(ids, ranks_path, spark).alias("back"), B.token_texts(ids, ranks_path, spark).alias("texts"),
                    B.token_places(F.col("text"), ids, ranks_path, spark).alias("places")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        assert r.ids == plain(text) and bytes(r.back) == text.encode() and "".join(r.texts) == text
        spans = [text[p.start:p.end] for p in r.places]
        assert all(t in s or not t for t, s in zip(r.texts, spans, strict=True)) and all(spans)
    assert df.where("false").select(B.decoded_bytes(ids, ranks_path, spark)).count() == 0


def test_ids_that_are_no_whole_text(spark, ranks_path, plain):
    smile = plain("🙂")
    assert len(smile) > 1
    df = spark.createDataFrame([(0, smile[:-1]), (1, [*smile[1:], *plain(" a")]), (2, None), (3, [10**6]), (4, [None]), (5, [])], "n int, ids array<int>")
    got = {r.n: r for r in df.select("n", B.decoded_bytes(F.col("ids"), ranks_path, spark).alias("b"),
                                     B.token_texts(F.col("ids"), ranks_path, spark).alias("t")).collect()}
    assert "🙂".encode().startswith(bytes(got[0].b)) and set("".join(got[0].t)) == {"�"}
    assert "".join(got[1].t).strip("�") == " a"
    assert got[2].b is None and got[2].t is None and got[3].b is None and got[3].t == ["�"] and got[4].b is None
    assert bytes(got[5].b) == b"" and got[5].t == []
