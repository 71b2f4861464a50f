"""SimHash groups against a brute-force comparison of all pairs; the texts are made up."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hourlyframe.llm.components import connected_components
from hourlyframe.llm.simhash import close_links, near_duplicates, simhash


def slow_simhash(text, width):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", " \t\n", "One", "a B", "a b c", "É é x\x0by  z É", "a b c d " * 9, "a b c d e"])
def test_fingerprint_is_the_majority_of_the_hashes(text):
    assert simhash(text.encode(), 3) % (1 << 64) == slow_simhash(text, 3)
    assert simhash(None, 3) == 0


def test_hash_is_that_of_spark(spark):
    text = "wörd one two"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] == simhash(text.encode(), 3)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [p for p in links if p[0] != p[1]]
    want = groups({x for p in links for x in p}, links)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    dense = rng.getrandbits(64) & ~0x3FFFFF  # one bucket of many members, all alike in their upper bits
    prints = {b ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.7) * (1 << rng.randrange(64)) for b in base for _ in range(12)}
    prints |= {dense | rng.getrandbits(22) for _ in range(900)} | {0, (1 << 64) - 1}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    arr = np.array(sorted(signed), np.int64)
    pairs = [(int(arr[i]), int(arr[j])) for i in range(len(arr))
             for j in i + 1 + np.flatnonzero(np.bitwise_count((arr[i + 1:] ^ arr[i]).view(np.uint64)) <= 2)]
    links = close_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2).collect()
    assert {tuple(sorted(r)) for r in links} and groups(signed, [tuple(r) for r in links]) == groups(signed, pairs)


def test_groups_of_documents_with_nulls_repeats_and_extra_columns(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(500)]
    long_text = " ".join(rng.choice(words) for _ in range(3000))
    rows = [(10, long_text), (4, long_text + " end"), (9, long_text), (9, long_text), (3, "alone here"), (8, None), (6, " "), (None, "alone here"), (None, "x")]
    df = spark.createDataFrame([(k, t, "f", 1) for k, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = sorted(near_duplicates(df, "doc_id", "text").select("doc_id", "component_id").collect(), key=str)
    close = bin(simhash(long_text.encode(), 3) ^ simhash((long_text + " end").encode(), 3)).count("1") <= 2
    top = 4 if close else 9
    assert got == sorted([(10, top), (4, 4), (9, top), (9, top), (3, 3), (8, 6), (6, 6), (None, 3), (None, None)], key=str)
    assert near_duplicates(df.where("false"), "doc_id", "text").count() == 0
