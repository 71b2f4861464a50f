"""Vector codes against a plain version of the same rounds; the vectors are made up."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hourlyframe.llm.vector_codes import books_digest, vector_codes, with_label_sums

SCHEMA = "id long, v array<double>, label string, code int, at string"


def plain(rows, entries, parts, rounds, scale):
    rows = [(i, [math.floor(x * scale) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in rows[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v in rows:
                part = v[p * width:(p + 1) * width]
                groups[nearest(part, book)[1]].append(part)
            for n, members in groups.items():
                book[n] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    out = []
    for i, v in rows:
        found = [nearest(v[p * width:(p + 1) * width], book) for p, book in enumerate(books)]
        out.append((i, "".join(f"{n:02x}" for _, n in found), sum(e for e, _ in found)))
    return out, books


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, *map(str, r)))


def test_codes_equal_those_of_the_plain_rounds(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 0, 1]) + rng.gauss(0, 0.2) for _ in range(8)], rng.choice("ab"), 1, "x") for i in range(400)]
    rows += [(500 + i, rows[7][1], None, 1, "x") for i in range(200)]  # one vector holds a third of the rows
    rows += [rows[3], rows[3], (None, rows[9][1], "a", 1, "x"), (1000, None, "a", 1, "x"), (1001, [], "a", 1, "x"),
             (1002, [None] * 8, "b", 1, "x"), (1003, [math.nan] * 8, "b", 1, "x"), (1004, [math.inf] * 8, "b", 1, "x"), (2, [0.5] * 8, None, 1, "x")]
    for entries, rounds, scale in ((16, 4, 1024), (256, 2, 3), (3, 1, 5)):
        coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA), "id", "v", entries, 4, rounds, scale)
        want, want_books = plain(rows, entries, 4, rounds, scale)
        assert coded.columns == ["id", "v", "label", "at", "code", "error"]
        assert [b.tolist() for b in books] == want_books
        assert order((r.id, r.code, r.error) for r in coded.collect()) == order(want)
    assert len(books_digest(books)) == 64


def test_components_too_great_for_doubles(spark):
    rows = [(i, [float(10**5 * i + j) for j in range(4)], "a", 1, "x") for i in range(20)]
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA), "id", "v", 4, 2, 2)
    want, want_books = plain(rows, 4, 2, 2, 1024)
    assert [b.tolist() for b in books] == want_books and order((r.id, r.code, r.error) for r in coded.collect()) == order(want)
    far = spark.createDataFrame([(1, [1e300, 0.0], "a", 1, "x"), (2, [-1e300, 0.0], "a", 1, "x")], SCHEMA)
    assert vector_codes(far, "id", "v", 1, 2)[0].count() == 2


def test_label_sums_and_empty_tables(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", (1 << 63) - 1), ("b", 5)], "label string, e long")
    got = sorted((str(r.label), r.e, r.s) for r in with_label_sums(df, "label", "e", "s").collect())
    assert got == [("None", 3, 7), ("None", 4, 7), ("a", 1, 3), ("a", 2, 3), ("b", 5, (1 << 63) - 1), ("b", (1 << 63) - 1, (1 << 63) - 1)]
    coded, books = vector_codes(spark.createDataFrame([(1, None, "a", 1, "x")], SCHEMA), "id", "v")
    assert coded.count() == 0 and books == [] and with_label_sums(coded, "label", "error", "s").where(F.col("s") > 0).count() == 0
