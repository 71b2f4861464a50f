"""Hilbert shards against the curve's defining properties and small made-up tables."""

from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hourlyframe.llm.sharding import hilbert_index, hilbert_shards, write_shards


@pytest.mark.parametrize(("dims", "bits"), [(1, 3), (2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(spark, dims, bits):
    cells = [(list(c),) for c in product(range(1 << bits), repeat=dims)]
    df = spark.createDataFrame(cells, "c array<int>").withColumn("h", hilbert_index(F.col("c"), dims, bits))
    rows = sorted((r.h, r.c) for r in df.collect())
    assert [h for h, _ in rows] == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for (_, a), (_, b) in pairwise(rows))


def test_shards_are_even_and_gapless_with_nulls_ties_and_repeated_rows(spark):
    rows = [(i, "a" if i % 3 else None, float(i % 7) if i % 5 else float("nan"), "old") for i in range(50)]
    rows += [(None, None, None, None)] * 4 + [(7, "b", 1.0, "x")] * 5
    df = spark.createDataFrame(rows, "id long, name string, v double, shard string")
    out = hilbert_shards(df, ["name", "v"], 8, "id").collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r.shard, []).append(r.slot)
    assert sorted(by) == list(range(8))
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values())


def test_fewer_rows_than_shards_and_no_rows(spark):
    df = spark.createDataFrame([(1, 2), (3, 4)], "id long, v int")
    out = hilbert_shards(df, ["v", "id"], 8, "id").collect()
    assert sorted(r.slot for r in out) == [0, 0]
    assert len({r.shard for r in out}) == 2
    assert hilbert_shards(df.where("false"), ["v", "id"], 8, "id").count() == 0


def test_written_shards_have_narrow_ranges_in_every_dimension(spark, tmp_path):
    df = spark.range(4096).select("id", (F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    write_shards(hilbert_shards(df, ["x", "y"], 16, "id"), f"{tmp_path}/shards")
    spans = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").agg(
        (F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect()
    assert len(spans) == 16
    assert all(r.x <= 40 and r.y <= 40 for r in spans)
    assert sum(r.x * r.y for r in spans) / 16 < 64 * 64 / 8


def test_strings_with_a_common_start_shape_the_shards(spark):
    name = F.format_string("common_crawl_%04d", F.col("id") % 16)
    df = spark.range(4096).select("id", name.alias("name"), F.floor(F.col("id") / 16).alias("v"))
    names = hilbert_shards(df, ["name", "v"], 16, "id").groupBy("shard").agg(F.count_distinct("name").alias("n")).collect()
    assert len(names) == 16
    assert sum(r.n for r in names) <= 16 * 8  # a filter on one name skips half of the shards or more
