"""Tables kept as a log of batches, on literal batches."""

from __future__ import annotations

from hourlyframe.plans import changelog

SCHEMA = "k bigint, g string, v double"


def _current(spark, table):
    rows = changelog.read_current(spark, table, SCHEMA, ["k", "g"]).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def _batch(spark, table, rows, touched, batch_id):
    changelog.append_batch(table, spark.createDataFrame(rows, SCHEMA), ["k", "g"], batch_id,
                           spark.createDataFrame(touched, "k bigint, g string"))


def test_empty_table_reads_empty(spark, tmp_path):
    assert _current(spark, str(tmp_path / "t")) == []


def test_latest_batch_per_key_wins_and_untouched_keys_stay(spark, tmp_path):
    t = str(tmp_path / "t")
    _batch(spark, t, [(1, "a", 1.0), (1, "a", 2.0), (2, "a", 5.0)], [(1, "a"), (2, "a")], 0)
    _batch(spark, t, [(1, "a", 3.0)], [(1, "a")], 1)
    assert _current(spark, t) == [(1, "a", 3.0), (2, "a", 5.0)]


def test_touched_key_without_rows_is_deleted(spark, tmp_path):
    t = str(tmp_path / "t")
    _batch(spark, t, [(1, "a", 1.0), (2, "b", 2.0)], [(1, "a"), (2, "b")], 0)
    _batch(spark, t, [], [(2, "b")], 1)
    assert _current(spark, t) == [(1, "a", 1.0)]


def test_replayed_batch_is_applied_once(spark, tmp_path):
    t = str(tmp_path / "t")
    _batch(spark, t, [(1, "a", 1.0)], [(1, "a")], 0)
    _batch(spark, t, [(1, "a", 2.0)], [(1, "a")], 1)
    _batch(spark, t, [(1, "a", 2.0)], [(1, "a")], 1)
    assert _current(spark, t) == [(1, "a", 2.0)]


def test_null_keys_match(spark, tmp_path):
    t = str(tmp_path / "t")
    _batch(spark, t, [(None, "a", 1.0), (3, None, 4.0)], [(None, "a"), (3, None)], 0)
    _batch(spark, t, [(None, "a", 2.0)], [(None, "a")], 1)
    assert _current(spark, t) == [(3, None, 4.0), (None, "a", 2.0)]


def test_a_compacted_table_reads_the_same_and_goes_on(spark, tmp_path):
    t = str(tmp_path / "t")
    _batch(spark, t, [(1, "a", 1.0), (2, None, 2.0), (3, "c", 3.0)], [(1, "a"), (2, None), (3, "c")], 0)
    _batch(spark, t, [(1, "a", 5.0)], [(1, "a")], 1)
    before = _current(spark, t)
    changelog.compact(spark, t, SCHEMA, ["k", "g"])
    assert _current(spark, t) == before
    _batch(spark, t, [(2, None, 7.0)], [(2, None), (3, "c")], 2)
    assert _current(spark, t) == [(1, "a", 5.0), (2, None, 7.0)]
    changelog.compact(spark, t, SCHEMA, ["k", "g"])
    assert _current(spark, t) == [(1, "a", 5.0), (2, None, 7.0)]
