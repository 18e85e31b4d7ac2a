from collections import Counter

import pytest

from saleslake.operators.merge import MergeConflictError, fill_nulls, merge_conflicts, upsert

M1 = "client_id string, state string, first_name string"
M2 = "email string, first_name string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def up(spark, target, source):
    t = spark.createDataFrame(target, M1)
    s = spark.createDataFrame(source, M1)
    return rows(upsert(t, s, ["client_id", "state"]))


def test_upsert_updates_keeps_and_inserts(spark):
    got = up(spark, [("1", "ID", "a"), ("2", "IA", "b")], [("1", "ID", "x"), ("3", "UT", "c")])
    assert got == Counter([("1", "ID", "x"), ("2", "IA", "b"), ("3", "UT", "c")])


def test_upsert_null_from_source_overwrites(spark):
    assert up(spark, [("1", "ID", "a")], [("1", "ID", None)]) == Counter([("1", "ID", None)])


def test_upsert_changed_state_adds_a_row(spark):
    assert up(spark, [("1", "ID", "a")], [("1", "UT", "a")]) == Counter([("1", "ID", "a"), ("1", "UT", "a")])


def test_upsert_null_key_never_matches(spark):
    assert up(spark, [("1", None, "a")], [("1", None, "a")]) == Counter({("1", None, "a"): 2})


def test_upsert_inserts_unmatched_duplicates(spark):
    assert up(spark, [], [("1", "ID", "a"), ("1", "ID", "a")]) == Counter({("1", "ID", "a"): 2})


def test_upsert_rejects_matched_duplicates(spark):
    with pytest.raises(MergeConflictError):
        up(spark, [("1", "ID", "a")], [("1", "ID", "x"), ("1", "ID", "x")])


def test_upsert_updates_every_duplicate_target(spark):
    got = up(spark, [("1", "ID", "a"), ("1", "ID", "b")], [("1", "ID", "x")])
    assert got == Counter({("1", "ID", "x"): 2})


def fill(spark, target, source):
    t = spark.createDataFrame(target, M2)
    s = spark.createDataFrame(source, M2)
    return rows(fill_nulls(t, s, ["email"], {"first_name": "first_name"}))


def test_fill_only_nulls(spark):
    got = fill(spark, [("e", None), ("f", "a"), ("g", "")], [("e", "x"), ("f", "x"), ("g", "x")])
    assert got == Counter([("e", "x"), ("f", "a"), ("g", "")])


def test_fill_never_inserts(spark):
    assert fill(spark, [("e", None)], [("f", "x"), ("f", "x")]) == Counter([("e", None)])


def test_fill_null_key_matches_nothing(spark):
    assert fill(spark, [(None, None)], [(None, "x")]) == Counter([(None, None)])


def test_fill_rejects_matched_duplicates(spark):
    with pytest.raises(MergeConflictError):
        fill(spark, [("e", "a")], [("e", "x"), ("e", "y")])


def test_conflicts_lists_keys_and_counts(spark):
    t = spark.createDataFrame([("1", "ID", "a"), ("2", "IA", "b")], M1)
    s = spark.createDataFrame([("1", "ID", "x"), ("1", "ID", "y"), ("3", "UT", "c"), ("3", "UT", "c")], M1)
    got = [tuple(r) for r in merge_conflicts(t, s, ["client_id", "state"]).collect()]
    assert got == [("1", "ID", 2)]


def test_fill_is_idempotent_and_keeps_row_count(spark):
    t = spark.createDataFrame([("e", None), ("f", "a"), ("h", None)], M2)
    s = spark.createDataFrame([("e", "x"), ("f", "y")], M2)
    once = fill_nulls(t, s, ["email"], {"first_name": "first_name"})
    twice = fill_nulls(once, s, ["email"], {"first_name": "first_name"})
    assert rows(once) == rows(twice)
    assert once.count() == t.count()
