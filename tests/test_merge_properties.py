"""Merges on random small tables: the upsert against DuckDB's MERGE INTO, and fill-null invariants."""

from collections import Counter

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saleslake.operators.merge import MergeConflictError, fill_nulls, upsert

ROW = st.tuples(st.sampled_from(["1", "2", "3", None]), st.sampled_from(["A", "B", None]), st.sampled_from(["x", "y", None]))
SCHEMA = "client_id string, state string, first_name string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def duckdb_merge(target, source):
    con = duckdb.connect()
    for name, rows in (("t", target), ("s", source)):
        con.execute(f"CREATE TABLE {name} (client_id VARCHAR, state VARCHAR, first_name VARCHAR)")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", rows)
    con.execute(
        "MERGE INTO t USING s ON t.client_id = s.client_id AND t.state = s.state "
        "WHEN MATCHED THEN UPDATE SET first_name = s.first_name "
        "WHEN NOT MATCHED THEN INSERT VALUES (s.client_id, s.state, s.first_name)"
    )
    return Counter(con.execute("SELECT * FROM t").fetchall())


@SETTINGS
@given(target=st.lists(ROW, max_size=6), source=st.lists(ROW, max_size=6))
def test_upsert_agrees_with_merge_into(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    try:
        want = duckdb_merge(target, source)
    except duckdb.InvalidInputException:
        with pytest.raises(MergeConflictError):
            upsert(t, s, ["client_id", "state"])
        return
    got = Counter(tuple(r) for r in upsert(t, s, ["client_id", "state"]).collect())
    assert got == want


@SETTINGS
@given(
    target=st.lists(st.tuples(st.sampled_from(["e", "f", "g", None]), st.sampled_from(["a", "", None])), max_size=6),
    source=st.lists(st.tuples(st.sampled_from(["e", "f", "h", None]), st.sampled_from(["x", None])), max_size=4, unique_by=lambda r: r[0]),
)
def test_fill_nulls_invariants(spark, target, source):
    t = spark.createDataFrame(target, "email string, first_name string")
    s = spark.createDataFrame(source, "email string, first_name string")
    once = [tuple(r) for r in fill_nulls(t, s, ["email"], {"first_name": "first_name"}).collect()]
    assert len(once) == len(target)
    kept = Counter(r for r in target if r[1] is not None)
    assert not kept - Counter(once)
    twice = fill_nulls(spark.createDataFrame(once, "email string, first_name string"), s, ["email"], {"first_name": "first_name"})
    assert Counter(tuple(r) for r in twice.collect()) == Counter(once)
