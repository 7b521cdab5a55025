"""Stored tables are cleaned by comparing only the rows whose key repeats."""

import pytest

from salesmart.operators import cleaning, dedupe
from salesmart.sources import storage
from salesmart.sources.raw import CUSTOMERS, RAW_SCHEMAS


@pytest.mark.parametrize("few", [dedupe.FEW_KEYS, 0])
def test_cleaning_does_not_depend_on_how_many_keys_repeat(spark, monkeypatch, few):
    monkeypatch.setattr(dedupe, "FEW_KEYS", few)
    rows = [("a", "p", "01", "x", "SP"), ("a", "o", "01", "x", "SP"), ("a", "o", "01", "x", "SP"),
            ("b", "q", "02", None, "RJ"), ("c", None, "03", "y", "RJ")]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS[CUSTOMERS])
    clean = cleaning.curate_stored(raw, cleaning.CUSTOMER_RULES)
    assert sorted(tuple(r) for r in clean.collect()) == [rows[1], rows[3]]
    rejected = cleaning.rejected_rows(raw, cleaning.CUSTOMER_RULES).select("customer_id", "customer_unique_id", "reason")
    assert sorted((tuple(r) for r in rejected.collect()), key=str) == [
        ("a", "o", "duplicate_key"), ("a", "p", "duplicate_key"), ("c", None, "missing_required")]


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    raw = spark.createDataFrame([("a", "p", "01", "x", "SP"), ("b", "q", "02", "y", "RJ")], RAW_SCHEMAS[CUSTOMERS])
    repeated = dedupe.repeated_keys(raw, ["customer_id"])
    single = dedupe.with_keys_in(raw, ["customer_id"], repeated, "left_anti")
    assert single.count() == 2
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few", [dedupe.FEW_KEYS, 0])
def test_rows_leave_by_their_whole_key(spark, monkeypatch, few):
    monkeypatch.setattr(dedupe, "FEW_KEYS", few)
    stored = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "z"), ("c", 1, "w")], "k string, n int, v string")
    gone = spark.createDataFrame([("a", 1), ("b", None), ("d", 1)], "k string, n int")
    assert sorted(r.v for r in dedupe.without_keys(stored, ["k", "n"], gone).collect()) == ["w", "y", "z"]


def test_a_merge_shuffles_only_stored_rows_with_a_touched_key(spark, monkeypatch, tmp_path):
    plans, write = [], storage.stage_folder
    monkeypatch.setattr(storage, "stage_folder", lambda df, label: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, label))[1])
    for v in ("x", "y"):
        rows = spark.range(40).selectExpr("CAST(id AS string) AS k", f"'{v}' AS v")
        storage.replace_keys(spark, str(tmp_path / "t"), ["k"], rows, rows, buckets=2)
    assert dedupe.KEY_HASH in plans[-1]
    assert {r.v for r in storage.read_stored(spark, "t", str(tmp_path / "t")).collect()} == {"y"}
