"""Random small tables with nulls, NaN and repeated keys, checked against plain Python."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.functions.expressions import plain_id_sql, short_id_sql
from salesmart.operators import cleaning, keys, modeling
from salesmart.operators.keys import with_dense_position
from salesmart.sources.raw import ITEMS, PAYMENTS, RAW_SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

money = st.sampled_from([None, float("nan"), -1.0, 0.0, 0.004, 1.005, 2.675, 30.0, 1e12])
items = st.lists(st.tuples(
    st.sampled_from([None, "o1", "o2", "O1"]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "p1", "p2", "P1"]),
    st.sampled_from([None, "s1", "s2"]),
    st.sampled_from([None, datetime(2020, 1, 1, 10), datetime(2020, 1, 1, 9)]),
    money, money,
), max_size=30)
payments = st.lists(st.tuples(
    st.sampled_from([None, "o1", "o2"]),
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, "boleto", "voucher", "VOUCHER"]),
    st.sampled_from([None, 1, 4]),
    money,
), max_size=30)


def order_key(values):
    """Ascending, nulls last, NaN above every number."""
    key = []
    for v in values:
        if v is None:
            key.append((2, 0))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, 0))
        else:
            key.append((0, v))
    return key


def same(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return sorted(map(norm, a), key=repr) == sorted(map(norm, b), key=repr)


@SETTINGS
@given(rows=items)
def test_item_survivors_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMAS[ITEMS])
    got = [tuple(r) for r in cleaning.survivors(df, cleaning.ITEM_RULES).collect()]
    kept = [r for r in rows if None not in (r[0], r[1], r[3], r[5]) and not math.isnan(r[5]) and r[5] > 0]
    best = {}
    for r in kept:
        k = (r[0], r[1])
        if k not in best or order_key(r[2:]) < order_key(best[k][2:]):
            best[k] = r
    assert same(got, best.values())


@SETTINGS
@given(rows=payments)
def test_principal_payment_type_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMAS[PAYMENTS])
    got = {r.order_id: (r.payment_count, r.principal_payment_type)
           for r in modeling.payment_totals(cleaning.curate_payments(df)).collect()}
    kept = [r for r in rows if None not in (r[0], r[1], r[4]) and not math.isnan(r[4]) and r[4] > 0]
    want = {}
    for oid in {r[0] for r in kept}:
        mine = [r for r in kept if r[0] == oid]
        first = min(mine, key=lambda r: (r[1], r[2] is None, r[2] or ""))
        want[oid] = (len(mine), first[2])
    assert got == want


@SETTINGS
@given(ids=st.sets(st.text(alphabet="0aZé_ ", min_size=0, max_size=4), max_size=40))
def test_dense_position_matches_sorting(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.n for r in with_dense_position(df.repartition(3), ["id"], "n").collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_short_ids_turn_back_and_stay_apart(spark):
    ids = ["", "0", "00", "0a1f", "0A1F", "0a1", "\x01", "\n", "zz", "é", "a b ", "0123456789abcdef" * 2, None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").selectExpr("id", f"{short_id_sql('id')} AS short")
    got = df.selectExpr("id", "short", f"{plain_id_sql('short')} AS plain").collect()
    assert [r.plain for r in got] == [r.id for r in got] == ids
    short = [bytes(r.short) for r in got if r.short is not None]
    assert len(set(short)) == len(ids) - 1
    assert len(short[-1]) == 17


def test_numbering_stages_nothing_where_the_result_is_stored_at_once(spark, monkeypatch):
    monkeypatch.setattr(keys, "stage_folder", lambda *a: pytest.fail("sorted rows were staged"))
    df = spark.createDataFrame([(i * 7 % 100,) for i in range(100)], "id int").repartition(5)
    with keys.temporary_copies(spark):
        got = {r.id: r.n for r in with_dense_position(df, ["id"], "n").collect()}
    assert got == {i: i + 1 for i in range(100)}


def test_dimensions_move_short_ids_and_number_them_as_text(spark, monkeypatch):
    moved, once = [], keys.compute_once
    monkeypatch.setattr(keys, "compute_once", lambda df, label: moved.append(df) or once(df, label))
    ids = ["ff", "0A", "0a1", "0a", "zz", "", "é", "00ff", "~"]
    people = spark.createDataFrame([(i, i, "1", "c", "SP") for i in ids], ", ".join(
        f"{c} string" for c in modeling.CUSTOMER_DIMENSION_COLUMNS[:-1]))
    got = {r.customer_id: r.customer_key for r in modeling.customer_dimension(people.repartition(3)).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))}
    assert {dict(df.dtypes)[c] for df in moved for c in ("customer_id", "customer_unique_id")} == {"binary"}
