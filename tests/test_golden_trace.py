import pytest

from tests.golden import (
    JOIN_SEQS,
    Q1_CHANGES,
    Q1_SNAPSHOT,
    Q2_CHANGES,
    Q2_SNAPSHOT,
    Q3_CHANGES,
    Q3_SNAPSHOT,
    logs,
)
from tidemark.plans import atp, joins

# Tiny ranges force every key to be cut, so the carried seeds are exercised too.
SPLIT = {"chunk_rows": 2}


@pytest.fixture(scope="module")
def trace(spark):
    return logs(spark)


def by_seq(df):
    return {r["seq"]: r["quantity"] for r in df.collect()}


def by_key(df):
    return {r["key"]: r["quantity"] for r in df.collect()}


@pytest.mark.parametrize("opts", [{}, SPLIT], ids=["whole", "split"])
def test_changes(trace, opts):
    s, o = trace
    assert by_seq(atp.atp_cumulative_changes(s, o, **opts)) == Q1_CHANGES
    assert by_seq(atp.atp_merged_changes(s, o, **opts)) == Q2_CHANGES
    assert by_seq(atp.atp_symmetric_changes(s, o, **opts)) == Q3_CHANGES


def test_snapshots(trace):
    s, o = trace
    assert by_key(atp.atp_cumulative(s, o)) == Q1_SNAPSHOT
    assert by_key(atp.atp_merged(s, o)) == Q2_SNAPSHOT
    assert by_key(atp.atp_symmetric(s, o)) == Q3_SNAPSHOT


def test_product_comes_from_stock_value(trace):
    s, o = trace
    rows = {r["seq"]: r["product"] for r in atp.atp_symmetric_changes(s, o).collect()}
    assert rows[12] == "d-label" and rows[13] == "d-label"


@pytest.mark.parametrize("how", sorted(JOIN_SEQS))
@pytest.mark.parametrize("opts", [{}, SPLIT], ids=["whole", "split"])
def test_join_types(trace, how, opts):
    s, o = trace
    got = {r["seq"] for r in joins.symmetric_join(s, o, how, **opts).collect()}
    assert got == JOIN_SEQS[how]


def test_half_joins_equal_symmetric_join(trace):
    s, o = trace
    a = sorted(map(tuple, joins.merge_half_joins(s, o).collect()))
    b = sorted(map(tuple, joins.symmetric_join(s, o).collect()))
    assert a == b


def test_as_of_equals_last_change(trace):
    s, o = trace
    got = by_key(atp.atp_cumulative(s, o, as_of_seq=5))
    assert got == {"A": 13}
    got = by_key(atp.atp_symmetric(s, o, as_of_seq=7))
    assert got == {}


def test_without_tombstones_merged_equals_symmetric(spark):
    from tests.golden import TRACE

    clean = [r for r in TRACE if r[4] is not None]
    s, o = logs(spark, clean)
    assert by_key(atp.atp_merged(s, o)) == by_key(atp.atp_symmetric(s, o))
