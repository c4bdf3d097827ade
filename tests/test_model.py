"""The Spark plans against a per-record model that replays each log in arrival order.

The model keeps, per key, what a state store would: the most recently checked
stock and the order total (cumulative rule), the last stock and last order
ignoring tombstones (merged rule), and the current stock and order with
tombstones deleting (symmetric rule). The random logs are made up for the test.
"""

import random
import unicodedata
from datetime import datetime, timezone

import pytest

from tidemark import schemas as S
from tidemark.plans import atp, joins

KEYS = ["SKU-1", "sku-1", "SKU-1 ", unicodedata.normalize("NFC", "café"), unicodedata.normalize("NFD", "café"), "B"]


def random_trace(seed, n=120):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 100 * n), n)
    out = []
    for seq in seqs:
        key = None if rnd.random() < 0.05 else rnd.choice(KEYS)
        side = rnd.choice(["stock", "order"])
        tomb = rnd.random() < 0.12
        checked = rnd.choice([1000, 2000, 3000, 3000, 4000])
        qty = rnd.randint(-8, 40) / 4
        product = key if rnd.random() < 0.9 else "other"
        out.append((seq, key, side, checked, None if tomb else qty, product))
    return out


def frames(spark, trace):
    def ts(ms):
        return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)

    stock = [(q, k, None if v is None else (p, ts(c), v)) for q, k, s, c, v, p in trace if s == "stock"]
    order = [(q, k, None if v is None else (p, v)) for q, k, s, c, v, p in trace if s == "order"]
    return spark.createDataFrame(stock, S.STOCK_LOG), spark.createDataFrame(order, S.ORDER_LOG)


def model(trace):
    cum, mer, sym, join = {}, {}, {}, {}
    best, total, last_s, last_o, cur_s, cur_o = {}, {}, {}, {}, {}, {}
    for seq, key, side, checked, qty, product in sorted(trace):
        if key is None:
            continue
        # symmetric: tombstones delete the side; every record gives a join row
        if side == "stock":
            cur_s[key] = None if qty is None else (product, checked, qty)
        else:
            cur_o[key] = None if qty is None else (product, qty)
        s, o = cur_s.get(key), cur_o.get(key)
        join[seq] = (s is not None, o is not None)
        if s is not None:
            sym[seq] = (s[0], s[2] - (o[1] if o else 0.0))
        if qty is None:
            continue
        # cumulative and merged: tombstones are skipped
        if side == "stock":
            if key not in best or (checked, seq) > best[key][0]:
                best[key] = ((checked, seq), product, qty)
            last_s[key] = (product, qty)
        else:
            total[key] = total.get(key, 0.0) + qty
            last_o[key] = qty
        if key in best:
            cum[seq] = (best[key][1], best[key][2] - total.get(key, 0.0))
        if key in last_s:
            mer[seq] = (last_s[key][0], last_s[key][1] - last_o.get(key, 0.0))
    snap_cum = {k: (best[k][1], best[k][2] - total.get(k, 0.0)) for k in best}
    snap_mer = {k: (last_s[k][0], last_s[k][1] - last_o.get(k, 0.0)) for k in last_s}
    snap_sym = {k: (v[0], v[2] - (cur_o[k][1] if cur_o.get(k) else 0.0)) for k, v in cur_s.items() if v is not None}
    return cum, mer, sym, join, snap_cum, snap_mer, snap_sym


def rows_by(df, key):
    return {r[key]: (r["product"], r["quantity"]) for r in df.collect()}


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("opts", [{}, {"chunk_rows": 3}], ids=["whole", "split"])
def test_rules_match_model(spark, seed, opts):
    trace = random_trace(seed)
    s, o = frames(spark, trace)
    cum, mer, sym, join, snap_cum, snap_mer, snap_sym = model(trace)
    assert rows_by(atp.atp_cumulative_changes(s, o, **opts), "seq") == cum
    assert rows_by(atp.atp_merged_changes(s, o, **opts), "seq") == mer
    assert rows_by(atp.atp_symmetric_changes(s, o, **opts), "seq") == sym
    got_join = {r["seq"]: (r["stock"] is not None, r["order"] is not None) for r in joins.symmetric_join(s, o, **opts).collect()}
    assert got_join == join
    assert rows_by(atp.atp_cumulative(s, o), "key") == snap_cum
    assert rows_by(atp.atp_merged(s, o), "key") == snap_mer
    assert rows_by(atp.atp_symmetric(s, o), "key") == snap_sym


@pytest.mark.parametrize("opts", [{}, {"chunk_rows": 3}], ids=["whole", "split"])
def test_distinct_changes_and_stockouts_match_model(spark, opts):
    from tidemark.plans import reports

    trace = random_trace(21)
    s, o = frames(spark, trace)
    _, _, sym, _, _, _, _ = model(trace)
    keys = {seq: key for seq, key, *_ in trace}
    prev, distinct, stockouts = {}, {}, {}
    for seq in sorted(sym):
        key, row = keys[seq], sym[seq]
        if prev.get(key) != row:
            distinct[seq] = row
        if row[1] <= 0 and (key not in prev or prev[key][1] > 0):
            stockouts.setdefault(key, []).append(seq)
        prev[key] = row
    assert rows_by(reports.atp_symmetric_distinct_changes(s, o, **opts), "seq") == distinct
    got = {r["key"]: (r["n_stockouts"], r["first_stockout_seq"], r["last_stockout_seq"], r["out_now"])
           for r in reports.stockout_episodes(s, o, **opts).collect()}
    assert got == {k: (len(v), v[0], v[-1], prev[k][1] <= 0) for k, v in stockouts.items()}


def test_results_ignore_physical_row_order(spark):
    trace = random_trace(11)
    s, o = frames(spark, trace)
    a = rows_by(atp.atp_symmetric_changes(s, o), "seq")
    b = rows_by(atp.atp_symmetric_changes(s.repartition(7).orderBy("key"), o.repartition(3)), "seq")
    assert a == b
