"""JSON codecs: strict decoding of keys and values, and encode/decode round trips."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas as S
from tidemark.functions.codec import (
    decode_envelope,
    decode_key,
    decode_order,
    decode_stock,
    encode_envelope,
    encode_key,
    encode_order,
    encode_stock,
)
from tidemark.plans import jobs, topics
from tidemark.sources.topics import read_records, write_records

BIN = T.StructType([T.StructField("b", T.BinaryType())])


def decode_all(spark, texts, fn):
    rows = [(None if t is None else t.encode("utf-8"),) for t in texts]
    df = spark.createDataFrame(rows, BIN)
    return [r["d"] for r in df.select(fn(F.col("b")).alias("d")).collect()]


# Well-formed and deliberately corrupted values, made up for the test.
STOCK_CASES = [
    ('{"product":"A","checkedAt":1700000000123,"quantity":10.0}', True),
    ('{ "quantity" : 3 , "checkedAt":1700000000123, "product" : "A" }', True),
    ('{"product":"\\u00d1A","checkedAt":1,"quantity":1e3}', True),
    ('{"product":"A","quantity":3}', False),
    ('{"product":"A","checkedAt":"2023-11-14T22:13:20Z","quantity":3}', False),
    ('{"product":"A","checkedAt":1700000000123.5,"quantity":3}', False),
    ('{"product":"A","checkedAt":1,"quantity":"3"}', False),
    ('{"product":"A","checkedAt":1,"quantity":"NaN"}', False),
    ('{"product":"A","checkedAt":1,"quantity":null}', False),
    ('{"product":123,"checkedAt":1,"quantity":1}', False),
    ('{"product":null,"checkedAt":1,"quantity":1}', False),
    ('{"product":"A","checkedAt":1,"quantity":356.25', False),
    ("{bad", False),
    ("", False),
    ("null", False),
    ('product="A";quantity=2', False),
    ("[1,2]", False),
    ('{"product":"A","checkedAt":1,"quantity":1} trailing', False),
    (' \t{"product":"A","checkedAt":1,"quantity":1}\r\n', True),
    ("{'product':'A','checkedAt':1,'quantity':1}", False),
    ('{"product":"A","checkedAt":1,"quantity":1}}', False),
    ('{"product":"A","checkedAt":1,"quantity":1} {"product":"A","checkedAt":1,"quantity":1}', False),
    ('{"product":"A","checkedAt":1,"quantity":1},{"product":"A","checkedAt":1,"quantity":1}', False),
    ('[{"product":"A","checkedAt":1,"quantity":1}]', False),
    ('{"product":"A","checkedAt":1,"quantity":1}],[{"product":"A","checkedAt":1,"quantity":1}', False),
    ('{"product":"A","checkedAt":1,"quantity":1}]', False),
    ('{"product":"A","checkedAt":1,"quantity":1},{"$end":1}],[1', False),
    ('{"product":"A","checkedAt":1,"quantity":1},', False),
    ('{"product":"A","checkedAt":1,"quantity":1,"$end":1}', True),
    ('{"product":"A","checkedAt":1700000000000000000,"quantity":1}', False),
    ('{"product":"A","checkedAt":1,"quantity":1e400}', False),
    (None, False),
]


@pytest.mark.parametrize("text,ok", STOCK_CASES)
def test_stock_value_strictness(spark, text, ok):
    (d,) = decode_all(spark, [text], decode_stock)
    assert d["ok"] is ok


def test_stock_value_fields(spark):
    (d,) = decode_all(spark, ['{"product":"A","checkedAt":1700000000123,"quantity":10.0}'], decode_stock)
    assert d["product"] == "A" and d["quantity"] == 10.0
    assert d["checkedAt"].astimezone(timezone.utc) == datetime(2023, 11, 14, 22, 13, 20, 123000, tzinfo=timezone.utc)


def test_order_integer_quantity(spark):
    d = decode_all(spark, ['{"product":"A","quantity":3}', '{"product":"A","quantity":3.0}'], decode_order)
    assert [x["quantity"] for x in d] == [3.0, 3.0] and all(x["ok"] for x in d)


@pytest.mark.parametrize(
    "text,product",
    [
        ('{"product":"SKU-1"}', "SKU-1"),
        ('{"product": " SKU-1 "}', " SKU-1 "),
        ('{"product":"cr\\u00e8me"}', "crème"),
        ('{"product":"螺丝-396"}', "螺丝-396"),
        ('{"x":1}', None),
        ('{"product":7}', None),
        ("{bad", None),
        ('{"product":"A"}x', None),
    ],
)
def test_key_exact(spark, text, product):
    (d,) = decode_all(spark, [text], decode_key)
    assert d["product"] == product and d["ok"] is (product is not None)


def test_round_trips(spark):
    # Made-up values with non-ASCII characters, white space and negative fractions.
    rows = [
        ("SKU-1 ", ("SKU-1 ", datetime(2026, 5, 4, 1, 2, 3, 456000, tzinfo=timezone.utc), -12.25), ("Ñandú/1", 0.5)),
        ("螺丝", None, ("螺丝", 1e20)),
        ('a"b\\c', ('a"b\\c', datetime(1970, 1, 1, tzinfo=timezone.utc), 0.0), None),
    ]
    schema = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("stock", S.STOCK), T.StructField("order", S.ORDER)]
    )
    df = spark.createDataFrame(rows, schema)
    enc = df.select(
        "key",
        "stock",
        "order",
        encode_key(F.col("key")).alias("k"),
        encode_stock(F.col("stock")).alias("s"),
        encode_order(F.col("order")).alias("o"),
        encode_envelope(F.col("stock"), F.col("order")).alias("e"),
    )
    back = enc.select(
        "key", "stock", "order",
        decode_key(F.col("k")).alias("dk"),
        decode_stock(F.col("s")).alias("ds"),
        decode_order(F.col("o")).alias("do"),
        decode_envelope(F.col("e")).alias("de"),
    ).collect()
    for r in back:
        assert r["dk"]["product"] == r["key"]
        if r["stock"] is not None:
            assert (r["ds"]["product"], r["ds"]["checkedAt"], r["ds"]["quantity"]) == tuple(r["stock"])
        if r["order"] is not None:
            assert (r["do"]["product"], r["do"]["quantity"]) == tuple(r["order"])
        assert r["de"]["ok"] and r["de"]["stock"] == r["stock"] and r["de"]["order"] == r["order"]


def test_round_trip_properties(spark):
    """Random products (any Unicode, quotes, control characters), quantities and times survive encode + decode."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    products = st.text(min_size=0, max_size=40)
    quantities = st.floats(allow_nan=False, allow_infinity=False, width=64)
    millis = st.integers(min_value=-(10**12), max_value=4 * 10**12)
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("stock", S.STOCK)])

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(products, quantities, millis), min_size=1, max_size=60))
    def check(rows):
        data = [
            (p, (p, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), q)) for p, q, ms in rows
        ]
        df = spark.createDataFrame(data, schema)
        back = df.select(
            "key",
            "stock",
            decode_key(encode_key(F.col("key"))).alias("k"),
            decode_stock(encode_stock(F.col("stock"))).alias("s"),
        ).collect()
        for r in back:
            assert r["k"]["ok"] and r["k"]["product"] == r["key"]
            assert r["s"]["ok"]
            assert (r["s"]["product"], r["s"]["checkedAt"], r["s"]["quantity"]) == tuple(r["stock"])

    check()


def test_bytes_that_are_not_utf8_are_malformed(spark):
    raw = [(b'{"product":"A\xff"}',), (b'{"product":"A\xfe"}',), ('{"product":"Añ"}'.encode(),)]
    rows = spark.createDataFrame(raw, BIN).select(decode_key(F.col("b")).alias("d")).collect()
    assert [r["d"]["ok"] for r in rows] == [False, False, True]


def test_damaged_records_reach_the_quarantine_and_stop_nothing(spark, scratch):
    # Records made up for the test: one good, the others damaged in ways a lenient reader accepts.
    good_key, order = b'{"product":"A"}', b'{"product":"A","quantity":2}'
    values = [order, b"{'product':'A','quantity':2}", order + b"}", order + b" " + order, b'{"product":"A","quantity":1e400}', b"\xff"]
    rows = [(good_key, v, "order-stream", 0, i, datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    rows.append((b'{"product":"\xff"}', order, "order-stream", 0, 9, datetime(2024, 1, 1), 0))
    stock = b'{"product":"A","checkedAt":1700000000000000000,"quantity":1}'
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, S.TOPIC_RECORD).write.parquet(f"{folder}/order_records.parquet")
    spark.createDataFrame([(good_key, stock, "stock-stream", 0, 0, datetime(2024, 1, 1), 0)], S.TOPIC_RECORD).write.parquet(
        f"{folder}/stock_records.parquet"
    )
    assert [(r["offset"], r["quantity"]) for r in jobs.scan_orders(spark, folder).collect()] == [(0, 2.0)]
    assert jobs.scan_stock(spark, folder).count() == 0
    bad = {(r["topic"], r["offset"], r["reason"]) for r in jobs.quarantine_malformed(spark, folder).collect()}
    assert bad == {("stock-stream", 0, "value"), ("order-stream", 9, "key"), *(("order-stream", i, "value") for i in range(1, 6))}


def test_published_logs_decode_to_their_input(spark):
    at = datetime(2024, 5, 6, 7, 8, 9, 123000)
    stock = spark.createDataFrame([(1, "A", ("B", at, 2.5)), (2, None, ("C", at, -1.0)), (3, "D", None)], S.STOCK_LOG)
    out = topics.encode_stock_log(stock).select("seq", decode_key(F.col("key")).alias("k"), decode_stock(F.col("value")).alias("v"))
    rows = {r["seq"]: r for r in out.collect()}
    assert (rows[1]["k"]["product"], rows[1]["v"]["product"], rows[1]["v"]["quantity"]) == ("A", "B", 2.5)
    assert rows[1]["v"]["checkedAt"] == at and not rows[2]["k"]["ok"] and not rows[3]["v"]["ok"]
    orders = spark.createDataFrame([(1, "A", ("B", 2.5)), (3, "D", None)], S.ORDER_LOG)
    out = topics.encode_order_log(orders).select("seq", "value", decode_order(F.col("value")).alias("v")).orderBy("seq").collect()
    assert (out[0]["v"]["product"], out[0]["v"]["quantity"], out[1]["value"]) == ("B", 2.5, None)


def test_compacted_topics_read_back_as_records(spark, scratch):
    def record(key, value, offset, second):
        return (key, value, "order-stream", 0, offset, datetime(2024, 1, 1, 0, 0, second), 0)

    a, spaced = b'{"product":"A"}', b'{ "product": "A" }'
    rows = [record(a, b'{"product":"A","quantity":1}', 0, 1), record(spaced, b'{"product":"A","quantity":2}', 1, 2)]
    rows += [record(b'{"product":"B"}', b'{"product":"B","quantity":1}', 2, 1), record(b'{"product":"B"}', None, 3, 2)]
    orders = spark.createDataFrame(rows, S.TOPIC_RECORD)
    write_records(topics.compact_topics(orders.limit(0), orders), f"{scratch}/compacted")
    (kept,) = read_records(spark, f"{scratch}/compacted").collect()
    assert tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, kept)) == rows[1]
