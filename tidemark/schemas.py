"""Record types.

A stock count carries the product, the time it was checked and the counted
quantity; an order carries the product and the ordered quantity. Both travel
under a key record holding only the product code. The projection is the
quantity still available to promise.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.StructType([T.StructField("product", T.StringType(), True)])

STOCK = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("checkedAt", T.TimestampType(), True),
        T.StructField("quantity", T.DoubleType(), True),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("quantity", T.DoubleType(), True),
    ]
)

PROJECTION = ORDER

ENVELOPE = T.StructType(
    [
        T.StructField("stock", STOCK, True),
        T.StructField("order", ORDER, True),
    ]
)

# Topic names of the two input feeds and of the result feed.
STOCK_TOPIC = "stock-stream"
ORDER_TOPIC = "order-stream"
PROJECTION_TOPIC = "projection-stream"

# Columns of a record as Spark's Kafka source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

COORDINATES = ["topic", "partition", "offset"]

# Arrival order of topic records: create time, then the record's coordinate.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]

STOCK_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", STOCK, True),
    ]
)

ORDER_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", ORDER, True),
    ]
)

SIDE_STOCK = "stock"
SIDE_ORDER = "order"
