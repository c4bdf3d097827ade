"""Product codes that look alike: the same but for case, outer white space or Unicode form.

Such codes are different keys, so the orders of one never meet the stock
counts of the other, and nothing fails.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.topics import topic_log
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

#: The characters with Unicode's property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def common_form(code: str) -> str:
    """Equal for two codes exactly if they are a canonical caseless match without outer white space."""
    folded = unicodedata.normalize("NFD", code.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def look_alike_products(stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """key, alike, n_counts, n_orders, parted: the codes with look-alikes, which ``alike`` lists in byte order.

    ``parted`` marks a code with orders but no stock count where a look-alike has one.
    """

    def forms(codes: pd.Series) -> pd.Series:
        return codes.map(common_form)

    log = topic_log(stock_records, order_records, keep_tombstones=False, decoded=decoded)
    codes = log.groupBy("key").agg(F.count("stock").alias("n_counts"), F.count("order").alias("n_orders"))
    form = F.pandas_udf(forms, "string")
    # One row per code reaches its group, whatever its number of records.
    groups = codes.groupBy(form("key").alias("form")).agg(F.collect_list(F.struct("key", "n_counts", "n_orders")).alias("codes"))
    rows = groups.where(F.size("codes") > 1).select("codes", F.explode("codes").alias("own")).select("own.*", "codes")
    others = rows.withColumn("others", F.filter("codes", lambda c: c["key"] != F.col("key")))
    counted = F.exists("others", lambda c: c["n_counts"] > 0)
    return others.select(
        "key", F.array_sort("others.key").alias("alike"), "n_counts", "n_orders",
        ((F.col("n_orders") > 0) & (F.col("n_counts") == 0) & counted).alias("parted"),
    )
