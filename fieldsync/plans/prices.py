"""Price calendars: one price on any day from overlapping list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["item_id", "price_kind", "currency", "unit"]


def price_periods(prices: DataFrame) -> DataFrame:
    """Runs of days on which one list price of a series holds.

    A series is an item's price kind, currency and unit.  On each day the price
    that began last counts, of several the highest id.  ``date_to`` is the last
    day, NULL when the price has no end.

    Prices with the same first and last day are reduced to one first, so a
    series has no more rows than pairs of days, whatever the item's history.
    The days on which some price begins or has ended cut the calendar; a price
    is compared with others only at the cuts that it covers.
    """
    rows = prices.where((F.col("for_sale") == "T") & F.col("customer_id").isNull() & F.col("receiver_group").isNull()
                        & F.col("product_group_id").isNull() & F.col("valid_from").isNotNull()
                        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    # NULLs are equal to each other within a series
    series = F.struct(*SERIES)
    price = F.struct("valid_from", F.col("id").alias("price_id"), "net_price", "gross_price")
    rows = (rows.groupBy(series.alias("series"), "valid_from", F.date_add("valid_to", 1).alias("ended"))
            .agg(F.max_by(price, F.col("id")).alias("price")))
    whole = Window.partitionBy("series")
    cuts = F.array_sort(F.array_compact(F.array_union(
        F.collect_set("valid_from").over(whole), F.collect_set("ended").over(whole))))
    covered = rows.withColumn("cuts", cuts).select("series", "price", "valid_from", "ended", F.posexplode(F.transform(
        "cuts", lambda cut, i: F.struct(cut.alias("day"), F.get(F.col("cuts"), i + 1).alias("next")))).alias("place", "cut"))
    covered = covered.where((F.col("cut.day") >= F.col("valid_from")) & (F.col("ended").isNull() | (F.col("cut.day") < F.col("ended"))))
    held = covered.groupBy("series", "place", "cut").agg(F.max_by("price", F.struct("price.valid_from", "price.price_id")).alias("price"))
    run = F.col("place") - F.row_number().over(Window.partitionBy("series", "price.price_id").orderBy("place"))
    return (held.withColumn("run", run).groupBy("series", "price", "run")
            .agg(F.min("cut.day").alias("date_from"), F.max_by("cut.next", "place").alias("after"))
            .select(*[F.col(f"series.{c}").alias(c) for c in SERIES], "date_from", F.date_sub("after", 1).alias("date_to"),
                    "price.price_id", "price.net_price", "price.gross_price"))
