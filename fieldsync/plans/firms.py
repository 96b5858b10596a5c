"""Firms that the ERP holds as several customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsync.operators.components import connected_components

# A tax id, phone number or address that more customers share says nothing about the firm.
MOST_SHARED = 5


def identity_marks(contractors: DataFrame) -> DataFrame:
    """``(kind, mark, id)``: tax ids, phone numbers and mail addresses of customers, in one layout each."""
    def digits(name: str) -> Column:
        return F.regexp_replace(name, "[^0-9]", "")

    def phone(name: str) -> Column:
        return F.when(F.length(digits(name)) >= 9, F.right(digits(name), F.lit(9)))

    addresses = F.transform(F.split("email", ";"), lambda a: F.lower(F.regexp_replace(a, r"^\s+|\s+$", "")))
    marks = {
        "tin": F.array(F.when(F.length(digits("tin")) == 10, digits("tin"))),
        "phone": F.array(phone("phone"), phone("fax")),
        "email": F.filter(addresses, lambda a: a.contains("@")),
    }

    def named(kind: str, found: Column) -> Column:
        return F.transform(F.coalesce(found, F.array().cast("array<string>")),
                           lambda mark: F.struct(F.lit(kind).alias("kind"), mark.alias("mark")))

    rows = F.flatten(F.array(*[named(kind, found) for kind, found in marks.items()]))
    return contractors.select("id", F.inline(rows)).where("id is not null and mark is not null").select(
        "kind", "mark", "id").distinct()


def same_firm(contractors: DataFrame) -> DataFrame:
    """``(customer_id, firm_id, customers)`` of every customer whose firm has more than one.

    Customers that share a mark, or are linked through others that do, are one
    firm.  Only the first few customers of each mark leave their task, which is
    enough to tell a filler, however many customers hold it."""
    order = Window.partitionBy("kind", "mark").orderBy("id")
    few = identity_marks(contractors).withColumn("n", F.row_number().over(order)).where(F.col("n") <= MOST_SHARED + 1)
    shared = few.groupBy("kind", "mark").agg(F.collect_list("id").alias("ids")).where(
        F.size("ids").between(2, MOST_SHARED))
    firms = connected_components(shared.select(F.explode("ids").alias("id"), F.array_min("ids").alias("first")))
    sizes = firms.groupBy("component").agg(F.count("*").alias("customers"))
    return firms.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("firm_id"), "customers")
