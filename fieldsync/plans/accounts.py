"""Customer account feeds: sales contracts, support funds, loyalty points.

These read ERP tables that the current extract does not carry (contracts
with their lines and repayments, the support-fund ledger, point entries).
Each function documents the columns it needs; all are plain DataFrame
inputs so the feeds run as soon as the tables are provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import format_decimal, months_between, shift_months


def contract_status(contracts: DataFrame, lines: DataFrame, repayments: DataFrame, customers: DataFrame,
                    as_of, issued_from="2016-01-01", keys: DataFrame | None = None) -> DataFrame:
    """Repayment status of open contracts.

    ``contracts``: id, symbol, customer_id, destination, start_date, end_date,
    issued_on, length_months (optional), closed ('T'/'N').
    ``lines``: id, contract_id, value.  ``repayments``: line_id, amount.
    ``customers``: id, symbol.

    With ``n`` the optional length in months::

        date_from  = coalesce(end_date - n months + 1 day, start_date)
        duration   = coalesce(n, round(months_between(end_date, start_date)))
        passed     = floor(months_between(as_of, date_from))
        rate       = value / duration
        delayed    = T when paid - rate * passed < 0
        can_skip   = N when rate * passed - paid > 3 * rate
        debt       = round(greatest(paid - value, least(0, paid - rate * passed)), 2)

    A contract with several lines would fail the ERP's scalar lookup of the
    contract value; here such a contract is reported with ``quarantined``
    true and no figures, and the others are unaffected.
    """
    c = contracts.where((F.col("issued_on") >= F.lit(issued_from).cast("date")) & (F.col("closed") == "N"))
    if keys is not None:
        c = c.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    per_line = lines.join(repayments.groupBy("line_id").agg(F.sum("amount").alias("_paid")),
                          lines["id"] == F.col("line_id"), "left")
    sums = per_line.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.first("value").alias("_value"),
        F.coalesce(F.sum("_paid"), F.lit(0)).alias("_paid"))
    j = c.join(sums, c["id"] == sums["contract_id"], "left") \
        .join(customers.select(F.col("id").alias("_cid"), F.col("symbol").alias("customer_symbol")),
              F.col("customer_id") == F.col("_cid"), "left")
    n = F.col("length_months")
    date_from = F.coalesce(F.when(n.isNotNull(), F.date_add(_shift_by(F.col("end_date"), -n), 1)),
                           F.col("start_date"))
    j = j.withColumn("date_from", date_from)
    duration = F.coalesce(n.cast("decimal(10,0)"),
                          F.round(months_between("end_date", "start_date"), 0).cast("decimal(10,0)"))
    value = F.col("_value").cast("decimal(18,4)")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(18,4)")
    passed = F.floor(months_between(F.lit(as_of).cast("date"), "date_from")).cast("decimal(10,0)")
    rate = F.try_divide(value, duration)
    ok = F.col("_lines") == 1
    out = j.select(
        F.col("symbol").alias("id"), "customer_symbol", "date_from", F.col("end_date").alias("date_to"),
        "destination",
        F.when(ok, format_decimal(value, 10)).alias("contract_value"),
        F.when(ok, format_decimal(paid, 10)).alias("contract_value_realized"),
        F.when(ok, F.when(paid - rate * passed < 0, "T").otherwise("N")).alias("delayed"),
        F.when(ok, F.when(rate * passed - paid > rate * 3, "N").otherwise("T")).alias("can_skip_repayment"),
        F.when(ok, F.round(rate, 2)).cast("decimal(18,2)").alias("monthly_installment"),
        F.when(ok, F.round(F.greatest(paid - value, F.least(F.lit(0), paid - rate * passed)), 2))
        .cast("decimal(18,2)").alias("debt"),
        (F.coalesce(F.col("_lines"), F.lit(0)) > 1).alias("quarantined"))
    return out


def _shift_by(d, months_col):
    """Month shift by a per-row number of months, month ends kept."""
    d = d.cast("date")
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, months_col.cast("int")))) \
        .otherwise(F.add_months(d, months_col.cast("int")))


def support_funds(fund_rows: DataFrame, as_of, keys: DataFrame | None = None, months: int = 12) -> DataFrame:
    """Remaining marketing and real support funds per customer over the
    invoices of the trailing ``months`` months (from the first day of the
    month ``months`` back, no upper bound).

    ``fund_rows``: id, customer_symbol, invoice_date, marketing_left, real_left.
    With ``keys`` (dirty fund-row ids) only customers owning a dirty row are
    exported, re-aggregated over all their rows.  The sum is NULL when either
    part is NULL, as SQL adds.
    """
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "MM"), -months)
    rows = fund_rows.where(F.col("invoice_date") >= start)
    if keys is not None:
        touched = fund_rows.join(keys.select(F.col("key").alias("id")), "id", "left_semi") \
            .select("customer_symbol").distinct()
        rows = rows.join(touched, "customer_symbol", "left_semi")
    g = rows.groupBy("customer_symbol").agg(F.sum("marketing_left").alias("marketing_support_fund"),
                                             F.sum("real_left").alias("real_support_fund"))
    return g.withColumn("sum_support_fund", F.col("marketing_support_fund") + F.col("real_support_fund"))


def loyalty_points(entries: DataFrame, invoices: DataFrame, customers: DataFrame,
                   keys: DataFrame | None = None) -> DataFrame:
    """Point totals of every customer that owns a dirty entry, as flat rows.

    ``entries``: id, customer_id, invoice_id (optional), is_real ('T'/'N'), points.
    ``invoices``: id, invoice_date.  ``customers``: id, symbol.

    Totals are over all the customer's entries (real, temporary, all).  The
    calculation date is the invoice date of the customer's newest dated
    entry, one day later when a newer entry exists, 2000-01-01 when none is
    dated; it expires 24 months later.

    ``record`` tells the two kinds of row apart: one ``ENTRY`` row per dirty
    entry with its customer's totals and dates, and one ``HISTORY`` row per
    invoiced entry of each such customer with the entry's own invoice date
    and expiry (a higher ``entry_id`` is a newer entry).  The history stays
    as rows rather than a list nested into every entry, so a customer with a
    very long history is spread over many tasks and is never repeated per
    dirty entry.
    """
    e = entries.join(invoices.select(F.col("id").alias("invoice_id"), "invoice_date"), "invoice_id", "left")
    per_customer = e.groupBy("customer_id").agg(
        F.sum(F.when(F.col("is_real") == "T", F.col("points"))).alias("sum_real_points"),
        F.sum(F.when(F.col("is_real") == "N", F.col("points"))).alias("sum_temporary_points"),
        F.sum("points").alias("sum_points"),
        F.max("id").alias("_max_id"),
        F.max_by(F.struct("id", "invoice_date"), F.when(F.col("invoice_date").isNotNull(), F.col("id")))
        .alias("_dated"))
    calc = F.coalesce(
        F.when(F.col("_dated.id") == F.col("_max_id"), F.col("_dated.invoice_date"))
        .otherwise(F.date_add(F.col("_dated.invoice_date"), 1)),
        F.lit("2000-01-01").cast("date"))
    per_customer = (per_customer.withColumn("calculation_date", calc)
                    .join(customers.select(F.col("id").alias("customer_id"), F.col("symbol").alias("client_symbol")),
                          "customer_id", "left")
                    .select("customer_id", "client_symbol", "sum_real_points", "sum_temporary_points", "sum_points",
                            "calculation_date"))
    dirty = entries if keys is None else entries.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    touched = dirty.select("customer_id").distinct()
    kind = F.when(F.col("is_real") == "T", "RZECZYWISTE").otherwise("TYMCZASOWE")
    entry_rows = dirty.join(per_customer, "customer_id").select(
        F.lit("ENTRY").alias("record"), F.col("id").alias("entry_id"), "client_symbol",
        kind.alias("points_type"), F.col("points").alias("points_value"), "sum_real_points",
        "sum_temporary_points", "sum_points", "calculation_date",
        shift_months(F.col("calculation_date"), 24).alias("expire_date"))
    history = (e.where(F.col("invoice_date").isNotNull()).join(touched, "customer_id", "left_semi")
               .join(per_customer, "customer_id"))
    history_rows = history.select(
        F.lit("HISTORY").alias("record"), F.col("id").alias("entry_id"), "client_symbol",
        kind.alias("points_type"), F.col("points").alias("points_value"), "sum_real_points",
        "sum_temporary_points", "sum_points", F.col("invoice_date").alias("calculation_date"),
        shift_months(F.col("invoice_date"), 24).alias("expire_date"))
    return entry_rows.unionByName(history_rows)
