"""Reports over the business tables: aged debt, invoice totals and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.plans.feeds import product_group_levels, rep_of_group

# Copies of a line that differ only here are one line delivered repeatedly.
REPEATED_LINE_IGNORES = ("item_name", "vat_percent", "vat_value")


def age_receivables(settlements: DataFrame, contractors: DataFrame, as_of: str) -> DataFrame:
    """Open receivables of each paying customer by days overdue on ``as_of``.

    Debt is summed per customer before it moves to the payer, so a payer of
    many customers receives one row from each."""
    days = F.date_diff(F.lit(as_of).cast("date"), F.col("due_date"))
    left = F.col("amount_left")
    parts = {"total": F.lit(True), "not_due": F.coalesce(days, F.lit(0)) <= 0, "overdue_30": days.between(1, 30),
             "overdue_90": days.between(31, 90), "overdue_older": days >= 91}
    debt = (settlements.where(F.col("doc_type").isin("FAK", "KOR") & (left > 0) & F.col("parent_id").isNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("receivables"), *[
                F.sum(F.when(rule, left).otherwise(0)).alias(name) for name, rule in parts.items()]))
    known = contractors.groupBy("id").agg(F.max("payer_id").alias("payer_id"), F.max("credit_limit").alias("credit_limit"))
    payers = known.select(F.col("id").alias("_payer"), F.lit(True).alias("_known"))
    owed = (debt.join(known.select(F.col("id").alias("customer_id"), F.col("payer_id").alias("_payer")), "customer_id", "left")
            .join(payers, "_payer", "left")
            .groupBy(F.when(F.col("_known"), F.col("_payer")).otherwise(F.col("customer_id")).alias("payer_id"))
            .agg(F.sum("receivables").alias("receivables"),
                 *[F.sum(name).cast("decimal(38,4)").alias(name) for name in parts]))
    return (owed.join(known.select(F.col("id").alias("payer_id"), "credit_limit"), "payer_id", "left")
            .withColumn("over_limit", F.when(F.col("credit_limit").isNotNull(), F.when(
                F.col("total") > F.col("credit_limit"), "T").otherwise("N"))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines without the copies that the ERP delivers repeatedly."""
    return lines.drop(*REPEATED_LINE_IGNORES).distinct()


def reconcile_invoice_totals(sales_invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoices whose header is missing, has no lines or differs from their sum."""
    heads = sales_invoices.groupBy(F.col("id").alias("invoice_id")).agg(
        F.max("net_value").alias("h_net"), F.max("gross_value").alias("h_gross"), F.lit(True).alias("_head"))
    sums = distinct_lines(invoice_lines).groupBy("invoice_id").agg(
        F.sum("net_value").alias("l_net"), F.sum("gross_value").alias("l_gross"), F.count(F.lit(1)).alias("lines"))
    problem = (F.when(F.col("_head").isNull(), "NO_HEADER").when(F.col("lines").isNull(), "NO_LINES")
               .when(~F.col("h_net").eqNullSafe(F.col("l_net")), "NET_DIFFERS")
               .when(~F.col("h_gross").eqNullSafe(F.col("l_gross")) | F.col("h_gross").isNull(), "GROSS_DIFFERS"))
    return (heads.join(sums, "invoice_id", "full_outer").withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select("invoice_id", "problem", (F.col("h_net") - F.col("l_net")).cast("decimal(38,4)").alias("net_gap"),
                    (F.col("h_gross") - F.col("l_gross")).cast("decimal(38,4)").alias("gross_gap"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def sales_by_representative(sales_invoices: DataFrame, invoice_lines: DataFrame, commodities: DataFrame,
                            product_groups: DataFrame, contractors: DataFrame, contractor_groups: DataFrame,
                            sales_reps: DataFrame) -> DataFrame:
    """Sales and corrections by month, currency, representative of the payer
    and product group of level 2."""
    level2 = (product_group_levels(product_groups).where(F.col("ancestor_level") == 2)
              .select(F.col("group_id").alias("primary_group_id"), F.col("code").alias("group_code")))
    group_of_item = (commodities.groupBy(F.col("index_code").alias("item_symbol"))
                     .agg(F.max_by(F.struct("primary_group_id"), F.col("id"))["primary_group_id"].alias("primary_group_id"))
                     .join(F.broadcast(level2), "primary_group_id").select("item_symbol", "group_code"))
    rep_of_payer = (contractors.groupBy(F.col("symbol").alias("payer_symbol"))
                    .agg(F.max_by(F.struct("group_id"), F.col("id"))["group_id"].alias("group_id"))
                    .join(F.broadcast(rep_of_group(contractor_groups, sales_reps)), "group_id")
                    .select("payer_symbol", "rep_code"))
    invoices = (sales_invoices.where((F.col("approved") == "T") & F.col("doc_type").isin("FS", "KS"))
                .select(F.col("id").alias("invoice_id"), "doc_type", F.trunc("doc_date", "month").alias("month"),
                        "currency", "payer_symbol").distinct().join(rep_of_payer, "payer_symbol", "left"))
    # Lines of an invoice with one item are summed before the item's group is looked up.
    sold = (distinct_lines(invoice_lines.where(F.col("line_type").isin("N", "P")))
            .groupBy("invoice_id", "item_symbol").agg(F.sum("net_value").alias("value")))
    value = F.coalesce("value", F.lit(0))
    per_invoice = (sold.join(group_of_item, "item_symbol", "left").join(invoices, "invoice_id")
                   .groupBy("invoice_id", "month", "currency", "rep_code", "group_code")
                   .agg(F.sum(F.when(F.col("doc_type") == "FS", value).otherwise(0)).alias("sales"),
                        F.sum(F.when(F.col("doc_type") == "KS", value).otherwise(0)).alias("corrections")))
    return per_invoice.groupBy("month", "currency", "rep_code", "group_code").agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales_value"),
        F.sum("corrections").cast("decimal(38,4)").alias("correction_value"), F.count(F.lit(1)).alias("invoices"))
