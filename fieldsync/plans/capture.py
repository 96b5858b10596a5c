"""Change capture: ERP row changes become feed signals and a pending queue.

The ERP's change feed (``row_changes``) carries, per changed row, the source
table, the operation, an ``origin`` marking writes of our own order import,
and five-field before/after images.  Each source table has a rule that says
which outbound feed the change dirties, which business key and with which
operation.  The rules are column expressions, so capture is one narrow
projection over the feed with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsync.operators.queue import DELETE, INSERT, UPDATE, fold_signals

# Outbound feed dirtied by a change of each source table.  Attachments pick
# their feed by kind (ATTACHMENT_FEEDS) and are not listed here.
FEED_OF_SOURCE = {
    "contractors": "CONTRACTORS",
    "addresses": "CONTRACTORS",
    "address_uses": "CONTRACTORS",
    "credit_limits": "CONTRACTORS",
    "commodities": "COMMODITIES",
    "prices": "COMMODITIES",
    "minimum_prices": "COMMODITIES",
    "item_groups": "COMMODITIES",
    "item_units": "COMMODITIES",
    "stock_lots": "WAREHOUSES",
    "sales_invoices": "INVOICES",
    "settlements": "INVOICES_PAYMENTS",
    "reps": "SALES_REPRESENTATIVES",
    "stock_documents": "DELIVERIES",
    "discount_assignments": "DISCOUNTS",
    "payment_methods": "PAYMENTS_METHODS",
    "loyalty_points": "LOYALITY_POINTS",
    "order_templates": "ORDERS_PATTERNS",
    "reservations": "RESERVATIONS",
    "kit_components": "SETS_COMPONENTS",
    "delivery_methods": "DELIVERY_METHODS",
    "contracts": "CONTRACTS",
}

# Attachment kind (the ``label`` of the image) and the feed it dirties.
ATTACHMENT_FEEDS = {"KONTRAKT": "CONTRACT_ATTACHMENT", "INMTR_DKMT": "COMMODITY_ATTACHMENT"}

# Child tables whose change dirties the parent named by ``ref_id``; a delete
# updates the parent too, read from the old row.
CHILD_SOURCES = ("addresses", "address_uses", "credit_limits", "prices", "minimum_prices", "item_groups",
                 "item_units", "kit_components")
# Entity tables whose own operation is passed on.
ENTITY_SOURCES = ("contractors", "commodities", "reps")
# Tables whose insert and update send UPDATE and whose delete sends DELETE.
UPDATE_DELETE_SOURCES = ("discount_assignments", "payment_methods", "loyalty_points", "delivery_methods",
                         "reservations")
# Tables whose insert and update send UPDATE and whose delete sends nothing.
UPDATE_ONLY_SOURCES = ("attachments", "order_templates")
# Documents published once approved (flag rising to T) and withdrawn when it falls.
APPROVED_SOURCES = ("sales_invoices", "contracts")
# Tables whose changes made by the order import itself are not sent back.
ECHO_SOURCES = ("contractors", "addresses", "address_uses", "credit_limits", "reservations")

ORDER_TEMPLATE_TYPES = ("ZS", "ZE")
RESERVATION_TASK_TYPE = "ZASI"

IMAGE_FIELDS = ("code", "flag", "amount", "ref_id", "label")


def _images_equal() -> Column:
    return F.expr(" AND ".join(f"(before.{f} <=> after.{f})" for f in IMAGE_FIELDS))


def _image(field: str) -> Column:
    """A field of the row as it is now, or as it was for a delete."""
    return F.coalesce(F.col(f"after.{field}"), F.col(f"before.{field}"))


def _feed() -> Column:
    expr = F.when(F.col("source") == "attachments",
                  F.element_at(F.create_map(*[F.lit(x) for kv in ATTACHMENT_FEEDS.items() for x in kv]),
                               _image("label")))
    for source, feed in FEED_OF_SOURCE.items():
        expr = expr.when(F.col("source") == source, F.lit(feed))
    return expr


def _key() -> Column:
    return F.when(F.col("source").isin(*CHILD_SOURCES), _image("ref_id")).otherwise(F.col("row_id"))


def _op() -> Column:
    src, op = F.col("source"), F.col("op")
    unchanged_update = (op == "U") & _images_equal()
    was_t = F.coalesce(F.col("before.flag") == "T", F.lit(False))
    is_t = F.coalesce(F.col("after.flag") == "T", F.lit(False))
    entity_op = F.when(op == "I", INSERT).when(op == "U", UPDATE).when(op == "D", DELETE)
    update_delete = F.when(op.isin("I", "U"), UPDATE).when(op == "D", DELETE)
    update_only = F.when(op.isin("I", "U"), UPDATE)
    return (
        F.when(src.isin(*APPROVED_SOURCES),
               F.when(op == "D", DELETE)
                .when(is_t & ~was_t, INSERT)
                .when(was_t & ~is_t, DELETE))
        .when(src == "stock_lots",
              F.when(op == "I", UPDATE)
               .when((op == "U") & ~(F.col("before.amount").eqNullSafe(F.col("after.amount"))), UPDATE))
        .when(src == "settlements",
              F.when((op == "U") & F.col("before.amount").isNotNull() & F.col("after.amount").isNotNull()
                     & (F.col("before.amount") != F.col("after.amount")), UPDATE))
        .when(src == "stock_documents",
              F.when(is_t & ~was_t & (F.col("after.code") == "WZ") & F.col("after.ref_id").isNotNull(), UPDATE))
        .when(unchanged_update, F.lit(None))
        .when(src.isin(*ENTITY_SOURCES), entity_op)
        .when(src.isin(*CHILD_SOURCES), F.lit(UPDATE))
        .when(src == "order_templates", F.when(_image("code").isin(*ORDER_TEMPLATE_TYPES), update_only))
        .when(src == "reservations", F.when(_image("code") == RESERVATION_TASK_TYPE, update_delete))
        .when(src.isin(*UPDATE_DELETE_SOURCES), update_delete)
        .when(src.isin(*UPDATE_ONLY_SOURCES), update_only)
    )


def is_echo() -> Column:
    """Written by our own order import (``origin`` IMPORT in any case/blanks)."""
    return F.coalesce(F.upper(F.trim(F.col("origin"))) == "IMPORT", F.lit(False))


def capture_signals(changes: DataFrame) -> DataFrame:
    """One ``(seq, feed, key, op)`` signal per change that dirties a feed."""
    signals = changes.select(
        "seq",
        _feed().alias("feed"),
        _key().cast("long").alias("key"),
        F.when(~(F.col("source").isin(*ECHO_SOURCES) & is_echo()), _op()).alias("op"),
    )
    return signals.where(F.col("feed").isNotNull() & F.col("key").isNotNull() & F.col("op").isNotNull())


def pending_queue(changes: DataFrame, chunk: int | None = None) -> DataFrame:
    """The pending queue after folding every captured signal in seq order."""
    signals = capture_signals(changes)
    return fold_signals(signals, chunk=chunk) if chunk else fold_signals(signals)


def pending_keys(changes: DataFrame, feed: str) -> DataFrame:
    """Distinct pending keys of one feed, as a single ``key`` column.

    Only the source tables that feed it are read: the filter on ``source``
    reaches the Parquet scan, so row groups (or partitions, when the change
    feed is partitioned by source) of other tables are skipped.
    """
    sources = [s for s, f in FEED_OF_SOURCE.items() if f == feed]
    return (pending_queue(changes.where(F.col("source").isin(*sources)))
            .where(F.col("feed") == feed).select("key"))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, watched: list[str],
                  feed: str) -> DataFrame:
    """Signals from two snapshots when no change feed exists.

    Full outer join on the key: only in ``new`` is INSERT, only in ``old`` is
    DELETE, in both with any watched column different (NULLs equal) is UPDATE.
    """
    o = old.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in watched]).withColumn("_in_o", F.lit(True))
    n = new.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_n_{c}") for c in watched]).withColumn("_in_n", F.lit(True))
    j = o.join(n, "_k", "full_outer")
    same = None
    for c in watched:
        eq = F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
        same = eq if same is None else same & eq
    op = (F.when(F.col("_in_o").isNull(), INSERT)
          .when(F.col("_in_n").isNull(), DELETE)
          .when(~same, UPDATE))
    return (j.select(F.lit(feed).alias("feed"), F.col("_k").cast("long").alias("key"), op.alias("op"))
            .where(F.col("op").isNotNull()))


def backfill_selections(commodities: DataFrame, contractors: DataFrame, stock_lots: DataFrame,
                        sales_invoices: DataFrame, settlements: DataFrame,
                        sales_reps: DataFrame, invoices: int = 49, receivables: int = 29) -> DataFrame:
    """Queue rows for an initial full load, one per (feed, key).

    Most feeds take every qualifying row; invoices take the ``invoices``
    highest approved ids and receivables ``receivables`` of those that have a
    payment (the lowest ids, to be repeatable).  Those two are top-k reports,
    computed with per-partition top-k and one small merge.
    """
    parts = [
        commodities.select(F.lit("COMMODITIES").alias("feed"), F.col("id").alias("key"), F.lit(INSERT).alias("op")),
        contractors.select(F.lit("CONTRACTORS"), F.col("id"), F.lit(INSERT)),
        stock_lots.where(F.col("available_qty") > 0).select(F.lit("WAREHOUSES"), F.col("id"), F.lit(UPDATE)),
        sales_invoices.where(F.col("approved") == "T").select("id").orderBy(F.col("id").desc()).limit(invoices)
        .select(F.lit("INVOICES"), F.col("id"), F.lit(INSERT)),
        sales_reps.where(F.col("is_active") == "T").select(F.lit("SALES_REPRESENTATIVES"), F.col("id"), F.lit(INSERT)),
    ]
    paid = settlements.where(F.col("doc_type").isin("P", "Z") & F.col("receivable_id").isNotNull()) \
        .select(F.col("receivable_id").alias("id"))
    recv = (settlements.where(F.col("doc_type").isin("FAK", "KOR", "NOTA")).select("id")
            .join(paid, "id", "left_semi").orderBy("id").limit(receivables))
    parts.append(recv.select(F.lit("INVOICES_PAYMENTS"), F.col("id"), F.lit(UPDATE)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.toDF("feed", "key", "op"))
    # ids are unique in every source table, so each selection already yields
    # each key once and folding into an empty queue keeps the rows as they are
    return out.select("feed", F.col("key").cast("long").alias("key"), "op")


INDIVIDUAL_CONTRACT = "UM IND"


def fanout_signals(changes: DataFrame, contractors: DataFrame, link_changes: DataFrame, links: DataFrame,
                   district_groups: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Signals ``(source, seq, feed, key, op)`` of the further feeds that one change dirties.

    An invoice dirties its support funds and a changed customer its trade
    contract terms.  A changed link between customer and group dirties the
    representatives of the group's district, and the active ones of every
    district to which the customer has a link.  ``district_groups``
    (group_id, name) are the groups that name districts.
    """
    funds = changes.where(F.col("source") == "sales_invoices").select(
        "source", "seq", F.lit("SUPPORT_FUNDS").alias("feed"), F.col("row_id").alias("key"),
        F.when(F.col("op") == "D", DELETE).otherwise(UPDATE).alias("op"))
    labels = (contractors.where(F.col("contract_label") != "").groupBy(F.col("id").alias("key"))
              .agg(F.max("contract_label").alias("label")))
    changed = (F.col("op") == "I") | ((F.col("op") == "U") & ~_images_equal())
    terms = (changes.where((F.col("source") == "contractors") & changed)
             .select("source", "seq", F.col("row_id").alias("key")).join(labels, "key")
             .select("source", "seq", F.when(F.col("label").contains(INDIVIDUAL_CONTRACT), "TRADE_CONTRACTS_INDIVIDUAL")
                     .otherwise("TRADE_CONTRACTS").alias("feed"), "key", F.lit(UPDATE).alias("op")))
    same = (F.col("old_customer_id").eqNullSafe(F.col("new_customer_id"))
            & F.col("old_group_id").eqNullSafe(F.col("new_group_id")))
    moved = link_changes.where((F.col("op") != "U") | ~same)
    districts = district_groups.select("group_id", F.substring("name", 1, 3).alias("district")).distinct()

    def ends(what: str) -> DataFrame:
        return moved.select("seq", F.explode(F.array_distinct(F.array(f"old_{what}_id", f"new_{what}_id"))).alias(f"{what}_id"))

    reps = sales_reps.select(F.col("id").alias("key"), "district", "is_active").distinct()
    direct = ends("group").join(F.broadcast(districts), "group_id").join(F.broadcast(reps), "district").select("seq", "key")
    # The districts of a customer are few, however many links it has.
    of_customer = (links.join(F.broadcast(districts), "group_id").select("customer_id", "district").distinct())
    linked = (ends("customer").join(of_customer, "customer_id")
              .join(F.broadcast(reps.where(F.col("is_active") == "T")), "district").select("seq", "key"))
    visits = direct.union(linked).select(
        F.lit("group_links").alias("source"), "seq", F.lit("SALES_REPRESENTATIVES").alias("feed"), "key",
        F.lit(INSERT).alias("op"))
    return funds.unionByName(terms).unionByName(visits).where(F.col("key").isNotNull()).distinct()
