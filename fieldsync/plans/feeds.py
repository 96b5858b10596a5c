"""Outbound feeds: nested documents rebuilt from current ERP tables.

Every feed is a function of DataFrames returning one row per document; list
columns hold the child rows.  A feed given ``keys`` (a DataFrame of dirty
business keys) restricts its driving table and its child tables by semi-joins
before any child list is built.  Few keys are sent to the scans, so the child
tables are not shuffled.

Amounts are printed with :func:`fieldsync.functions.columns.format_decimal`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import (
    blank_to_null, flag, fold_polish, format_decimal, pack_flags, packed_term, valid_at,
)
from fieldsync.operators.nesting import nest
from fieldsync.operators.trees import ancestor_closure, node_levels

RECEIVABLE_TYPES = ("FAK", "KOR", "NOTA")
PAYMENT_TYPES = ("P", "Z")


def _restrict(df: DataFrame, keys: DataFrame | None, col: str = "id") -> DataFrame:
    if keys is None:
        return df
    return df.join(keys.select(F.col("key").alias(col)).distinct(), col, "left_semi")


# ---------------------------------------------------------------- invoices

def invoice_payments_total(settlements: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Amount paid per receivable symbol: payments (P, Z) summed over every
    receivable carrying the symbol.  ``(symbol, paid)``, of ``symbols`` if given."""
    recv = settlements.select(F.col("id").alias("receivable_id"), F.col("symbol"))
    if symbols is not None:
        recv = recv.join(symbols, "symbol", "left_semi")
    pays = (settlements.where(F.col("doc_type").isin(*PAYMENT_TYPES) & F.col("receivable_id").isNotNull())
            .select("receivable_id", "paid_amount"))
    return (pays.join(recv, "receivable_id")
            .groupBy("symbol").agg(F.sum("paid_amount").alias("paid")))


def feed_invoices(sales_invoices: DataFrame, invoice_lines: DataFrame, settlements: DataFrame,
                  keys: DataFrame | None = None) -> DataFrame:
    """Approved sale (FS) and correction (KS) invoices with the amount paid,
    a paid flag and their goods and service lines.

    Lines identical in every column are delivered twice by the ERP and
    count once; copies that differ stay.  Lines are ordered by ordinal, then
    the other columns.
    """
    inv = _restrict(sales_invoices, keys).where(
        (F.col("approved") == "T") & F.col("doc_type").isin("FS", "KS"))
    paid = invoice_payments_total(settlements, None if keys is None else inv.select("symbol"))
    inv = (inv.join(paid, "symbol", "left")
           .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast("decimal(28,4)"))))
    lines = (invoice_lines.where(F.col("line_type").isin("N", "P"))
             .join(inv.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
             .distinct())
    line_fields = [
        F.col("ordinal"), F.col("item_symbol"), F.col("item_name"), F.col("unit"),
        format_decimal("quantity", None).alias("quantity"),
        format_decimal("net_price", 2).alias("net_price"),
        format_decimal("vat_percent", 2).alias("vat_percent"),
        format_decimal("net_value", 2).alias("net_value"),
        format_decimal("vat_value", 2).alias("vat_value"),
        format_decimal("gross_value", 2).alias("gross_value"),
    ]
    order = [F.col("ordinal"), F.col("item_symbol"), F.col("item_name"), F.col("unit"), F.col("quantity"),
             F.col("net_price"), F.col("vat_percent"), F.col("net_value"), F.col("vat_value"),
             F.col("gross_value"), F.col("line_type")]
    nested = nest(inv, lines, {"id": "invoice_id"}, "lines", line_fields, order)
    return nested.select(
        "id", "symbol", "doc_type", "doc_date", "sale_date", "payment_date", "currency",
        "payer_symbol", "payer_name", "receiver_symbol",
        format_decimal("net_value", 2).alias("net_value"),
        format_decimal("gross_value", 2).alias("gross_value"),
        format_decimal("paid", 2).alias("paid"),
        F.when(F.col("gross_value") <= F.col("paid"), "T").otherwise("N").alias("is_paid"),
        "lines",
    )


def feed_invoice_payments(settlements: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Open receivables (FAK, KOR with an amount left and not settled under
    another) with the payments made on them, oldest first."""
    recv = _restrict(settlements, keys).where(
        F.col("doc_type").isin("FAK", "KOR") & (F.col("amount_left") > 0) & F.col("parent_id").isNull())
    pays = _restrict(settlements, keys, "receivable_id").where((F.col("doc_type") == "P") & F.col("receivable_id").isNotNull()
                             & F.col("paid_amount").isNotNull())
    fields = [F.col("symbol"), F.col("doc_date"), format_decimal("paid_amount", 2).alias("amount")]
    order = [F.col("doc_date"), F.col("symbol"), F.col("paid_amount")]
    nested = nest(recv, pays, {"id": "receivable_id"}, "payments", fields, order)
    return nested.select("id", "customer_id", "symbol", "doc_date", "due_date", "pay_form",
                         format_decimal("total", 2).alias("total"),
                         format_decimal("amount_left", 2).alias("amount_left"), "payments")


# ---------------------------------------------------------------- items

def feed_commodities(commodities: DataFrame, prices: DataFrame, as_of="2025-12-31",
                     keys: DataFrame | None = None) -> DataFrame:
    """Items with their availability bitmask (c01, ec, offered, saleable),
    minimum stock at warehouse 500, current list prices tied to no customer
    or group, and minimum prices in force on ``as_of``."""
    items, prices = _restrict(commodities, keys), _restrict(prices, keys, "item_id")
    list_prices = prices.where((F.col("is_current") == "T") & (F.col("for_sale") == "T")
                               & F.col("customer_id").isNull() & F.col("receiver_group").isNull()
                               & F.col("product_group_id").isNull())
    minimal = prices.where((F.col("price_kind") == "MIN") & valid_at("valid_from", "valid_to", as_of)
                           & F.col("net_price").isNotNull() & F.col("gross_price").isNotNull())
    out = nest(items, list_prices, {"id": "item_id"}, "prices",
               [F.col("price_kind"), F.col("currency"), format_decimal("net_price", 4).alias("net"),
                format_decimal("gross_price", 4).alias("gross")], [F.col("id")])
    out = nest(out, minimal, {"id": "item_id"}, "minimal_prices",
               [format_decimal("net_price", 4).alias("net"), format_decimal("gross_price", 4).alias("gross"),
                F.col("valid_from"), F.col("valid_to")], [F.col("id")])
    return out.select(
        "id", "index_code", "name", "unit",
        pack_flags("c01_flag", "ec_flag", "is_offered", "is_saleable").alias("availability"),
        "vat_rate", "barcode",
        F.coalesce(format_decimal("min_stock_500", 4), F.lit("0")).alias("min_stock"),
        "prices", "minimal_prices")


def product_group_levels(product_groups: DataFrame, root: int = 1) -> DataFrame:
    """``(group_id, level, ancestor, ancestor_level, code, name)`` for every
    group reachable from ``root`` and each of its ancestors."""
    closure = ancestor_closure(product_groups)
    levels = node_levels(closure, root)
    groups = product_groups.select(F.col("id").alias("ancestor"), "code", "name")
    lv_node = levels.select(F.col("node"), F.col("level"))
    lv_anc = levels.select(F.col("node").alias("ancestor"), F.col("level").alias("ancestor_level"))
    return (closure.join(lv_node, "node").join(lv_anc, "ancestor").join(groups, "ancestor")
            .select(F.col("node").alias("group_id"), "level", "ancestor", "ancestor_level", "code", "name"))


def commodity_group_levels(commodities: DataFrame, product_groups: DataFrame, root: int = 1) -> DataFrame:
    """Per item and each of its groups at level 2 or deeper: the level-2
    group and the subgroup (the deepest of levels 4, 3, 2 on its path), and
    the smallest subgroup code among the item's rows of the same subgroup name."""
    anc = product_group_levels(product_groups, root).where(F.col("level") >= 2)
    per_group = (anc.where(F.col("ancestor_level").between(2, 4))
                 .groupBy("group_id")
                 .agg(F.max_by(F.struct("code", "name"), F.when(F.col("ancestor_level") == 2, 1)).alias("g"),
                      F.max_by(F.struct("code", "name"), F.col("ancestor_level")).alias("s")))
    item_groups = (commodities.select(F.col("id").alias("item_id"), "primary_group_id",
                                      F.explode("group_ids").alias("group_id"))
                   .where(F.col("group_id").isNotNull()).distinct())
    rows = item_groups.join(F.broadcast(per_group), "group_id").select(
        "item_id", "group_id",
        F.col("g.code").alias("group_code"), F.col("g.name").alias("group_name"),
        F.col("s.code").alias("subgroup_code"), F.col("s.name").alias("subgroup_name"),
        F.when(F.col("group_id") == F.col("primary_group_id"), "T").otherwise("N").alias("is_primary"))
    canon = rows.groupBy("item_id", "subgroup_name").agg(F.min("subgroup_code").alias("canonical_code"))
    return rows.join(canon, ["item_id", "subgroup_name"], "left").select(
        "item_id", "group_id", "group_code", "group_name", "subgroup_code", "subgroup_name",
        "is_primary", "canonical_code")


def feed_commodities_flat_groups(commodities: DataFrame, product_groups: DataFrame, root: int = 1) -> DataFrame:
    """Active items with a flat list of distinct (name, code, is_primary):
    names trimmed, each with the smallest code of that name in the tree."""
    closure = ancestor_closure(product_groups)
    reachable = node_levels(closure, root).select(F.col("node").alias("group_id"))
    named = (product_groups.join(reachable, product_groups["id"] == reachable["group_id"])
             .select("group_id", F.trim(F.col("name")).alias("gname"), "code"))
    code_of_name = named.groupBy("gname").agg(F.min("code").alias("gcode"))
    group_info = named.join(code_of_name, "gname").select("group_id", "gname", "gcode")
    items = commodities.where(F.col("is_active") == "T")
    item_groups = (items.select(F.col("id").alias("item_id"), "primary_group_id",
                                F.explode("group_ids").alias("group_id")).distinct()
                   .join(F.broadcast(group_info), "group_id")
                   .select("item_id", "gname", "gcode",
                           F.when(F.col("group_id") == F.col("primary_group_id"), "T").otherwise("N").alias("prim"))
                   .distinct())
    out = nest(items, item_groups, {"id": "item_id"}, "groups",
               [F.col("gname").alias("name"), F.col("gcode").alias("code"), F.col("prim").alias("is_primary")],
               [F.col("gname"), F.col("gcode"), F.col("prim")])
    return out.select("id", "index_code", "name", "groups")


# ---------------------------------------------------------------- customers

def groups_below(contractor_groups: DataFrame, root: int = 63) -> DataFrame:
    """``(group_id, level, name)`` of the subtree of ``root`` (root at level 1)."""
    closure = ancestor_closure(contractor_groups)
    lv = node_levels(closure, root)
    return (lv.join(contractor_groups, lv["node"] == contractor_groups["id"])
            .select(F.col("node").alias("group_id"), "level", "name"))


def rep_of_group(contractor_groups: DataFrame, sales_reps: DataFrame, district_root: int = 63) -> DataFrame:
    """``(group_id, rep_code)``: the district's representative (largest active
    code) of every customer group strictly below ``district_root``."""
    districts = (groups_below(contractor_groups, district_root).where(F.col("level") >= 2)
                 .select("group_id", F.substring("name", 1, 3).alias("district")))
    reps = (sales_reps.where(F.col("is_active") == "T").groupBy("district")
            .agg(F.max("code").alias("rep_code")))
    return districts.join(reps, "district").select("group_id", "rep_code")


def feed_contractors(contractors: DataFrame, contractor_groups: DataFrame, sales_reps: DataFrame,
                     keys: DataFrame | None = None, district_root: int = 63) -> DataFrame:
    """Customers whose id or payer is dirty, with terms inherited from the
    payer and the district's representative (largest active rep code)."""
    if keys is None:
        rows = contractors
    else:
        k = keys.select(F.col("key").alias("id")).distinct()
        children = contractors.join(keys.select(F.col("key").alias("payer_id")), "payer_id", "left_semi") \
            .select("id")
        ids = k.unionByName(children).distinct()
        rows = contractors.join(ids, "id", "left_semi")
    payer = contractors.select(F.col("id").alias("_pid"), F.col("is_blocked").alias("p_blocked"),
                               F.col("credit_limit").alias("p_limit"),
                               F.col("receiver_group").alias("p_rgroup"),
                               F.col("payment_method").alias("p_method"))
    j = (rows.join(payer, rows["payer_id"] == payer["_pid"], "left")
         .join(F.broadcast(rep_of_group(contractor_groups, sales_reps, district_root)), "group_id", "left"))
    return j.select(
        "id", "symbol", "name", "tin", "payer_id",
        F.col("p_blocked").alias("is_blocked"),
        format_decimal("p_limit", 2).alias("credit_limit"),
        F.col("p_rgroup").alias("receiver_group"),
        F.col("p_method").alias("payment_method"),
        F.coalesce(F.col("is_active"), F.lit("N")).alias("active"),
        "rep_code",
        F.struct("city", "street", "building", "postcode").alias("address"))


def identities(reps: DataFrame, suffix: str = "EXAMPLE", domain: str = "EXAMPLE.COM") -> DataFrame:
    """Display name, login ``first.last.<suffix>`` and e-mail
    ``f.last@<domain>``, Polish letters folded to ASCII in login and e-mail."""
    first, last = F.col("first_name"), F.col("last_name")
    return reps.withColumns({
        "name": F.concat_ws(" ", first, last),
        "login": fold_polish(F.concat_ws(".", first, last, F.lit(suffix))),
        "email": fold_polish(F.concat(F.substring(first, 1, 1), F.lit("."), last, F.lit("@"), F.lit(domain))),
    })


def _prefixes(col: str):
    """All leading substrings of a short text, for prefix matching by equi-join."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(col)),
                                 lambda n: F.substring(F.col(col), 1, n)))


def feed_sales_reps(sales_reps: DataFrame, contractor_groups: DataFrame, contractors: DataFrame,
                    suffix: str = "EXAMPLE", domain: str = "EXAMPLE.COM", district_root: int = 63) -> DataFrame:
    """Active reps with a district, their identities and the customers
    (active payers, receivers or prospects) in groups of their district."""
    reps = identities(sales_reps.where((F.col("is_active") == "T") & F.col("district").isNotNull()),
                      suffix, domain)
    below = groups_below(contractor_groups, district_root).where(F.col("level") >= 2)
    group_prefix = below.select("group_id", _prefixes("name").alias("district")).distinct()
    rep_groups = group_prefix.join(reps.select(F.col("id").alias("rep_id"), "district"), "district")
    customers = contractors.where((F.col("is_active") == "T") & (
        (F.col("is_payer") == "T") | (F.col("is_receiver") == "T") | (F.col("is_prospect") == "T"))) \
        .select(F.col("id").alias("cid"), "group_id")
    pairs = customers.join(F.broadcast(rep_groups), "group_id").select("rep_id", "cid").distinct()
    lists = pairs.groupBy("rep_id").agg(F.sort_array(F.collect_list("cid")).alias("customers"))
    out = reps.join(lists, reps["id"] == lists["rep_id"], "left")
    return out.select("id", "code", "district", "name", "login", "email", "cash_register",
                      F.lit(1).alias("active"),
                      F.coalesce("customers", F.array().cast("array<bigint>")).alias("customers"))


def feed_trade_contract_terms(contractors: DataFrame) -> DataFrame:
    """Trade terms inherited from the payer as (customer, term, value) rows:
    quarter points always, individual-contract thresholds and six bonus
    terms when the payer's label contains ``UM IND``; only for payers
    flagged as such.  ``discount`` is characters 2-3 of the receiver group."""
    payer = contractors.select(
        F.col("id").alias("_pid"), F.col("is_payer").alias("_is_payer"),
        F.col("contract_label").alias("_label"), F.col("packed_terms").alias("_terms"),
        F.col("quarter_points").alias("_qp"), F.col("quarter_threshold").alias("_qt"),
        F.col("halfyear_threshold").alias("_ht"), F.col("year_threshold").alias("_yt"),
        F.col("receiver_group").alias("_rg"))
    j = contractors.select("id", "payer_id").join(payer, F.col("payer_id") == F.col("_pid"))
    indiv = F.coalesce(F.col("_label").contains("UM IND"), F.lit(False))
    terms = [F.struct(F.lit("QUARTER_POINTS").alias("term"), F.col("_qp").cast("decimal(38,4)").alias("v"))]
    terms += [F.struct(F.lit(n).alias("term"), F.when(indiv, F.col(c)).cast("decimal(38,4)").alias("v"))
              for n, c in (("QUARTER_THRESHOLD", "_qt"), ("HALFYEAR_THRESHOLD", "_ht"), ("YEAR_THRESHOLD", "_yt"))]
    terms += [F.struct(F.lit(f"BONUS_{i}").alias("term"),
                       F.when(indiv, packed_term("_terms", i)).cast("decimal(38,4)").alias("v"))
              for i in range(6)]
    digits = F.substring("_rg", 2, 2)
    rows = (j.where(F.col("_is_payer") == "T")
            .select("id", F.when(digits.rlike("^[0-9]{2}$"), digits.cast("int")).alias("discount"),
                    F.explode(F.array(*terms)).alias("t"))
            .where(F.col("t.v").isNotNull()))
    return rows.select("id", F.col("t.term").alias("term"), format_decimal("t.v", 2).alias("value"), "discount")


def feed_trade_contracts_individual(contractors: DataFrame) -> DataFrame:
    """Customers with an individual contract (label contains ``UM IND``) with
    their own contract number, date, credit limit, six bonus terms and
    thresholds."""
    c = contractors.where(F.col("contract_label").contains("UM IND"))
    bonus = F.when(F.col("packed_terms").isNull(), F.array(*[F.lit(None).cast("int")] * 6)) \
        .otherwise(F.array(*[packed_term("packed_terms", i) for i in range(6)]))
    return c.select("id", "symbol", F.col("indiv_contract_no").alias("contract_no"),
                    F.col("indiv_contract_date").alias("contract_date"),
                    F.coalesce("credit_limit", F.lit(0).cast("decimal(18,4)")).alias("credit_limit"),
                    bonus.alias("bonus"), "quarter_threshold", "halfyear_threshold", "year_threshold")


# ---------------------------------------------------------------- dictionaries

def feed_delivery_methods(sales_invoices: DataFrame) -> DataFrame:
    """Delivery methods in use: the distinct delivery types of invoices."""
    codes = sales_invoices.where(F.col("delivery_type").isNotNull()).select(F.col("delivery_type").alias("code")).distinct()
    return codes.select("code", F.col("code").alias("description"), F.lit("T").alias("active"))


def feed_payment_methods(contractors: DataFrame, settlements: DataFrame) -> DataFrame:
    """Payment methods in use with deferment days and type: cash (GOT, POBR),
    card (KARTA) or transfer (PRZ, PRZ<days>)."""
    codes = (contractors.select(F.col("payment_method").alias("code"))
             .unionByName(settlements.select(F.col("pay_form").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    days = (F.when(F.col("code").isin("GOT", "POBR", "KARTA", "PRZ"), F.lit(0))
            .when(F.col("code").rlike("^PRZ[0-9]+$"), F.substring("code", 4, 1 << 20).try_cast("int")))
    kind = (F.when(F.col("code").isin("GOT", "POBR"), "CASH").when(F.col("code") == "KARTA", "CARD")
            .when(F.col("code").startswith("PRZ"), "TRANSFER"))
    return codes.select("code", days.alias("deferment_days"), kind.alias("type"), F.lit("T").alias("active"))


# ---------------------------------------------------------------- stock

def published_warehouse(code_col: str = "warehouse_code"):
    """Warehouses the field system sees: three-character codes starting with
    1, and 300 and 500."""
    c = F.col(code_col)
    return (c.rlike("^1..$")) | c.isin("300", "500")


def _stock_sums(lots: DataFrame) -> DataFrame:
    return lots.groupBy("item_id", "warehouse_code").agg(
        F.sum("available_qty").cast("decimal(28,4)").alias("available"),
        F.sum("value").alias("_v"), F.sum("received_qty").alias("_r"), F.sum("issued_qty").alias("_i"),
        F.max_by("price", "id").alias("_last_price"))


def _purchase_price(fallback_col: str):
    denom = F.col("_r") - F.col("_i")
    price = F.when(F.col("_r") == F.col("_i"), F.col(fallback_col)) \
        .otherwise(F.round(F.try_divide(F.col("_v"), denom), 2))
    return F.when(F.col("warehouse_code") == "500", price.cast("decimal(18,2)")) \
        .otherwise(F.lit(None).cast("decimal(18,2)"))


def feed_warehouse_stock(stock_lots: DataFrame) -> DataFrame:
    """Available stock per (item, warehouse) over all lots; at warehouse 500
    a purchase price value / (received - issued), or the newest lot's price
    when nothing net was received."""
    sums = _stock_sums(stock_lots.where(published_warehouse()))
    return sums.select("item_id", "warehouse_code", "available", _purchase_price("_last_price").alias("purchase_price"))


def export_warehouse_stock(stock_lots: DataFrame, dirty_lots: DataFrame) -> DataFrame:
    """Stock rows for every (item, warehouse) pair touched by a dirty lot,
    re-aggregated over all lots of the pair; when nothing net was received
    the fallback price is that of the pair's newest dirty lot."""
    lots = stock_lots.where(published_warehouse())
    dirty = lots.join(dirty_lots.select(F.col("key").alias("id")).distinct(), "id", "left_semi")
    touched = dirty.groupBy("item_id", "warehouse_code").agg(F.max_by("price", "id").alias("_dirty_price"))
    pair_lots = lots.join(touched.select("item_id", "warehouse_code"), ["item_id", "warehouse_code"], "left_semi")
    sums = _stock_sums(pair_lots).join(touched, ["item_id", "warehouse_code"])
    return sums.select("item_id", "warehouse_code", "available", _purchase_price("_dirty_price").alias("purchase_price"))


def feed_warehouse_quantities(stock_lots: DataFrame, dirty_lots: DataFrame) -> DataFrame:
    """Available quantity of every touched item in every touched warehouse
    (items and warehouses of dirty lots, taken separately)."""
    dirty = stock_lots.join(dirty_lots.select(F.col("key").alias("id")).distinct(), "id", "left_semi")
    items = dirty.select("item_id").distinct()
    houses = dirty.select("warehouse_code").distinct()
    lots = (stock_lots.join(items, "item_id", "left_semi")
            .join(F.broadcast(houses), "warehouse_code", "left_semi"))
    return lots.groupBy("item_id", "warehouse_code").agg(
        F.sum("available_qty").cast("decimal(28,4)").alias("available"))
