"""Inbound processing: orders, cancellations, cash receipts and customers.

Messages are handled a whole table at a time.  Each step returns rows with
an error code instead of failing, so one bad message never stops a batch,
and an ERROR message never reaches the steps that change tables.  Where the
ERP applies messages one by one (numbering, duplicate receipt numbers, open
cash reports), the order is made explicit: ``received_at``, then ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsync.functions.columns import (
    blank_to_null, money_is_valid, parse_decimal, parse_int, parse_iso_date, parse_money,
)
from fieldsync.operators.ordering import hour_bucket, rank_in_order, running_max_in_order
from fieldsync.sources.messages import (
    CUSTOMER_SCHEMA, ORDER_SCHEMA, RECEIPT_SCHEMA, ROOT_OF_TYPE, classify, type_by_folder,
    type_by_root, typed, with_xml,
)

ARRIVAL = ("received_at", "msg_id")

# The id each reply quotes: order number, external customer id or receipt number.
REPLY_ID_SCHEMA = ("OrderHeader STRUCT<OrderNumber: STRING>, BasicData STRUCT<MobizID: STRING>, "
                   "KPNumber STRING, _corrupt_record STRING")

# Reply path prefix by message type (after ``IN/responses/``).
REPLY_PREFIX = {
    "ORDER": "orders/order_",
    "CANCEL_RESERVATION": "canceled_reservations/order_",
    "NEW_CONTRACTORS": "contractors/contractor_",
    "CUSTOMER_DATA": "contractors/contractor_",
    "CASH_RECEIPTS": "new_kp/new_kp_",
}


# ---------------------------------------------------------------- routing

def route_messages(messages: DataFrame) -> DataFrame:
    """``msg_type`` of each message from its folder and file name."""
    return messages.select("msg_id", type_by_folder(F.col("folder"), F.col("file_name")).alias("msg_type"))


def route_by_root(messages: DataFrame) -> DataFrame:
    """Well-formedness, root element and the type it implies."""
    c = classify(messages.select("msg_id", "body"))
    return c.select("msg_id", "well_formed", "root",
                    F.when(F.col("well_formed"), type_by_root(F.col("root"))).alias("msg_type"))


_PARSED_COLUMN = {ORDER_SCHEMA: "order_x", RECEIPT_SCHEMA: "receipt_x", CUSTOMER_SCHEMA: "customer_x"}


def _typed(messages: DataFrame, folder: str, root: str, schema: str) -> DataFrame:
    """Well-formed messages of a folder with the given root, parsed as
    ``x``; messages already parsed by ``parse_inbox`` are not parsed again."""
    if _PARSED_COLUMN.get(schema) in messages.columns:
        return typed(messages, folder, root, _PARSED_COLUMN[schema])
    m = messages.where(F.col("folder") == folder)
    parsed = with_xml(m, schema)
    return parsed.where(F.col("well_formed") & (F.col("root") == root))


# ---------------------------------------------------------------- orders

def order_messages(messages: DataFrame, folder: str = "OUT/orders") -> DataFrame:
    """Well-formed ``Order`` documents of a folder, parsed (struct ``x``)."""
    return _typed(messages, folder, "Order", ORDER_SCHEMA)


def order_headers(orders: DataFrame) -> DataFrame:
    """One typed header row per parsed order message."""
    h, p = "x.OrderHeader", "x.OrderParty"
    return orders.select(
        "msg_id", "received_at",
        blank_to_null(f"{h}.OrderNumber").alias("order_number"),
        blank_to_null(f"{h}.OrderPattern").alias("pattern"),
        blank_to_null(f"{h}.OrderType").alias("order_type"),
        parse_iso_date(F.col(f"{h}.OrderIssueDate")).alias("issue_date"),
        parse_iso_date(F.col(f"{h}.RequestedDeliveryDate")).alias("delivery_date"),
        blank_to_null(f"{h}.Comment").alias("comment"),
        parse_int(F.col(f"{h}.PaymentDate")).alias("payment_days"),
        parse_decimal(F.col(f"{h}.OrderDiscount"), "decimal(10,2)").alias("order_discount"),
        blank_to_null(f"{h}.PaymentMethod.Code").alias("payment_method"),
        blank_to_null(f"{p}.BuyerParty.SellerBuyerID").alias("buyer"),
        blank_to_null(f"{p}.ShipToParty.CustomerNumber").alias("ship_to"),
        blank_to_null(f"{p}.BuyerParty.Contact.Tel").alias("phone"),
        F.coalesce(F.size("x.OrderDetail.Item"), F.lit(0)).cast("int").alias("item_count"),
    ).withColumn("item_count", F.greatest(F.col("item_count"), F.lit(0)))


HEADER_COLUMNS = ["msg_id", "order_number", "pattern", "order_type", "issue_date", "delivery_date",
                  "comment", "payment_days", "order_discount", "payment_method", "buyer", "ship_to",
                  "phone", "item_count"]


def order_items(orders: DataFrame) -> DataFrame:
    """One row per ``Item`` with its position from 0 in document order.

    Items are parsed as an array of structs, so an element missing from
    one item is NULL in that item only and never shifts another's values.
    """
    items = orders.select("msg_id", F.posexplode("x.OrderDetail.Item").alias("pos", "i"))
    return items.select(
        "msg_id", F.col("pos").cast("int").alias("pos"),
        parse_int(F.col("i.ItemNum")).alias("item_num"),
        blank_to_null("i.ItemID").alias("item_id"),
        blank_to_null("i.SellerItemID").alias("seller_item_id"),
        blank_to_null("i.Name").alias("name"),
        blank_to_null("i.UnitOfMeasure").alias("unit"),
        parse_decimal(F.col("i.QuantityValue"), "decimal(18,4)").alias("quantity"),
        parse_money(F.col("i.UnitPriceValue")).alias("unit_price"),
        parse_money(F.col("i.UnitPriceBase")).alias("base_price"),
        parse_decimal(F.coalesce(F.col("i.UnitDiscount"), F.col("i.UnitDiscountValue")),
                      "decimal(18,4)").alias("unit_discount"),
        (money_is_valid(F.col("i.UnitPriceValue")) & money_is_valid(F.col("i.UnitPriceBase"))).alias("money_ok"),
        F.col("i.UnitPriceValue").alias("price_text"),
    )


def money_values(items: DataFrame) -> DataFrame:
    """Each unit-price text with its parsed amount and whether it read."""
    return items.select("msg_id", "pos", F.col("price_text").alias("text"),
                        parse_money(F.col("price_text")).alias("amount"),
                        F.coalesce(money_is_valid(F.col("price_text")), F.lit(False)).alias("ok"))


def price_orders(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Order value V, base value B, header discount V*pct/100 and effective
    percent pct*V/B (0 when B is 0), the last two rounded to 4 places.

    An order too large for these two to be exact has NULL there."""
    sums = items.groupBy("msg_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_v"),
        F.sum(F.col("base_price") * F.col("quantity")).alias("_b"))
    j = headers.select("msg_id", "order_discount").join(sums, "msg_id", "left")
    whole_v, whole_b = F.coalesce(F.col("_v"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    v, b = whole_v.try_cast("decimal(20,6)"), whole_b.try_cast("decimal(20,6)")
    pct = F.coalesce(F.col("order_discount"), F.lit(0).cast("decimal(10,2)"))
    num = (pct * v).try_cast("decimal(22,8)")
    eff = F.when(b == 0, F.lit(0)).otherwise(F.round(num / b, 4))
    return j.select(
        "msg_id",
        whole_v.try_cast("decimal(38,4)").alias("order_value"),
        whole_b.try_cast("decimal(38,4)").alias("base_value"),
        F.round(pct * v / F.lit(100), 4).cast("decimal(38,4)").alias("discount_value"),
        eff.cast("decimal(38,4)").alias("effective_pct"))


def unknown_items(items: DataFrame, commodities: DataFrame) -> DataFrame:
    """Items naming no catalogue item (exact index code), NULL included."""
    codes = commodities.select(F.col("index_code").alias("seller_item_id")).distinct()
    return items.join(codes, "seller_item_id", "left_anti").select("msg_id", "pos", "seller_item_id")


def resolve_parties(headers: DataFrame, contractors: DataFrame) -> DataFrame:
    """Buyer, payer (the buyer's payer if it exists, else the buyer) and
    receiver, each needing a registered address (a city)."""
    c = contractors.select("id", "symbol", "payer_id", "city")
    buyer = c.select(F.col("symbol").alias("buyer"), F.col("id").alias("buyer_id"),
                     F.col("payer_id").alias("_bp"), F.col("city").alias("_bcity"))
    payer = c.select(F.col("id").alias("_pid"), F.col("city").alias("_pcity"))
    recv = c.select(F.col("symbol").alias("ship_to"), F.col("id").alias("receiver_id"),
                    F.col("city").alias("_rcity"))
    j = (headers.select("msg_id", "buyer", "ship_to")
         .join(buyer, "buyer", "left")
         .join(payer, F.col("_bp") == F.col("_pid"), "left")
         .join(recv, "ship_to", "left"))
    payer_id = F.when(F.col("_pid").isNotNull(), F.col("_pid")).otherwise(F.col("buyer_id"))
    payer_city = F.when(F.col("_pid").isNotNull(), F.col("_pcity")).otherwise(F.col("_bcity"))
    error = (F.when(F.col("buyer_id").isNull(), "UNKNOWN_BUYER")
             .when(F.col("receiver_id").isNull(), "UNKNOWN_RECEIVER")
             .when(F.col("_bcity").isNull() | payer_city.isNull() | F.col("_rcity").isNull(), "NO_ADDRESS"))
    return j.select("msg_id", "buyer_id", payer_id.alias("payer_id"), "receiver_id", error.alias("error"))


def first_messages(headers: DataFrame) -> DataFrame:
    """The message that creates each order: ``msg_id``, ``received_at``,
    ``pattern`` and ``year`` of delivery per (order number, buyer)."""
    h = headers.where(F.col("order_number").isNotNull() & F.col("buyer").isNotNull()
                      & F.col("pattern").isNotNull() & F.col("delivery_date").isNotNull())
    return h.groupBy("order_number", "buyer").agg(F.min_by(
        F.struct("msg_id", "received_at", "pattern", F.year("delivery_date").alias("year")),
        F.struct("received_at", "msg_id")).alias("first")).select("order_number", "buyer", "first.*")


def number_orders(new: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Give new orders their symbol ``<pattern>/<year>/<n>``.

    ``n`` counts the orders of a pattern and year in message order, after the
    highest number in ``used`` (``pattern``, ``year``, ``n``)."""
    ranked = rank_in_order(new, ["pattern", "year"], [F.col("received_at"), F.col("msg_id")],
                           hour_bucket("received_at"), "n")
    if used is not None:
        last = used.groupBy("pattern", "year").agg(F.max("n").alias("_used"))
        ranked = (ranked.join(last, ["pattern", "year"], "left")
                  .withColumn("n", F.col("n") + F.coalesce("_used", F.lit(0))).drop("_used"))
    return ranked.withColumn("symbol", F.concat_ws(
        "/", "pattern", F.col("year").cast("string"), F.col("n").cast("string")))


def upsert_orders(headers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One order per (order number, buyer).

    The first message of a key creates it with symbol
    ``<pattern>/<year of delivery>/<n>``, ``n`` counting new orders of that
    pattern and year in message order after the highest ``n`` already used
    by ``existing`` orders.  Later messages keep the symbol; the order carries
    the header of its latest message.  ``existing`` (the previous snapshot,
    same columns plus ``first_msg_id``) is merged, so the result is the next
    snapshot, and applying the same messages again changes nothing.
    """
    h = headers.where(F.col("order_number").isNotNull() & F.col("buyer").isNotNull()
                      & F.col("pattern").isNotNull() & F.col("delivery_date").isNotNull())
    key = ["order_number", "buyer"]
    arrival = F.struct("received_at", "msg_id")
    per_key = h.groupBy(*key).agg(
        F.min_by(F.struct("msg_id", "received_at", "pattern", F.year("delivery_date").alias("year")),
                 arrival).alias("first"),
        F.max_by(F.struct("msg_id", "order_type"), arrival).alias("last"),
        F.count(F.lit(1)).alias("versions"),
        F.collect_set("msg_id").alias("msg_ids"))
    if existing is not None:
        old = existing.select(*key, F.col("symbol").alias("_old_symbol"),
                              F.col("msg_ids").alias("_old_ids"), F.col("versions").alias("_old_versions"),
                              F.col("latest_msg_id").alias("_old_latest"), F.col("order_type").alias("_old_type"))
        per_key = per_key.join(old, key, "full_outer")
    else:
        per_key = per_key.withColumn("_old_symbol", F.lit(None).cast("string"))
    new_keys = per_key.where(F.col("_old_symbol").isNull())
    used = None
    if existing is not None:
        # the pattern itself may hold "/", so year and number are read from the end
        used = existing.select(F.substring_index("symbol", "/", -2).alias("tail"), "symbol").select(
            F.expr("left(symbol, length(symbol) - length(tail) - 1)").alias("pattern"),
            F.substring_index("tail", "/", 1).cast("int").alias("year"),
            F.substring_index("tail", "/", -1).cast("long").alias("n"))
    symbols = number_orders(new_keys.select(*key, "first.*"), used).select(*key, F.col("symbol").alias("_new_symbol"))
    out = per_key.join(symbols, key, "left")
    if existing is None:
        return out.select(*key, F.col("_new_symbol").alias("symbol"), F.col("last.msg_id").alias("latest_msg_id"),
                          F.col("versions").cast("int").alias("versions"),
                          F.col("last.order_type").alias("order_type"), F.lit("N").alias("approved"),
                          "msg_ids")
    ids = F.array_union(F.coalesce("msg_ids", F.array().cast("array<bigint>")),
                        F.coalesce("_old_ids", F.array().cast("array<bigint>")))
    newer = F.col("last.msg_id").isNotNull() & (F.col("_old_latest").isNull()
                                                 | (F.col("last.msg_id") > F.col("_old_latest")))
    return out.select(*key, F.coalesce("_old_symbol", "_new_symbol").alias("symbol"),
                      F.when(newer, F.col("last.msg_id")).otherwise(F.col("_old_latest")).alias("latest_msg_id"),
                      F.size(ids).cast("int").alias("versions"),
                      F.when(newer, F.col("last.order_type")).otherwise(F.col("_old_type")).alias("order_type"),
                      F.lit("N").alias("approved"), ids.alias("msg_ids"))


def finalise_lines(headers: DataFrame, items: DataFrame, commodities: DataFrame) -> DataFrame:
    """Line values of imported lines and the header discount spread over
    them pro rata, the rounding remainder on the last line of the order."""
    codes = commodities.select(F.col("index_code").alias("seller_item_id")).distinct()
    lines = (items.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull())
             .join(codes, "seller_item_id", "left_semi")
             .withColumn("line_value", F.round(F.col("unit_price") * F.col("quantity"), 2).try_cast("decimal(20,2)")))
    order = Window.partitionBy("msg_id")
    pct = F.coalesce(F.col("order_discount"), F.lit(0).cast("decimal(10,2)"))
    j = (lines.join(headers.select("msg_id", "order_discount"), "msg_id")
         .withColumn("_s", F.sum("line_value").over(order).try_cast("decimal(20,2)"))
         .withColumn("_last", F.max("pos").over(order))
         .withColumn("_d", F.round(F.col("_s") * pct / F.lit(100), 2).try_cast("decimal(16,2)")))
    share = F.round(F.col("_d").try_cast("decimal(14,2)") * F.col("line_value").try_cast("decimal(14,2)")
                    / F.col("_s").try_cast("decimal(16,2)"), 2)
    j = j.withColumn("_share", F.when(F.col("_s") == 0, F.lit(0)).otherwise(share).try_cast("decimal(20,2)"))
    others = F.sum(F.when(F.col("pos") != F.col("_last"), F.col("_share")).otherwise(0)).over(order)
    last_share = F.when(F.col("_s") == 0, F.lit(0)).otherwise(F.col("_d") - others)
    return j.select("msg_id", "pos", "line_value",
                    F.when(F.col("pos") == F.col("_last"), last_share).otherwise(F.col("_share"))
                    .try_cast("decimal(20,2)").alias("discount_share"))


def cancel_orders(cancellations: DataFrame, orders: DataFrame) -> DataFrame:
    """Match cancellations to known orders: NOT_FOUND, WRONG_TYPE (type not
    exactly ``A``) or CANCELLED, with the order's symbol."""
    c = cancellations.select(
        "msg_id", blank_to_null("x.OrderHeader.OrderNumber").alias("order_number"),
        blank_to_null("x.OrderParty.BuyerParty.SellerBuyerID").alias("buyer"),
        F.col("x.OrderHeader.OrderType").alias("_type"))
    o = orders.select("order_number", "buyer", F.col("symbol").alias("order_symbol"))
    j = c.join(o, ["order_number", "buyer"], "left")
    status = (F.when(F.col("order_symbol").isNull(), "NOT_FOUND")
              .when(~F.coalesce(F.col("_type") == "A", F.lit(False)), "WRONG_TYPE")
              .otherwise("CANCELLED"))
    return j.select("msg_id", "order_number", "buyer", status.alias("status"), "order_symbol")


# ---------------------------------------------------------------- cash receipts

def receipt_rows(receipts: DataFrame) -> DataFrame:
    """Header and item rows of cash receipts; a receipt without items gives
    one row with ``pos`` NULL."""
    r = receipts.select(
        "msg_id", "received_at",
        F.col("x.KPNumber").alias("kp_number"),
        blank_to_null("x.ExternalKPNumber").alias("external_number"),
        blank_to_null("x.CustomerID").alias("customer"),
        F.col("x.BillingAccountNumber").alias("register"),
        parse_iso_date(F.col("x.DateOfCashCollection")).alias("collected_on"),
        parse_money(F.col("x.CollectedAmountTotal")).alias("total"),
        F.posexplode_outer("x.Items.Item").alias("pos", "i"))
    return r.select("msg_id", "received_at", F.col("pos").cast("int").alias("pos"), "kp_number",
                    "external_number", "customer", "register", "collected_on", "total",
                    F.col("i.InvoiceNumber").alias("invoice_number"),
                    parse_money(F.col("i.CollectedAmount")).alias("amount"))


RECEIPT_COLUMNS = ["msg_id", "pos", "kp_number", "external_number", "customer", "register",
                   "collected_on", "total", "invoice_number", "amount"]


def validate_receipts(receipts: DataFrame, sales_reps: DataFrame, contractors: DataFrame,
                      ledger: DataFrame | None = None) -> DataFrame:
    """First error of each receipt: UNKNOWN_REGISTER, UNKNOWN_CUSTOMER, or
    DUPLICATE when an earlier error-free receipt (or the ``ledger`` of
    receipts booked before) has the same external number.

    Duplicates are found per external number with one aggregate, never by
    walking receipts in order, so a number repeated across many receipts
    does not form a long chain.  Receipts with errors use up no number.
    """
    heads = receipts.select("msg_id", "received_at", "kp_number", "external_number", "customer",
                            "register").dropDuplicates(["msg_id"])
    registers = sales_reps.where(F.col("cash_register").isNotNull()).groupBy(
        F.col("cash_register").alias("register")).agg(F.max("id").alias("cashier_id"))
    customers = contractors.select(F.col("symbol").alias("customer")).distinct() \
        .withColumn("_known", F.lit(True))
    j = (heads.join(F.broadcast(registers), "register", "left")
         .join(customers, "customer", "left"))
    first_error = (F.when(F.col("cashier_id").isNull(), "UNKNOWN_REGISTER")
                   .when(F.col("customer").isNotNull() & F.col("_known").isNull(), "UNKNOWN_CUSTOMER"))
    j = j.withColumn("_err", first_error)
    candidates = j.where(F.col("_err").isNull() & F.col("external_number").isNotNull())
    first = candidates.groupBy("external_number").agg(
        F.min_by(F.struct("msg_id", "kp_number"), F.struct("received_at", "msg_id")).alias("_first"))
    if ledger is not None:
        booked = ledger.select("external_number", F.col("kp_number").alias("_ledger_kp"))
        first = first.join(booked, "external_number", "full_outer")
    else:
        first = first.withColumn("_ledger_kp", F.lit(None).cast("string"))
    j = j.join(first, "external_number", "left")
    dup = F.col("_err").isNull() & F.col("external_number").isNotNull() & (
        F.col("_ledger_kp").isNotNull() | (F.col("_first.msg_id") != F.col("msg_id")))
    error = F.coalesce(F.col("_err"), F.when(dup, F.lit("DUPLICATE")))
    existing = F.when(dup, F.coalesce(F.col("_ledger_kp"), F.col("_first.kp_number")))
    return j.select("msg_id", "received_at", "register", "external_number", "kp_number",
                    F.when(error.isNull(), "BOOKED").otherwise("ERROR").alias("status"),
                    error.alias("error"), existing.alias("existing_kp"), "cashier_id")


def assign_cash_reports(receipts: DataFrame, validation: DataFrame) -> DataFrame:
    """Daily cash report of each booked receipt: the latest collection date
    seen so far at its register, in arrival order."""
    booked = validation.where(F.col("status") == "BOOKED").select("msg_id")
    heads = (receipts.select("msg_id", "received_at", "register", "collected_on").dropDuplicates(["msg_id"])
             .join(booked, "msg_id", "left_semi").where(F.col("collected_on").isNotNull()))
    out = running_max_in_order(heads, ["register"], [F.col(c) for c in ARRIVAL], hour_bucket("received_at"),
                               "collected_on", "report_date")
    return out.select("msg_id", "register", "collected_on", "report_date")


def allocate_payments(receipts: DataFrame, validation: DataFrame, sales_invoices: DataFrame,
                      settlements: DataFrame) -> DataFrame:
    """Items of booked receipts linked to the first instalment (receivable
    by due date, NULL last, then id) of the invoice they name."""
    booked = validation.where(F.col("status") == "BOOKED").select("msg_id")
    items = receipts.where(F.col("pos").isNotNull()).join(booked, "msg_id", "left_semi")
    inv = sales_invoices.select(F.col("symbol").alias("invoice_number")).distinct()
    first = (settlements.where(F.col("doc_type").isin("FAK", "KOR", "NOTA"))
             .join(inv, settlements["symbol"] == inv["invoice_number"], "left_semi")
             .groupBy(F.col("symbol").alias("invoice_number"))
             .agg(F.min_by(F.struct(F.col("id").alias("receivable_id"), "due_date", "pay_form"),
                           F.struct(F.col("due_date").isNull(), F.col("due_date"), F.col("id"))).alias("_r")))
    j = items.join(first, "invoice_number", "left")
    return j.select("msg_id", "pos", "invoice_number", "amount", F.col("_r.receivable_id").alias("receivable_id"),
                    F.col("_r.due_date").alias("due_date"), F.col("_r.pay_form").alias("pay_form"))


# ---------------------------------------------------------------- customers

def customer_fields(parsed: DataFrame) -> DataFrame:
    b = "x.BasicData"
    return parsed.select(
        "msg_id", "received_at",
        blank_to_null(f"{b}.MobizID").alias("external_id"),
        blank_to_null(f"{b}.Name").alias("name"),
        blank_to_null(f"{b}.Shortcut").alias("short_name"),
        blank_to_null(f"{b}.TIN").alias("tin"),
        blank_to_null(f"{b}.Address.City").alias("city"),
        blank_to_null(f"{b}.Address.Street").alias("street"),
        blank_to_null(f"{b}.Address.Postcode").alias("postcode"),
        blank_to_null(f"{b}.Phone").alias("phone"),
        blank_to_null(F.col(f"{b}.Email")[0]).alias("email"),
        blank_to_null("x.AdditionalData.SalesRepresentativeID").alias("rep_code"))


def customer_messages(messages: DataFrame, msg_type: str) -> DataFrame:
    of_type = messages.withColumn("_t", type_by_folder(F.col("folder"), F.col("file_name"))) \
        .where(F.col("_t") == msg_type).drop("_t")
    if "customer_x" in messages.columns:
        parsed = of_type.withColumn("x", F.col("customer_x"))
    else:
        parsed = with_xml(of_type, CUSTOMER_SCHEMA)
    return customer_fields(parsed.where(F.col("well_formed") & (F.col("root") == ROOT_OF_TYPE[msg_type])))


NEW_SYMBOL_PREFIX = "NKKX"


def last_customer(symbols: DataFrame) -> DataFrame:
    """The symbol in use with the highest number, as one row; NULL if there is none."""
    number = F.substr("symbol", F.lit(len(NEW_SYMBOL_PREFIX) + 1)).try_cast("decimal(38,0)")
    own = F.col("symbol").rlike(f"^{NEW_SYMBOL_PREFIX}[0-9]+$")
    return symbols.agg(F.max_by("symbol", F.when(own, number)).alias("symbol"))


def import_new_customers(fields: DataFrame, contractors: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """New customers with symbols ``NKKX<n>`` numbered on from the highest
    such symbol in use, in message order, and the rep's district.

    A symbol in use whose number has more than 38 digits is passed over."""
    used = (contractors.where(F.col("symbol").rlike(f"^{NEW_SYMBOL_PREFIX}[0-9]+$"))
            .agg(F.max(F.substr("symbol", F.lit(len(NEW_SYMBOL_PREFIX) + 1)).try_cast("decimal(38,0)")).alias("_used")))
    reps = (sales_reps.groupBy(F.col("code").alias("rep_code"))
            .agg(F.countDistinct("district").alias("_nd"), F.first("district", ignorenulls=True).alias("_d"),
                 F.count(F.lit(1)).alias("_n"), F.count("district").alias("_nn")))
    district = F.when((F.col("_nd") == 1) & (F.col("_nn") == F.col("_n")), F.col("_d"))
    ranked = rank_in_order(fields, [], [F.col(c) for c in ARRIVAL], hour_bucket("received_at"), "_rank")
    # the highest number in use is one value, read as a scalar subquery
    j = ranked.withColumn("_used", used.scalar())
    j = j.join(F.broadcast(reps), "rep_code", "left")
    n = (F.coalesce(F.col("_used"), F.lit(0)) + F.col("_rank")).cast("decimal(38,0)").cast("string")
    return j.select("msg_id", F.concat(F.lit(NEW_SYMBOL_PREFIX), n).alias("symbol"), "external_id", "name",
                    "short_name", "tin", "city", "street", "postcode", "phone", "email",
                    district.alias("district"), F.lit("T").alias("is_prospect"), F.lit("N").alias("pays_vat"))


CUSTOMER_UPDATE_FIELDS = ["name", "short_name", "tin", "city", "street", "postcode", "phone", "email"]


def update_customers(fields: DataFrame) -> DataFrame:
    """Per external id, the newest non-empty value of each field."""
    arrival = F.struct("received_at", "msg_id")
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), arrival)).alias(c) for c in CUSTOMER_UPDATE_FIELDS]
    out = (fields.where(F.col("external_id").isNotNull()).groupBy(F.col("external_id").alias("symbol"))
           .agg(*aggs, F.count(F.lit(1)).cast("int").alias("message_count")))
    return out.select("symbol", *CUSTOMER_UPDATE_FIELDS, "message_count", F.lit("T").alias("pays_vat"))


# ---------------------------------------------------------------- outcomes

def inbox_log(messages: DataFrame) -> DataFrame:
    """Landed files: READY when the body has content, else ERROR.

    Where ``file_bytes`` tells that a file without a body is not empty, its
    text could not be read."""
    landed = messages.where(F.col("file_name").contains(".xml"))
    empty = F.coalesce(F.length("body"), F.lit(0)) == 0
    reason = F.lit("EMPTY_FILE")
    if "file_bytes" in messages.columns:
        reason = F.when(F.col("file_bytes") > 0, "NOT_UTF8").otherwise(reason)
        landed = landed.withColumn("_reason", reason).drop("file_bytes")
        reason = F.col("_reason")
    return landed.select("*", F.when(empty, "ERROR").otherwise("READY").alias("status"),
                         F.when(empty, reason).alias("error")).drop("_reason")


def message_outcomes(taken: DataFrame, order_errors: DataFrame, cancel_status: DataFrame,
                     receipt_errors: DataFrame) -> DataFrame:
    """One outcome per taken message: the first of MALFORMED, WRONG_ROOT,
    UNKNOWN_TYPE and the error of its own job; PROCESSED when none."""
    if "well_formed" in taken.columns:
        c = taken.select("msg_id", "received_at", "folder", "file_name", "well_formed", "root")
    else:
        c = classify(taken.select("msg_id", "received_at", "folder", "file_name", "body"))
    c = c.withColumn("msg_type", type_by_folder(F.col("folder"), F.col("file_name")))
    expected = None
    for t, r in ROOT_OF_TYPE.items():
        expected = (F.when(F.col("msg_type") == t, F.lit(r)) if expected is None
                    else expected.when(F.col("msg_type") == t, F.lit(r)))
    j = (c.join(order_errors.select("msg_id", F.col("error").alias("_oe")), "msg_id", "left")
         .join(cancel_status.select("msg_id", F.col("status").alias("_cs")), "msg_id", "left")
         .join(receipt_errors.select("msg_id", F.col("error").alias("_re")), "msg_id", "left"))
    own = (F.when(F.col("msg_type") == "ORDER", F.col("_oe"))
           .when((F.col("msg_type") == "CANCEL_RESERVATION") & (F.col("_cs") != "CANCELLED"), F.col("_cs"))
           .when(F.col("msg_type") == "CASH_RECEIPTS", F.col("_re")))
    error = (F.when(~F.col("well_formed"), "MALFORMED")
             .when(F.col("msg_type").isNotNull() & (F.col("root") != expected), "WRONG_ROOT")
             .when(F.col("msg_type").isNull(), "UNKNOWN_TYPE")
             .otherwise(own))
    return j.select("msg_id", "received_at", "file_name", "msg_type",
                    F.when(error.isNull(), "PROCESSED").otherwise("ERROR").alias("status"),
                    error.alias("error"))


def replies(outcomes: DataFrame, messages: DataFrame, order_symbols: DataFrame,
            cancel_symbols: DataFrame, customer_symbols: DataFrame) -> DataFrame:
    """The reply to each outcome: type, path, id tag, original id and the
    ERP symbol of a successful order, cancellation or new customer."""
    if "order_x" in messages.columns:
        ids = messages.select("msg_id", F.when(F.col("well_formed"), F.struct(
            blank_to_null("order_x.OrderHeader.OrderNumber").alias("order_no"),
            blank_to_null("customer_x.BasicData.MobizID").alias("mobiz"),
            blank_to_null("receipt_x.KPNumber").alias("kp"))).alias("_ids"))
    else:
        parsed = with_xml(messages.select("msg_id", "body"), REPLY_ID_SCHEMA, "x")
        ids = parsed.select("msg_id", F.when(F.col("well_formed"), F.struct(
            blank_to_null("x.OrderHeader.OrderNumber").alias("order_no"),
            blank_to_null("x.BasicData.MobizID").alias("mobiz"),
            blank_to_null("x.KPNumber").alias("kp"))).alias("_ids"))
    j = (outcomes.join(ids, "msg_id", "left")
         .join(order_symbols.select("msg_id", F.col("symbol").alias("_os")), "msg_id", "left")
         .join(cancel_symbols.select("msg_id", F.col("order_symbol").alias("_cs")), "msg_id", "left")
         .join(customer_symbols.select("msg_id", F.col("symbol").alias("_ns")), "msg_id", "left"))
    t = F.col("msg_type")
    prefix = None
    for k, v in REPLY_PREFIX.items():
        prefix = F.when(t == k, F.lit(v)) if prefix is None else prefix.when(t == k, F.lit(v))
    ok = F.col("status") == "PROCESSED"
    id_tag = (F.when(~ok, "ORDER_NUMBER")
              .when(t.isin("ORDER", "CANCEL_RESERVATION"), "ORDER_NUMBER")
              .when(t.isin("NEW_CONTRACTORS", "CUSTOMER_DATA"), "MOBIZID")
              .when(t == "CASH_RECEIPTS", "KPNUMBER"))
    original = (F.when(t.isin("ORDER", "CANCEL_RESERVATION"), F.col("_ids.order_no"))
                .when(t.isin("NEW_CONTRACTORS", "CUSTOMER_DATA"), F.col("_ids.mobiz"))
                .when(t == "CASH_RECEIPTS", F.col("_ids.kp")))
    symbol = (F.when(ok & (t == "ORDER"), F.col("_os"))
              .when(ok & (t == "CANCEL_RESERVATION"), F.col("_cs"))
              .when(ok & (t == "NEW_CONTRACTORS"), F.col("_ns")))
    return j.select("msg_id", F.concat(t, F.lit("_RESPONSE")).alias("reply_type"),
                    F.concat(F.lit("IN/responses/"), prefix, F.col("file_name")).alias("path"),
                    id_tag.alias("id_tag"), original.alias("original_id"), "status", "error",
                    symbol.alias("erp_symbol"), "received_at")



# ---------------------------------------------------------------- templates and enrichment

CASH_PAYMENT_METHODS = ("GOT", "POBR", "KARTA")   # paid on the spot: no payment term


def order_templates(headers: DataFrame) -> DataFrame:
    """The order templates in use, as named by order messages: one row per
    template code with the number of orders and the last use."""
    return (headers.where(F.col("pattern").isNotNull())
            .groupBy(F.col("pattern").alias("code"))
            .agg(F.count(F.lit(1)).alias("orders"), F.max("received_at").alias("last_used")))


def enrich_orders(headers: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Orders joined to their template, with currency, payment days and the
    earlier message of the same order, if any.

    ``templates`` (optional): code, base_currency, currency, payment_days,
    sales_point.  Currency is the template's base currency, else its
    currency.  Payment days are 0 for cash methods (GOT, POBR, KARTA), else
    the message's, else the template's.  ``existing_msg_id`` is the first
    earlier message with the same (order number, buyer): the order it
    created is updated instead of a new one being made.
    """
    h = headers
    if templates is not None:
        t = templates.select(F.col("code").alias("pattern"), "base_currency", F.col("currency").alias("t_currency"),
                             F.col("payment_days").alias("t_days"), "sales_point")
        h = h.join(F.broadcast(t), "pattern", "left")
    else:
        h = (h.withColumn("base_currency", F.lit(None).cast("string"))
             .withColumn("t_currency", F.lit(None).cast("string"))
             .withColumn("t_days", F.lit(None).cast("int"))
             .withColumn("sales_point", F.lit(None).cast("string")))
    keyed = h.where(F.col("order_number").isNotNull() & F.col("buyer").isNotNull())
    first = keyed.groupBy("order_number", "buyer").agg(
        F.min_by(F.struct("msg_id", "received_at"), F.struct("received_at", "msg_id")).alias("_first"))
    j = h.join(first, ["order_number", "buyer"], "left")
    earlier = F.when(F.col("_first.msg_id") != F.col("msg_id"), F.col("_first.msg_id"))
    days = F.when(F.col("payment_method").isin(*CASH_PAYMENT_METHODS), F.lit(0)) \
        .otherwise(F.coalesce(F.col("payment_days"), F.col("t_days")))
    return j.select("msg_id", "order_number", "buyer", "pattern", "sales_point",
                    F.coalesce("base_currency", "t_currency").alias("currency"),
                    days.cast("int").alias("payment_days"), earlier.alias("existing_msg_id"))


def order_lines_as_tasks(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each order (from its latest message) and the
    reservation tasks they stand for, one task per line.

    Returns ``(lines, tasks)``: lines ``order_id, order_line_id, pos, item,
    quantity`` and tasks in the shape :mod:`fieldsync.plans.logistics` reads.
    """
    latest = orders.select(F.col("symbol").alias("order_id"), F.col("latest_msg_id").alias("msg_id"))
    lines = (items.join(latest, "msg_id")
             .select("order_id", F.concat_ws("-", "msg_id", "pos").alias("order_line_id"), "pos",
                     F.col("seller_item_id").alias("item"), "quantity"))
    tasks = lines.select(F.col("order_line_id").alias("id"), "order_line_id", "order_id",
                         F.col("item").alias("item_id"), F.coalesce("quantity", F.lit(0)).alias("quantity"),
                         F.lit("ZASI").alias("task_type"))
    return lines, tasks
