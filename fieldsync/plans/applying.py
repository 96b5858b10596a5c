"""Business tables after the inbound messages have been applied.

Each function takes the validated rows of one message type and returns the
next state of a table.  The state is a function of all messages, so applying
the same messages again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.operators.allocation import allocate_in_order, running_ends
from fieldsync.operators.ordering import hour_bucket
from fieldsync.plans.inbound import CASH_PAYMENT_METHODS, CUSTOMER_UPDATE_FIELDS

CASH_ON_DELIVERY = "POBR"


def usable_templates(templates: DataFrame) -> DataFrame:
    """The template of each code: the lowest id that names a sales point."""
    fields = F.struct("sales_point", F.coalesce("base_currency", "currency").alias("currency"), "payment_days")
    return (templates.where(F.col("sales_point").isNotNull()).groupBy(F.col("code").alias("pattern"))
            .agg(F.min_by(fields, F.col("id")).alias("template")))


def order_lines(items: DataFrame, finalised: DataFrame, commodities: DataFrame) -> DataFrame:
    """Net and gross value of every imported order line.

    ``finalised`` holds line values and discount shares.  The VAT rate is that
    of the item with the line's code, the highest id if codes repeat."""
    rates = (commodities.groupBy(F.col("index_code").alias("seller_item_id"))
             .agg(F.max_by(F.struct(F.col("vat_rate")), F.col("id"))["vat_rate"].alias("vat_rate")))
    net = F.col("line_value") - F.col("discount_share")
    gross = F.round(F.col("net").cast("decimal(21,2)")
                    * (F.lit(100) + F.coalesce("vat_rate", F.lit(0)).cast("decimal(12,4)")) / F.lit(100), 2)
    return (finalised.join(items.select("msg_id", "pos", "seller_item_id", "quantity"), ["msg_id", "pos"])
            .join(rates, "seller_item_id", "left").withColumn("net", net)
            .select("msg_id", "pos", "seller_item_id", "quantity", F.col("net").cast("decimal(21,2)").alias("net_value"),
                    gross.cast("decimal(24,2)").alias("gross_value")))


def applied_orders(headers: DataFrame, outcomes: DataFrame, templates: DataFrame) -> DataFrame:
    """Headers of the processed order messages whose template exists, with that ``template`` and the ``days`` to pay."""
    done = outcomes.where(F.col("status") == "PROCESSED").select("msg_id")
    days = F.when(F.col("payment_method").isin(*CASH_PAYMENT_METHODS), F.lit(0)).otherwise(
        F.coalesce("payment_days", "template.payment_days"))
    return (headers.where(F.col("delivery_date").isNotNull() & F.col("order_number").isNotNull()
                          & F.col("buyer").isNotNull())
            .join(done, "msg_id", "left_semi").join(F.broadcast(usable_templates(templates)), "pattern")
            .withColumn("days", days.cast("int")))


def orders_after(headers: DataFrame, outcomes: DataFrame, numbered: DataFrame, templates: DataFrame,
                 lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """The orders that the processed messages leave, with ``latest_msg_id``.

    ``numbered`` gives each (order number, buyer) its symbol.  An order takes
    type, template and lines from its latest processed message whose template
    exists.  ``cancellations`` with an outcome of PROCESSED mark their order."""
    key = ["order_number", "buyer"]
    done = outcomes.where(F.col("status") == "PROCESSED").select("msg_id")
    latest = applied_orders(headers, outcomes, templates).groupBy(*key).agg(F.max_by(
        F.struct("msg_id", "order_type", "payment_method", "days", "template"),
        F.struct("received_at", "msg_id")).alias("m"))
    values = lines.groupBy(F.col("msg_id").alias("latest_msg_id")).agg(
        F.sum("net_value").alias("net"), F.sum("gross_value").alias("gross"))
    cancelled = (cancellations.join(done, "msg_id", "left_semi").select(*key).distinct()
                 .withColumn("_cancelled", F.lit("T")))
    zero = F.lit(0).cast("decimal(38,2)")
    orders = (latest.withColumn("latest_msg_id", F.col("m.msg_id")).join(numbered.select(*key, "symbol"), key)
              .join(values, "latest_msg_id", "left").join(cancelled, key, "left")
              .withColumn("gross_value", F.coalesce(F.col("gross").cast("decimal(38,2)"), zero)))
    return orders.select(
        *key, "symbol", F.col("m.order_type").alias("order_type"), F.col("m.template.currency").alias("currency"),
        F.col("m.template.sales_point").alias("sales_point"), F.col("m.days").alias("payment_days"),
        F.coalesce(F.col("net").cast("decimal(38,2)"), zero).alias("net_value"), "gross_value",
        F.when(F.col("m.payment_method") == CASH_ON_DELIVERY, F.col("gross_value")).alias("cash_on_delivery"),
        F.coalesce("_cancelled", F.lit("N")).alias("cancelled"), "latest_msg_id")


def open_lines(orders: DataFrame, lines: DataFrame, headers: DataFrame, commodities: DataFrame) -> DataFrame:
    """Order lines that still need stock: ``msg_id``, ``pos``, ``received_at``,
    ``item_id`` and ``quantity`` above 0, of orders that are not cancelled.

    A line's item is the one with its code, the highest id if codes repeat."""
    items = commodities.groupBy(F.col("index_code").alias("seller_item_id")).agg(F.max("id").alias("item_id"))
    active = orders.where("cancelled = 'N'").select(F.col("latest_msg_id").alias("msg_id"))
    return (lines.where("quantity > 0").join(active, "msg_id", "left_semi")
            .join(headers.select("msg_id", "received_at"), "msg_id").join(items, "seller_item_id")
            .select("msg_id", "pos", "received_at", "item_id", "quantity"))


def reserve_lots(lines: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """What each line takes from which lot, first come first served.

    Lines of an item are served by arrival, then position; its lots with free
    stock are used up by id.  ``lines`` as from :func:`open_lines`."""
    demand = running_ends(lines, ["item_id"], [F.col("received_at"), F.col("msg_id"), F.col("pos")],
                          hour_bucket("received_at"), "quantity").withColumn("demand", F.struct("msg_id", "pos"))
    lots = stock_lots.where("available_qty > 0").select("item_id", "id", "warehouse_code", "available_qty")
    supply = running_ends(lots, ["item_id"], [F.col("id")], F.floor(F.col("id") / 10_000), "available_qty").withColumn(
        "supply", F.struct("id", "item_id", "warehouse_code"))
    return allocate_in_order(demand, supply, "item_id").select(
        "demand.msg_id", "demand.pos", F.col("supply.id").alias("lot_id"), "supply.item_id", "supply.warehouse_code",
        "quantity")


# ``from_update``: the row comes from an update that no customer has matched so far.
CUSTOMER_SCHEMA = ("id long, symbol string, name string, short_name string, tin string, city string, street string, "
                   "postcode string, phone string, email string, credit_limit decimal(18,4), pays_vat string, "
                   "from_update boolean")


def stored_customers(contractors: DataFrame) -> DataFrame:
    """The ERP's customers in the shape of :data:`CUSTOMER_SCHEMA`."""
    return contractors.select("id", "symbol", *CUSTOMER_UPDATE_FIELDS, "credit_limit",
                              F.lit(None).cast("string").alias("pays_vat"), F.lit(False).alias("from_update"))


def next_customers(known: DataFrame, new_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers after new ones and updates.

    An update replaces the fields that it has in every customer with its
    symbol.  One that matches no customer becomes a customer itself, and is
    applied again should a customer with its symbol come later."""
    fields = CUSTOMER_UPDATE_FIELDS
    rows = known.where("not from_update").unionByName(
        new_customers.select("symbol", *fields, F.lit("N").alias("pays_vat")), allowMissingColumns=True)
    waiting = known.where("from_update").select(F.col("symbol").alias("_symbol"), *[F.col(c).alias(f"_{c}") for c in fields])
    latest = updates.select(F.col("symbol").alias("_symbol"), *fields).join(waiting, "_symbol", "full_outer").select(
        "_symbol", *[F.coalesce(c, f"_{c}").alias(f"_{c}") for c in fields])
    return (rows.join(latest, F.col("symbol") == F.col("_symbol"), "full_outer")
            .select("id", F.coalesce("symbol", "_symbol").alias("symbol"),
                    *[F.coalesce(f"_{c}", c).alias(c) for c in fields], "credit_limit",
                    F.when(F.col("_symbol").isNotNull(), "T").otherwise(F.col("pays_vat")).alias("pays_vat"),
                    F.col("symbol").isNull().alias("from_update")))


def cash_reports(receipts: DataFrame, assigned: DataFrame, allocated: DataFrame) -> DataFrame:
    """Daily cash reports of every register; its latest one is open.

    ``assigned`` gives each booked receipt its report date, ``allocated`` the
    receivable of its items."""
    totals = receipts.groupBy("msg_id").agg(F.max("total").alias("total"))
    paid = (allocated.where(F.col("receivable_id").isNotNull()).groupBy("msg_id")
            .agg(F.sum("amount").alias("allocated")))
    zero = F.lit(0).cast("decimal(38,2)")
    reports = (assigned.join(totals, "msg_id").join(paid, "msg_id", "left").groupBy("register", "report_date")
               .agg(F.count(F.lit(1)).alias("receipts"),
                    F.coalesce(F.sum("total").cast("decimal(38,2)"), zero).alias("total"),
                    F.coalesce(F.sum("allocated").cast("decimal(38,2)"), zero).alias("allocated")))
    latest = assigned.groupBy("register").agg(F.max("report_date").alias("_latest"))
    return (reports.join(latest, "register")
            .withColumn("is_open", F.when(F.col("report_date") == F.col("_latest"), "T").otherwise("N")).drop("_latest"))


def reply_documents(replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The XML document of every reply that has a path.

    The root is named by the reply's type; elements without a value are left
    out.  Times are written in the session's time zone."""
    time = "yyyy-MM-dd HH:mm:ss"

    def tagged(tag: str):
        return F.when(F.col("id_tag") == tag, F.col("original_id")).alias(tag)

    customer = F.col("reply_type").isin("NEW_CONTRACTORS_RESPONSE", "CUSTOMER_DATA_RESPONSE")
    fields = F.struct(
        tagged("ORDER_NUMBER"), tagged("MOBIZID"), tagged("KPNUMBER"), F.col("status").alias("STATUS"),
        F.date_format(F.current_timestamp(), time).alias("PROCESSED_DATE"),
        F.date_format("received_at", time).alias("LOG_DATE"), F.col("file_name").alias("FILE_NAME"),
        F.col("error").alias("ERROR_MESSAGE"), F.when(~customer, F.col("erp_symbol")).alias("ERP_ORDER_SYMBOL"),
        F.when(customer, F.col("erp_symbol")).alias("ERP_CONTRACTOR_SYMBOL"))
    # to_xml takes a fixed root name, which stands first and last in its text
    body = F.regexp_extract(F.to_xml(fields, {"rowTag": "reply"}), r"(?s)^\s*<reply(>.*</)reply>\s*$", 1)
    return (replies.where(F.col("path").isNotNull()).join(outcomes.select("msg_id", "file_name"), "msg_id")
            .select("msg_id", "path", F.concat(F.lit("<"), "reply_type", body, "reply_type", F.lit(">")).alias("document")))
