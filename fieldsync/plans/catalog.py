"""Kits, rule-defined kit components and discount assignments.

A dynamic kit component carries a selection rule instead of a fixed item:
here a rule is a Spark SQL predicate over item columns, for example
``brand = 'X' AND size BETWEEN 1 AND 5``.  Rules are trusted configuration
(distinct rule texts are few); items are data.  Every rule is checked by
Spark's analyser without touching data, and all valid rules are then
evaluated in a single scan over the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import format_decimal, valid_at
from fieldsync.operators.nesting import nest

OPEN_END = "2049-12-31"   # printed for a discount with no end date


def check_rules(rules: list[str], items: DataFrame) -> dict[str, str | None]:
    """Error text per rule (``None`` when it is a valid predicate)."""
    errors = {}
    for rule in rules:
        try:
            items.where(F.expr(rule)).limit(0).schema  # analysed only, no job runs
            errors[rule] = None
        except Exception as exc:  # any analysis or parse failure makes the rule invalid
            errors[rule] = str(exc)
    return errors


def rule_members(components: DataFrame, items: DataFrame,
                 id_col: str = "id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Item ids selected by each distinct rule, and the components that use it.

    ``components``: id, rule (NULL: selects nothing).  Returns ``(members,
    uses, invalid)``: members ``(rule_id, item_id)``, uses ``(component_id,
    rule_id)`` and invalid rules ``(component_id, rule, error)``.  An item
    stands once for each rule that selects it, however many kits share the
    rule.  The distinct rule texts are read on the driver: they are
    configuration, never item data.
    """
    texts = sorted(r[0] for r in components.where(F.col("rule").isNotNull()).select("rule").distinct().collect())
    errors = check_rules(texts, items)
    valid = [t for t in texts if errors[t] is None]
    spark = items.sparkSession
    rule_ids = spark.createDataFrame([(i, t) for i, t in enumerate(valid)], "rule_id int, rule string")
    if valid:
        hits = F.array_compact(F.array(*[F.when(F.expr(t), F.lit(i)) for i, t in enumerate(valid)]))
        members = items.select(F.explode(hits).alias("rule_id"), F.col(id_col).alias("item_id"))
    else:
        members = spark.createDataFrame([], "rule_id int, item_id long")
    components = components.select(F.col("id").alias("component_id"), "rule")
    uses = components.join(F.broadcast(rule_ids), "rule").select("component_id", "rule_id")
    bad = spark.createDataFrame([(t, e) for t, e in errors.items() if e is not None], "rule string, error string")
    invalid = components.join(F.broadcast(bad), "rule").select("component_id", "rule", "error")
    return members, uses, invalid


def kits_feed(kits: DataFrame, components: DataFrame, items: DataFrame, stock: DataFrame,
              members: DataFrame, uses: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Kits with available stock, prices and nested components.

    ``kits``: id, index_code, name, price_before, price_after, valid_to.
    ``components``: id, kit_id, item_id, quantity, is_bonus, is_dynamic, rule.
    ``items``: id, index_code, contract_flag.  ``stock``: item_id, available.
    ``members`` and ``uses``: output of :func:`rule_members`.  ``contract_payment`` is
    N when the component item's flag is T, else Y.

    A kit holds a handful of components, so they are nested.  A dynamic
    component's rule may select any number of items; the component carries
    the rule and the number of items it selects, and the items themselves
    are the flat rows of :func:`rule_members`.
    """
    k = kits if keys is None else kits.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    k = k.join(stock.select(F.col("item_id").alias("id"), "available"), "id", "left")
    selected = members.groupBy("rule_id").agg(F.count(F.lit(1)).alias("_members"))
    counts = uses.join(selected, "rule_id")
    comp = (components.join(items.select(F.col("id").alias("item_id"), F.col("index_code").alias("item_index"),
                                         "contract_flag"), "item_id", "left")
            .join(counts, components["id"] == counts["component_id"], "left"))
    dynamic = F.col("is_dynamic") == "T"
    out = nest(k, comp, {"id": "kit_id"}, "components",
               [F.col("item_id"), F.col("item_index"), format_decimal("quantity", 4).alias("quantity"),
                F.col("is_bonus").alias("bonus"),
                F.when(dynamic, "DYNAMIC").otherwise("STATIC").alias("kind"),
                F.when(F.col("contract_flag") == "T", "N").otherwise("Y").alias("contract_payment"),
                F.when(dynamic, F.col("rule")).alias("rule"),
                F.when(dynamic, F.coalesce(F.col("_members"), F.lit(0))).alias("rule_items")],
               [F.col("id")])
    return out.select("id", "index_code", "name", format_decimal("available", 4).alias("available"),
                      format_decimal("price_before", 4).alias("price_before"),
                      format_decimal("price_after", 4).alias("price_after"), "valid_to", "components")


def discounts_feed(assignments: DataFrame, tables: DataFrame, criteria: DataFrame, criterion_values: DataFrame,
                   cells: DataFrame, as_of, keys: DataFrame | None = None) -> DataFrame:
    """Discount assignments in force on ``as_of``.

    ``assignments``: id, table_id, item_id, customer_id, product_group_id,
    receiver_group_id, valid_from, valid_to, percent.  ``tables``: id, symbol.
    ``criteria``: id, table_id, usage ('W' row, 'K' column).
    ``criterion_values``: id, criterion_id.  ``cells``: row_value_id,
    col_value_id, percent.

    For tables whose symbol starts with ``UG`` the matrix cell at (largest
    row criterion value id, largest column criterion value id) replaces the
    assignment's percent.  Assignments left without a percent are dropped;
    an open end is printed as 2049-12-31.
    """
    a = assignments.where(valid_at("valid_from", "valid_to", as_of))
    if keys is not None:
        a = a.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    values = criterion_values.join(criteria.select(F.col("id").alias("criterion_id"), "table_id", "usage"),
                                   "criterion_id")
    corner = values.groupBy("table_id").agg(
        F.max(F.when(F.col("usage") == "W", F.col("id"))).alias("_row"),
        F.max(F.when(F.col("usage") == "K", F.col("id"))).alias("_col"))
    matrix = (tables.where(F.col("symbol").startswith("UG")).select(F.col("id").alias("table_id"))
              .join(corner, "table_id")
              .join(cells.select(F.col("row_value_id").alias("_row"), F.col("col_value_id").alias("_col"),
                                 F.col("percent").alias("_cell")), ["_row", "_col"]))
    j = a.join(F.broadcast(matrix.select("table_id", "_cell")), "table_id", "left")
    pct = F.coalesce(F.col("_cell"), F.col("percent"))
    return (j.withColumn("discount_percent", pct).where(F.col("discount_percent").isNotNull())
            .select("id", "item_id", "customer_id", "product_group_id", "receiver_group_id", "valid_from",
                    F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("date")).alias("valid_to"),
                    "discount_percent"))
