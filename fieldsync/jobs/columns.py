"""Column functions, trees and lookups as jobs, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.functions.columns import (
    format_decimal, months_between, packed_term, shift_months as shift, valid_at,
)
from fieldsync.jobs.sqlparts import fmt, packed
from fieldsync.operators.trees import ancestor_closure, node_levels
from fieldsync.plans import feeds
from fieldsync.plans.prices import price_periods
from fieldsync.sources.tables import Tables


def format_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-line amounts printed as the feeds print them."""
    lines = Tables(spark, data_dir).invoice_lines
    return lines.select("invoice_id", "ordinal", format_decimal("net_value", 2).alias("net2"),
                        format_decimal("quantity", None).alias("qty_raw"))


FORMAT_DECIMALS_SQL = f"""
SELECT invoice_id, ordinal, {fmt('net_value')} AS net2, {fmt('quantity', None)} AS qty_raw FROM invoice_lines
"""


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard contract dates moved by whole months, month ends kept."""
    c = Tables(spark, data_dir).contractors.where(F.col("std_contract_date").isNotNull())
    d = F.col("std_contract_date")
    return c.select("id", shift(d, 1).alias("plus1"), shift(d, -6).alias("minus6"),
                    shift(d, 24).alias("plus24"), F.date_add(d, 1).alias("next_day"))


def _shift_sql(d: str, n: int) -> str:
    return (f"CASE WHEN {d} = last_day({d}) THEN last_day(CAST({d} + to_months({n}) AS DATE)) "
            f"ELSE CAST({d} + to_months({n}) AS DATE) END")


SHIFT_MONTHS_SQL = f"""
SELECT id, {_shift_sql('std_contract_date', 1)} AS plus1, {_shift_sql('std_contract_date', -6)} AS minus6,
       {_shift_sql('std_contract_date', 24)} AS plus24, CAST(std_contract_date + 1 AS DATE) AS next_day
FROM contractors WHERE std_contract_date IS NOT NULL
"""


def elapsed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from the individual to the standard contract date."""
    c = Tables(spark, data_dir).contractors.where(
        F.col("indiv_contract_date").isNotNull() & F.col("std_contract_date").isNotNull())
    m = months_between("std_contract_date", "indiv_contract_date")
    return c.select("id", F.floor(m).cast("int").alias("floor_months"), F.round(m, 0).cast("int").alias("round_months"))


# months between: whole months plus day difference / 31, whole when the days
# match or both dates are month ends; computed exactly as a fraction of 31
_M31 = """((year(e) - year(s)) * 12 + month(e) - month(s)) * 31
          + CASE WHEN day(e) = day(s) OR (e = last_day(e) AND s = last_day(s)) THEN 0 ELSE day(e) - day(s) END"""

ELAPSED_MONTHS_SQL = f"""
WITH x AS (SELECT id, indiv_contract_date AS s, std_contract_date AS e FROM contractors
           WHERE indiv_contract_date IS NOT NULL AND std_contract_date IS NOT NULL),
m AS (SELECT id, {_M31} AS m31 FROM x)
SELECT id, CAST(floor(m31 / 31.0) AS INTEGER) AS floor_months,
       CAST(sign(m31) * floor((abs(m31) * 2 + 31) / 62) AS INTEGER) AS round_months
FROM m
"""


def derive_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name, login and e-mail of every sales rep."""
    reps = feeds.identities(Tables(spark, data_dir).sales_reps, "EXAMPLE", "EXAMPLE.COM")
    return reps.select("id", "name", "login", "email")


_FOLD = "translate({x}, 'ĄąĆćĘęŁłŃńÓóŚśŹźŻż', 'AaCcEeLlNnOoSsZzZz')"

DERIVE_IDENTITIES_SQL = f"""
SELECT id, first_name || ' ' || last_name AS name,
       {_FOLD.format(x="first_name || '.' || last_name || '.EXAMPLE'")} AS login,
       {_FOLD.format(x="substr(first_name, 1, 1) || '.' || last_name || '@EXAMPLE.COM'")} AS email
FROM sales_reps
"""


def unpack_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six positioned integer bonus terms per customer with packed terms."""
    c = Tables(spark, data_dir).contractors.where(F.col("packed_terms").isNotNull())
    terms = F.array(*[F.struct(F.lit(i).alias("position"), packed_term("packed_terms", i).alias("value"))
                      for i in range(6)])
    return c.select("id", F.inline(terms))


UNPACK_TERMS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, {i} AS position, {packed('packed_terms', i)} AS value FROM contractors WHERE packed_terms IS NOT NULL"
    for i in range(6))


def product_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ancestor, node) pairs of the product tree with distance, the node's
    level under root group 1 and whether it is reachable from the root."""
    groups = Tables(spark, data_dir).product_groups
    closure = ancestor_closure(groups)
    levels = node_levels(closure, 1)
    return (closure.join(levels, "node", "left")
            .select("ancestor", "node", "distance", F.col("level").cast("int").alias("node_level"),
                    F.col("level").isNotNull().alias("in_tree")))


PRODUCT_GROUP_CLOSURE_SQL = """
WITH RECURSIVE up(ancestor, node, distance, path) AS (
  SELECT id, id, 0, [id] FROM product_groups
  UNION ALL
  SELECT g.parent_id, u.node, u.distance + 1, list_append(u.path, g.parent_id)
  FROM up u JOIN product_groups g ON g.id = u.ancestor
  WHERE g.parent_id IS NOT NULL AND NOT list_contains(u.path, g.parent_id)),
pairs AS (SELECT ancestor, node, CAST(min(distance) AS INTEGER) AS distance FROM up GROUP BY ancestor, node),
lv AS (SELECT node, distance + 1 AS lvl FROM pairs WHERE ancestor = 1)
SELECT p.ancestor, p.node, p.distance, CAST(lv.lvl AS INTEGER) AS node_level, lv.lvl IS NOT NULL AS in_tree
FROM pairs p LEFT JOIN lv ON lv.node = p.node
"""


def contractor_subtree(spark: SparkSession, data_dir: str, root: int = 63) -> DataFrame:
    """Customers in the subtree of customer group ``root``, with the level of
    their group and the district code (first three characters of its name)."""
    t = Tables(spark, data_dir)
    groups = feeds.groups_below(t.contractor_groups, root)
    return (t.contractors.select(F.col("id").alias("contractor_id"), "group_id")
            .join(F.broadcast(groups), "group_id")
            .select("contractor_id", "group_id", F.col("level").cast("int").alias("level"),
                    F.substring("name", 1, 3).alias("district")))


CONTRACTOR_SUBTREE_SQL = """
WITH RECURSIVE sub(id, lvl, path) AS (
  SELECT id, 1, [id] FROM contractor_groups WHERE id = 63
  UNION ALL
  SELECT g.id, s.lvl + 1, list_append(s.path, g.id) FROM sub s JOIN contractor_groups g ON g.parent_id = s.id
  WHERE NOT list_contains(s.path, g.id))
SELECT c.id AS contractor_id, c.group_id, CAST(s.lvl AS INTEGER) AS level, substr(g.name, 1, 3) AS district
FROM contractors c JOIN sub s ON s.id = c.group_id JOIN contractor_groups g ON g.id = s.id
"""


def prices_in_force(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    p = Tables(spark, data_dir).prices
    return p.where(valid_at("valid_from", "valid_to", as_of)).select("id", "item_id", "price_kind", "net_price")


PRICES_IN_FORCE_SQL = """
SELECT id, item_id, price_kind, net_price FROM prices
WHERE valid_from <= DATE '2025-06-30' AND (valid_to IS NULL OR valid_to >= DATE '2025-06-30')
"""


def latest_price_per_item(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Newest saleable price started by ``as_of`` per item (latest start,
    then highest id): an as-of lookup done as one grouped ``max_by``."""
    p = Tables(spark, data_dir).prices.where(
        (F.col("for_sale") == "T") & (F.col("valid_from") <= F.lit(as_of).cast("date")))
    best = p.groupBy("item_id").agg(
        F.max_by(F.struct(F.col("id").alias("price_id"), "valid_from", "net_price"),
                 F.struct("valid_from", "id")).alias("b"))
    return best.select("item_id", "b.price_id", "b.valid_from", "b.net_price")


LATEST_PRICE_PER_ITEM_SQL = """
SELECT item_id, id AS price_id, valid_from, net_price FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY valid_from DESC, id DESC) AS rn
  FROM prices WHERE for_sale = 'T' AND valid_from <= DATE '2025-06-30') WHERE rn = 1
"""


def invoice_receivable_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's receivable by symbol; several matches quarantine the
    invoice instead of failing the batch."""
    t = Tables(spark, data_dir)
    recv = (t.settlements.where(F.col("doc_type").isin("FAK", "KOR", "NOTA"))
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id")))
    j = t.sales_invoices.select(F.col("id").alias("invoice_id"), "symbol").join(recv, "symbol", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("int")
    return j.select("invoice_id", matches.alias("matches"),
                    F.when(matches == 1, F.col("_id")).alias("receivable_id"), (matches > 1).alias("quarantined"))


INVOICE_RECEIVABLE_LOOKUP_SQL = """
WITH r AS (SELECT symbol, count(*) AS n, min(id) AS rid FROM settlements
           WHERE doc_type IN ('FAK', 'KOR', 'NOTA') GROUP BY symbol)
SELECT i.id AS invoice_id, CAST(coalesce(r.n, 0) AS INTEGER) AS matches,
       CASE WHEN r.n = 1 THEN r.rid END AS receivable_id, coalesce(r.n, 0) > 1 AS quarantined
FROM sales_invoices i LEFT JOIN r ON r.symbol = i.symbol
"""


def resolve_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar with exactly one list price per item, kind, currency and unit on any day."""
    return price_periods(Tables(spark, data_dir).prices)


# Every day is looked at on its own, up to the day after the last end; a price that holds there never ends.
RESOLVE_PRICE_PERIODS_SQL = """
WITH p AS (
  SELECT *, dense_rank() OVER (ORDER BY item_id, price_kind, currency, unit) AS series FROM prices
  WHERE for_sale = 'T' AND customer_id IS NULL AND receiver_group IS NULL AND product_group_id IS NULL
    AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)),
span AS (SELECT series, min(valid_from) AS lo, greatest(max(valid_from), max(valid_to) + 1) AS hi FROM p GROUP BY series),
days AS (SELECT series, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
held AS (
  SELECT d.series, d.day, d.hi, arg_max(p.id, (p.valid_from, p.id)) AS id
  FROM days d JOIN p ON p.series = d.series AND p.valid_from <= d.day AND (p.valid_to IS NULL OR p.valid_to >= d.day)
  GROUP BY d.series, d.day, d.hi),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY series, id ORDER BY day) AS INTEGER) AS run FROM held)
SELECT p.item_id, p.price_kind, p.currency, p.unit, min(r.day) AS date_from,
       CASE WHEN max(r.day) < max(r.hi) THEN max(r.day) END AS date_to, p.id AS price_id, p.net_price, p.gross_price
FROM runs r JOIN p ON p.id = r.id
GROUP BY p.item_id, p.price_kind, p.currency, p.unit, p.id, p.net_price, p.gross_price, r.run
"""
