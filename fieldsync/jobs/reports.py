"""Reports over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsync.jobs.outbound import DISTRICT_GROUPS_SQL, PRODUCT_TREE_SQL
from fieldsync.plans import reports
from fieldsync.sources.tables import Tables


def age_receivables(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Open receivables of each paying customer by age, against the credit limit."""
    t = Tables(spark, data_dir)
    return reports.age_receivables(t.settlements, t.contractors, as_of)


AGE_RECEIVABLES_SQL = """
WITH c AS (SELECT id, max(payer_id) AS payer_id, max(credit_limit) AS credit_limit FROM contractors GROUP BY id),
r AS (SELECT coalesce(p.id, s.customer_id) AS payer_id, s.amount_left AS v, DATE '2025-12-31' - s.due_date AS days
      FROM settlements s LEFT JOIN c ON c.id = s.customer_id LEFT JOIN c p ON p.id = c.payer_id
      WHERE s.doc_type IN ('FAK', 'KOR') AND s.amount_left > 0 AND s.parent_id IS NULL),
g AS (SELECT payer_id, count(*) AS receivables, sum(v) AS total,
             sum(CASE WHEN days <= 0 OR days IS NULL THEN v ELSE 0 END) AS not_due,
             sum(CASE WHEN days BETWEEN 1 AND 30 THEN v ELSE 0 END) AS overdue_30,
             sum(CASE WHEN days BETWEEN 31 AND 90 THEN v ELSE 0 END) AS overdue_90,
             sum(CASE WHEN days > 90 THEN v ELSE 0 END) AS overdue_older
      FROM r GROUP BY payer_id)
SELECT g.*, c.credit_limit, CASE WHEN g.total > c.credit_limit THEN 'T' WHEN g.total <= c.credit_limit THEN 'N' END
       AS over_limit
FROM g LEFT JOIN c ON c.id = g.payer_id
"""


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose header disagrees with their lines."""
    t = Tables(spark, data_dir)
    return reports.reconcile_invoice_totals(t.sales_invoices, t.invoice_lines)


RECONCILE_INVOICE_TOTALS_SQL = """
WITH h AS (SELECT id, max(net_value) AS net, max(gross_value) AS gross FROM sales_invoices GROUP BY id),
l AS (SELECT invoice_id, sum(net_value) AS net, sum(gross_value) AS gross, count(*) AS n
      FROM (SELECT DISTINCT * EXCLUDE (item_name, vat_percent, vat_value) FROM invoice_lines) d GROUP BY invoice_id),
j AS (SELECT coalesce(h.id, l.invoice_id) AS invoice_id, h.net - l.net AS net_gap, h.gross - l.gross AS gross_gap,
             coalesce(l.n, 0) AS lines,
             CASE WHEN h.net IS NULL AND h.id IS NULL THEN 'NO_HEADER' WHEN l.n IS NULL THEN 'NO_LINES'
                  WHEN h.net IS DISTINCT FROM l.net THEN 'NET_DIFFERS'
                  WHEN h.gross IS NULL OR h.gross IS DISTINCT FROM l.gross THEN 'GROSS_DIFFERS' END AS problem
      FROM h FULL JOIN l ON l.invoice_id = h.id)
SELECT invoice_id, problem, net_gap, gross_gap, lines FROM j WHERE problem IS NOT NULL
"""


def sales_by_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and corrections by representative and product group."""
    t = Tables(spark, data_dir)
    return reports.sales_by_representative(t.sales_invoices, t.invoice_lines, t.commodities, t.product_groups,
                                           t.contractors, t.contractor_groups, t.sales_reps)


SALES_BY_REPRESENTATIVE_SQL = f"""
WITH tree AS ({PRODUCT_TREE_SQL}),
top AS (SELECT t.id, g.code FROM tree t JOIN tree a ON a.lvl = 2 AND list_contains(t.path, a.id)
        JOIN product_groups g ON g.id = a.id),
item AS (SELECT c.index_code, top.code FROM commodities c LEFT JOIN top ON top.id = c.primary_group_id
         QUALIFY row_number() OVER (PARTITION BY c.index_code ORDER BY c.id DESC) = 1),
dg AS ({DISTRICT_GROUPS_SQL}),
reps AS (SELECT district, max(code) AS rep_code FROM sales_reps WHERE is_active = 'T' GROUP BY district),
payer AS (SELECT c.symbol, reps.rep_code FROM contractors c
          LEFT JOIN dg ON dg.group_id = c.group_id AND dg.lvl >= 2 LEFT JOIN reps ON reps.district = substr(dg.name, 1, 3)
          QUALIFY row_number() OVER (PARTITION BY c.symbol ORDER BY c.id DESC) = 1),
lines AS (SELECT DISTINCT * EXCLUDE (item_name, vat_percent, vat_value) FROM invoice_lines WHERE line_type IN ('N', 'P')),
inv AS (SELECT DISTINCT id, doc_type, doc_date, currency, payer_symbol FROM sales_invoices
        WHERE approved = 'T' AND doc_type IN ('FS', 'KS'))
SELECT CAST(date_trunc('month', inv.doc_date) AS DATE) AS month, inv.currency, payer.rep_code, item.code AS group_code,
       CAST(coalesce(sum(l.net_value) FILTER (WHERE inv.doc_type = 'FS'), 0) AS DECIMAL(38,4)) AS sales_value,
       CAST(coalesce(sum(l.net_value) FILTER (WHERE inv.doc_type = 'KS'), 0) AS DECIMAL(38,4)) AS correction_value,
       count(DISTINCT inv.id) AS invoices
FROM lines l JOIN inv ON inv.id = l.invoice_id LEFT JOIN item ON item.index_code = l.item_symbol
LEFT JOIN payer ON payer.symbol = inv.payer_symbol
GROUP BY ALL
"""
