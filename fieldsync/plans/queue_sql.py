"""Reference SQL (DuckDB dialect) for change capture and the pending queue.

These are independent statements of what the Spark jobs compute, used by the
tests: capture is a CASE per source table and the queue is a plain
sequential fold written as a recursive CTE, one step per signal of a key.
Other reference statements embed them as common table expressions.
"""

CAPTURE_SIGNALS_SQL = """
SELECT seq, feed, key, op FROM (
  SELECT seq,
    CASE source
      WHEN 'attachments' THEN CASE coalesce("after"."label", "before"."label")
           WHEN 'KONTRAKT' THEN 'CONTRACT_ATTACHMENT' WHEN 'INMTR_DKMT' THEN 'COMMODITY_ATTACHMENT' END
      WHEN 'contractors' THEN 'CONTRACTORS' WHEN 'addresses' THEN 'CONTRACTORS'
      WHEN 'address_uses' THEN 'CONTRACTORS' WHEN 'credit_limits' THEN 'CONTRACTORS'
      WHEN 'commodities' THEN 'COMMODITIES' WHEN 'prices' THEN 'COMMODITIES'
      WHEN 'minimum_prices' THEN 'COMMODITIES' WHEN 'item_groups' THEN 'COMMODITIES'
      WHEN 'item_units' THEN 'COMMODITIES' WHEN 'stock_lots' THEN 'WAREHOUSES'
      WHEN 'sales_invoices' THEN 'INVOICES' WHEN 'settlements' THEN 'INVOICES_PAYMENTS'
      WHEN 'reps' THEN 'SALES_REPRESENTATIVES' WHEN 'stock_documents' THEN 'DELIVERIES'
      WHEN 'discount_assignments' THEN 'DISCOUNTS' WHEN 'payment_methods' THEN 'PAYMENTS_METHODS'
      WHEN 'loyalty_points' THEN 'LOYALITY_POINTS' WHEN 'order_templates' THEN 'ORDERS_PATTERNS'
      WHEN 'reservations' THEN 'RESERVATIONS' WHEN 'kit_components' THEN 'SETS_COMPONENTS'
      WHEN 'delivery_methods' THEN 'DELIVERY_METHODS' WHEN 'contracts' THEN 'CONTRACTS'
    END AS feed,
    CAST(CASE WHEN source IN ('addresses', 'address_uses', 'credit_limits', 'prices', 'minimum_prices',
                              'item_groups', 'item_units', 'kit_components')
         THEN coalesce("after".ref_id, "before".ref_id) ELSE row_id END AS BIGINT) AS key,
    CASE
      WHEN source IN ('contractors', 'addresses', 'address_uses', 'credit_limits', 'reservations')
           AND coalesce(upper(trim(origin)) = 'IMPORT', false) THEN NULL
      WHEN source IN ('sales_invoices', 'contracts') THEN CASE
           WHEN op = 'D' THEN 'DELETE'
           WHEN coalesce("after".flag = 'T', false) AND NOT coalesce("before".flag = 'T', false) THEN 'INSERT'
           WHEN coalesce("before".flag = 'T', false) AND NOT coalesce("after".flag = 'T', false) THEN 'DELETE'
           END
      WHEN source = 'stock_lots' THEN CASE
           WHEN op = 'I' THEN 'UPDATE'
           WHEN op = 'U' AND "before".amount IS DISTINCT FROM "after".amount THEN 'UPDATE'
           END
      WHEN source = 'settlements' THEN CASE
           WHEN op = 'U' AND "before".amount IS NOT NULL AND "after".amount IS NOT NULL
                AND "before".amount <> "after".amount THEN 'UPDATE'
           END
      WHEN source = 'stock_documents' THEN CASE
           WHEN coalesce("after".flag = 'T', false) AND NOT coalesce("before".flag = 'T', false)
                AND "after".code = 'WZ' AND "after".ref_id IS NOT NULL THEN 'UPDATE'
           END
      WHEN op = 'U'
           AND "before".code IS NOT DISTINCT FROM "after".code
           AND "before".flag IS NOT DISTINCT FROM "after".flag
           AND "before".amount IS NOT DISTINCT FROM "after".amount
           AND "before".ref_id IS NOT DISTINCT FROM "after".ref_id
           AND "before"."label" IS NOT DISTINCT FROM "after"."label" THEN NULL
      WHEN source IN ('contractors', 'commodities', 'reps') THEN CASE op
           WHEN 'I' THEN 'INSERT' WHEN 'U' THEN 'UPDATE' WHEN 'D' THEN 'DELETE' END
      WHEN source IN ('addresses', 'address_uses', 'credit_limits', 'prices', 'minimum_prices', 'item_groups',
                      'item_units', 'kit_components') THEN 'UPDATE'
      WHEN source = 'order_templates' THEN CASE
           WHEN coalesce("after".code, "before".code) IN ('ZS', 'ZE') AND op IN ('I', 'U') THEN 'UPDATE' END
      WHEN source = 'reservations' THEN CASE
           WHEN coalesce("after".code, "before".code) <> 'ZASI' THEN NULL
           WHEN op IN ('I', 'U') THEN 'UPDATE' WHEN op = 'D' THEN 'DELETE' END
      WHEN source IN ('discount_assignments', 'payment_methods', 'loyalty_points', 'delivery_methods') THEN CASE
           WHEN op IN ('I', 'U') THEN 'UPDATE' WHEN op = 'D' THEN 'DELETE' END
      WHEN source = 'attachments' AND op IN ('I', 'U') THEN 'UPDATE'
    END AS op
  FROM row_changes) c
WHERE feed IS NOT NULL AND key IS NOT NULL AND op IS NOT NULL
"""

# Sequential fold: state (pending op, its seq) carried signal by signal.
PENDING_QUEUE_SQL = f"""
WITH RECURSIVE sig AS ({CAPTURE_SIGNALS_SQL}),
ordered AS (
  SELECT feed, key, seq, op, row_number() OVER (PARTITION BY feed, key ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY feed, key) AS n
  FROM sig),
fold(feed, key, rn, n, pop, pseq) AS (
  SELECT feed, key, rn, n, op, seq FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.feed, o.key, o.rn, o.n,
         CASE WHEN f.pop IS NULL THEN o.op WHEN o.op = 'DELETE' THEN NULL ELSE f.pop END,
         CASE WHEN f.pop IS NULL THEN o.seq WHEN o.op = 'DELETE' THEN NULL ELSE f.pseq END
  FROM fold f JOIN ordered o ON o.feed = f.feed AND o.key = f.key AND o.rn = f.rn + 1)
SELECT feed, key, pop AS op, pseq AS first_seq FROM fold WHERE rn = n AND pop IS NOT NULL
"""
