"""Customers that are one firm, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsync.plans.firms import same_firm
from fieldsync.sources.tables import Tables


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that share a tax id, phone number or mail address with others, by firm."""
    return same_firm(Tables(spark, data_dir).contractors)


MATCH_DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT id, regexp_replace(tin, '[^0-9]', '', 'g') AS tin, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         regexp_replace(fax, '[^0-9]', '', 'g') AS fax, unnest(string_split(coalesce(email, ''), ';')) AS email
  FROM contractors),
marks AS (
  SELECT 'tin' AS kind, tin AS mark, id FROM c WHERE length(tin) = 10
  UNION SELECT 'phone', right(phone, 9), id FROM c WHERE length(phone) >= 9
  UNION SELECT 'phone', right(fax, 9), id FROM c WHERE length(fax) >= 9
  UNION SELECT 'email', lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), id FROM c WHERE contains(email, '@')),
links AS (
  SELECT DISTINCT a.id, b.id AS other FROM marks a JOIN marks b ON a.kind = b.kind AND a.mark = b.mark
  WHERE (a.kind, a.mark) IN (SELECT (kind, mark) FROM marks GROUP BY kind, mark HAVING count(*) BETWEEN 2 AND 5)),
reach AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other)
SELECT id AS customer_id, min(other) AS firm_id, count(*) AS customers FROM reach GROUP BY id
"""
