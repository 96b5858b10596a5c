"""Business tables of the ERP, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, one Parquet file or folder each.
BUSINESS_TABLES = (
    "product_groups", "contractor_groups", "sales_reps", "contractors",
    "commodities", "prices", "stock_lots", "sales_invoices", "invoice_lines",
    "settlements", "row_changes", "inbound_messages", "order_templates",
    "customer_group_links", "group_link_changes",
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet carries its own schema, nothing is inferred.

    Columns are pruned and filters pushed into the scan by Catalyst, so
    callers select only what they need after loading.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, dir).contractors`` reads on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]
