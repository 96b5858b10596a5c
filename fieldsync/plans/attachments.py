"""Attachment exports: binary files named after their owner.

``attachments``: id, file_name, content (binary), owner_guid.
Files are returned as ``(attachment_id, path, content)`` rows and can be
written as Parquet (the content stays binary) by :func:`write_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _extension(name_col: str):
    """From the last dot on (dot included); the whole name when it has none."""
    name = F.col(name_col)
    return F.when(name.contains("."), F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(name)


def _text(c):
    # parts of a name that are missing read as empty text
    return F.coalesce(c.cast("string"), F.lit(""))


def contract_attachment_files(attachments: DataFrame, customers: DataFrame, folder: str = "IN/trade_contracts",
                              keys: DataFrame | None = None) -> DataFrame:
    """Contract attachments named ``<symbol>_<contract no>_<suffix><ext>``.

    ``customers``: guid, symbol, contract_label, indiv_contract_no,
    indiv_contract_date.  The suffix is the contract date for individual
    contracts (label containing ``UM IND``), else the label.  An attachment
    whose owner is no known customer gives no file.
    """
    a = attachments if keys is None else attachments.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    c = customers.select(F.col("guid").alias("owner_guid"), "symbol", "contract_label", "indiv_contract_no",
                         "indiv_contract_date")
    j = a.join(c, "owner_guid")
    indiv = F.coalesce(F.col("contract_label").contains("UM IND"), F.lit(False))
    suffix = F.when(indiv, _text(F.date_format("indiv_contract_date", "yyyy-MM-dd"))).otherwise(_text(F.col("contract_label")))
    name = F.concat(F.lit(folder + "/"), _text(F.col("symbol")), F.lit("_"), _text(F.col("indiv_contract_no")),
                    F.lit("_"), suffix, _text(_extension("file_name")))
    return j.select(F.col("id").alias("attachment_id"), name.alias("path"), "content")


def product_attachment_files(attachments: DataFrame, items: DataFrame, folder: str = "IN/commodities",
                             keys: DataFrame | None = None) -> DataFrame:
    """Product attachments named ``<item index>_<file name>``.

    ``items``: guid, index_code.
    """
    a = attachments if keys is None else attachments.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    i = items.select(F.col("guid").alias("owner_guid"), "index_code")
    j = a.join(i, "owner_guid")
    name = F.concat(F.lit(folder + "/"), _text(F.col("index_code")), F.lit("_"), _text(F.col("file_name")))
    return j.select(F.col("id").alias("attachment_id"), name.alias("path"), "content")


def write_files(files: DataFrame, out_dir: str) -> None:
    """Store ``(path, content)`` as Parquet under ``out_dir``."""
    files.select("path", "content").write.mode("errorifexists").parquet(out_dir)
