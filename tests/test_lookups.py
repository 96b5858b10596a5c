"""Lookups, attribute packing and attachment names on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldsync.functions.columns import pack_attributes
from fieldsync.operators.lookups import flag_exists, lookup_one, missing_references
from fieldsync.plans.attachments import contract_attachment_files, product_attachment_files


def test_lookup_one_quarantines_several_matches(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, sym string")
    dim = spark.createDataFrame([("A", 10), ("B", 20), ("B", 21)], "sym string, rid long")
    got = {r.id: (r.rid, r.rid_matches) for r in lookup_one(df, dim, ["sym"], "rid", "rid", default=0).collect()}
    assert got == {1: (10, 1), 2: (None, 2), 3: (0, 0)}


def test_flag_exists_in_force(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "cid long")
    other = spark.createDataFrame([(1, dt.date(2025, 1, 1), None), (2, dt.date(2025, 1, 1), dt.date(2025, 3, 1)),
                                   (3, None, None)], "cid long, valid_from date, valid_to date")
    got = {r.cid: r.skonto for r in flag_exists(df, other, ["cid"], "skonto", "2025-06-30").collect()}
    assert got == {1: "T", 2: "N", 3: "N"}


def test_missing_references(spark):
    df = spark.createDataFrame([(1, "K1"), (2, "K9"), (3, None)], "id long, customer string")
    dim = spark.createDataFrame([("K1",)], "symbol string")
    got = [(r.id, r.error) for r in missing_references(df, dim, {"customer": "symbol"}, "UNKNOWN").collect()]
    assert got == [(2, "UNKNOWN")]


def test_pack_attributes(spark):
    df = spark.createDataFrame([("x", None, "")], "promo string, note string, code string")
    assert df.select(pack_attributes("promo", "note", "code")).first()[0] == {"PROMO": "x"}


def test_attachment_names(spark):
    att = spark.createDataFrame([(1, "umowa.scan.pdf", bytearray(b"%PDF"), "G1"), (2, "foto", bytearray(b"x"), "G2"),
                                 (3, "a.png", bytearray(b"y"), "G9"), (4, "karta.doc", bytearray(b"z"), "I1")],
                                "id long, file_name string, content binary, owner_guid string")
    customers = spark.createDataFrame([("G1", "K1", "UM IND 2024", "U/7", dt.date(2024, 5, 6)),
                                       ("G2", "K2", "UMOWA STD", None, None)],
                                      "guid string, symbol string, contract_label string, "
                                      "indiv_contract_no string, indiv_contract_date date")
    got = {r.attachment_id: r.path for r in contract_attachment_files(att, customers).collect()}
    assert got == {1: "IN/trade_contracts/K1_U/7_2024-05-06.pdf", 2: "IN/trade_contracts/K2__UMOWA STDfoto"}
    items = spark.createDataFrame([("I1", "0000-0001")], "guid string, index_code string")
    prod = product_attachment_files(att, items).select("path", F.col("content").cast("string")).collect()
    assert [tuple(r) for r in prod] == [("IN/commodities/0000-0001_karta.doc", "z")]
