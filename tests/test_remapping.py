"""Renaming nested fields, and the XML text of an order document."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldsync.operators.remapping import filled_fields, remap
from fieldsync.plans.order_documents import document_fields, document_texts


def test_fields_move_to_their_new_places(spark):
    rows = spark.createDataFrame([(1, (("Anna & Co", ""), "7")), (2, (None, None))],
                                 "id int, x struct<party: struct<name: string, tel: string>, code: string>")
    value = remap(F.col("x"), {"NAME": "party.name", "MORE/TEL": "party.tel", "MORE/CODE": "code"}, {"KIND": F.lit("N")})
    moved = rows.select("id", value.alias("v"))
    assert [r["v"].asDict(True) for r in moved.orderBy("id").collect()] == [
        {"NAME": "Anna & Co", "KIND": "N", "MORE": {"TEL": "", "CODE": "7"}},
        {"NAME": None, "KIND": "N", "MORE": {"TEL": None, "CODE": None}}]
    filled = moved.select("id", F.inline(filled_fields(F.col("v"), moved.schema["v"].dataType)))
    assert sorted(map(tuple, filled.collect())) == [(1, "CODE", "7"), (1, "KIND", "N"), (1, "NAME", "Anna & Co"), (2, "KIND", "N")]


def test_order_document_nests_items_and_attributes(spark):
    documents = spark.createDataFrame(
        [(5, ("A<1", ("T",)), [(1, ("x", (None,))), (3, ("y", ("P",)))]), (6, ("B", (None,)), None)],
        "msg_id long, header struct<NR: string, ATRYBUTY: struct<T05: string>>, "
        "items array<struct<line: int, fields: struct<LP: string, ATRYBUTY: struct<T01: string>>>>")
    texts = {r["msg_id"]: "".join(r["document"].split()) for r in document_texts(documents).collect()}
    assert texts == {
        5: "<ZAMOWIENIE><NR>A&lt;1</NR><ATRYBUTY><T05>T</T05></ATRYBUTY><POZYCJE><POZYCJA><LP>x</LP></POZYCJA>"
           "<POZYCJA><LP>y</LP><ATRYBUTY><T01>P</T01></ATRYBUTY></POZYCJA></POZYCJE></ZAMOWIENIE>",
        6: "<ZAMOWIENIE><NR>B</NR></ZAMOWIENIE>"}
    assert sorted(map(tuple, document_fields(documents).collect())) == [
        (5, 0, "NR", "A<1"), (5, 0, "T05", "T"), (5, 1, "LP", "x"), (5, 3, "LP", "y"), (5, 3, "T01", "P"), (6, 0, "NR", "B")]
