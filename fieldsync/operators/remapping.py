"""Mapping one nested schema onto another by a table of names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def remap(source: Column, mapping: dict[str, str], added: dict[str, Column] | None = None) -> Column:
    """A struct with the fields of ``source`` under new names.

    ``mapping`` gives each new field the path of its source, such as
    ``{"BUYER/NAME": "Party.Name"}``; a new name with ``/`` lies in a struct of
    its own.  ``added`` holds further fields, constants among them.  A field that
    the source lacks a value for is NULL.
    """
    values = {name: reduce(lambda c, part: c[part], path.split("."), source) for name, path in mapping.items()}
    nested: dict[str, dict[str, Column]] = {}
    fields: dict[str, Column] = {}
    for name, value in (values | (added or {})).items():
        parent, _, leaf = name.rpartition("/")
        (nested.setdefault(parent, {}) if parent else fields)[leaf] = value

    def struct(of: dict[str, Column]) -> Column:
        return F.struct(*[value.alias(name) for name, value in of.items()])

    return struct(fields | {name: struct(inner) for name, inner in nested.items()})


def filled_fields(value: Column, kind: T.StructType) -> Column:
    """The text fields of a struct that hold any text, inner structs included, as a list of ``field`` and ``value``."""
    def leaves(value: Column, kind: T.StructType) -> list[Column]:
        found = []
        for f in kind.fields:
            if isinstance(f.dataType, T.StructType):
                found += leaves(value[f.name], f.dataType)
            elif isinstance(f.dataType, T.StringType):
                found.append(F.struct(F.lit(f.name).alias("field"), value[f.name].alias("value")))
        return found

    return F.filter(F.array(*leaves(value, kind)), lambda f: f["value"] != "")
