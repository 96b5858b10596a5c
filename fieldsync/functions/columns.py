"""Column expressions shared by the feeds and the inbound jobs.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Polish letters folded to ASCII in logins and e-mail addresses, with
# their replacements in the same order (upper and lower case pairs).
POLISH_LETTERS = "ĄąĆćĘęŁłŃńÓóŚśŹźŻż"
ASCII_LETTERS = "AaCcEeLlNnOoSsZzZz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_decimal(c, digits: int | None = 2) -> Column:
    """Print a number the way the feeds do.

    Rounded half away from zero to ``digits`` places (``None`` keeps every
    digit), written with a point and no exponent, trailing zeros and then a
    trailing point removed.  ``100.00`` gives ``100``, ``0.50`` gives ``0.5``
    and a value that rounds to zero gives ``0``, never ``-0``.  NULL stays NULL.
    """
    x = _col(c)
    if digits is not None:
        x = F.round(x, digits)
    text = x.cast("decimal(38,18)").cast("string") if digits is None else x.cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    out = F.when(text.contains("."), stripped).otherwise(text)
    return F.when(out == "-0", F.lit("0")).otherwise(out)


_MONEY_PATTERN = r"^[0-9]{0,8}([.,][0-9]*)?$"


def money_is_valid(text) -> Column:
    """True when the text reads as money: digits, at most one separator,
    at most eight integer digits, at least one digit."""
    t = F.trim(_col(text))
    return (t.rlike(_MONEY_PATTERN) & t.rlike(r"[0-9]")) & t.isNotNull()


def parse_money(text) -> Column:
    """Money text with a decimal comma or point as ``decimal(10,2)``.

    Surrounding blanks are ignored and the value is rounded half away from
    zero; anything unreadable is NULL (see :func:`money_is_valid`).
    """
    t = F.replace(F.trim(_col(text)), F.lit(","), F.lit("."))
    # The third decimal alone decides the rounding, however many follow.
    start = F.regexp_extract(t, r"^[^.]*(\.[0-9]{0,3})?", 0)
    value = F.round(start.try_cast("decimal(30,3)"), 2).try_cast("decimal(10,2)")
    return F.when(money_is_valid(text), value)


def parse_decimal(text, type_: str = "decimal(18,4)") -> Column:
    """Plain number text (comma or point) as a decimal, NULL when unreadable."""
    t = F.replace(F.trim(_col(text)), F.lit(","), F.lit("."))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast(type_))


def parse_int(text) -> Column:
    """Integer text (blanks trimmed) as int, NULL when unreadable."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_iso_date(text) -> Column:
    """Date part of ISO ``yyyy-MM-ddTHH:mm:ss`` text; NULL when unreadable."""
    t = F.trim(_col(text))
    return F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def blank_to_null(c) -> Column:
    """Empty text means absent, as in the ERP."""
    x = _col(c)
    return F.when(x != "", x)


def shift_months(c, months: int) -> Column:
    """Add whole months; a month end stays a month end.

    Spark's ``add_months`` keeps the day number, so 2016-02-29 + 1 month
    would be 03-29; the ERP gives 03-31.
    """
    d = _col(c).cast("date")
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, months))) \
        .otherwise(F.add_months(d, months))


def months_between(end, start) -> Column:
    """Months from ``start`` to ``end``: whole months plus the day difference
    over 31, a whole number when the day numbers match or both are month ends."""
    return F.months_between(_col(end).cast("date"), _col(start).cast("date"), roundOff=False)


def fold_polish(c) -> Column:
    """Replace the 18 Polish letters with ASCII, keeping case."""
    return F.translate(_col(c), POLISH_LETTERS, ASCII_LETTERS)


def flag(c) -> Column:
    """1 for a ``T`` flag, else 0 (NULL included)."""
    return F.when(_col(c) == "T", 1).otherwise(0)


def pack_flags(*cols) -> Column:
    """Bitmask of T/N flags, the first the most significant; NULL counts as 0."""
    n = len(cols)
    total = F.lit(0)
    for i, c in enumerate(cols):
        total = total + flag(c) * (1 << (n - 1 - i))
    return total.cast("int")


def packed_term(c, position: int, sep: str = ";") -> Column:
    """The integer at ``position`` (from 0) of ``sep``-separated text, NULL
    when the part is missing or not an integer."""
    parts = F.split(_col(c), F.lit(_regex_quote(sep)), -1)
    part = F.try_element_at(parts, F.lit(position + 1))
    return parse_int(part)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def valid_at(start, end, as_of) -> Column:
    """In force on ``as_of``: both ends inclusive, a NULL end is open and a
    NULL start never matches."""
    d = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    return (_col(start) <= d) & (_col(end).isNull() | (_col(end) >= d))


def pack_attributes(*cols: str) -> Column:
    """Present optional fields as a name/value map: NULL and empty values
    are left out, names are the upper-cased column names."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c.upper()), F.col(c).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != ""))
