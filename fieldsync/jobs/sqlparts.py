"""Expression builders for the DuckDB reference statements.

The reference statements beside each job are plain DuckDB SQL; these helpers
spell out the few expressions they share so every statement prints amounts
and reads packed terms the same way.
"""

from __future__ import annotations


def fmt(expr: str, digits: int | None = 2) -> str:
    """Amount text: rounded half away from zero, trailing zeros and point
    removed, never ``-0``; NULL stays NULL."""
    rounded = f"round({expr}, {digits})" if digits is not None else expr
    s = f"CAST({rounded} AS VARCHAR)"
    stripped = f"(CASE WHEN {s} LIKE '%.%' THEN rtrim(rtrim({s}, '0'), '.') ELSE {s} END)"
    return f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {stripped} = '-0' THEN '0' ELSE {stripped} END)"


def int_text(expr: str) -> str:
    """Integer text, blanks trimmed; NULL unless it is an optionally signed
    run of digits that fits an int."""
    t = f"trim({expr})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def packed(expr: str, position: int) -> str:
    """Integer at ``position`` (from 0) of ``;``-separated text."""
    part = f"(string_split({expr}, ';'))[{position + 1}]"
    return int_text(part)


def xml_decode(expr: str) -> str:
    """Replace the five predefined XML entities (``&amp;`` last)."""
    out = expr
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''")):
        out = f"replace({out}, '{entity}', '{char}')"
    return f"replace({out}, '&amp;', '&')"


def xml_raw(src: str, tag: str) -> str:
    """Decoded text of the first ``<tag>`` element of ``src``: empty text
    for an empty element, NULL when the element is absent."""
    return (f"(CASE WHEN contains({src}, '<{tag}>') "
            f"THEN {xml_decode(f'regexp_extract({src}, ' + repr(f'(?s)<{tag}>(.*?)</{tag}>') + ', 1)')} END)")


def xml_text(src: str, tag: str) -> str:
    """As :func:`xml_raw`, with empty text read as NULL."""
    return f"nullif({xml_raw(src, tag)}, '')"


def xml_well_formed(body: str, root: str) -> str:
    """A single ``<root>`` document, an XML declaration allowed before it
    (the test messages carry no attributes on their roots)."""
    pattern = rf"(?s)\s*(<\?xml[^>]*\?>)?\s*<{root}>.*</{root}>\s*"
    return f"regexp_full_match({body}, '{pattern}')"


def money(expr: str) -> str:
    """Money text: comma or point, at most eight integer digits, rounded half
    away from zero to cents; NULL when unreadable."""
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{0,8}}([.,][0-9]*)?') AND regexp_matches({t}, '[0-9]') "
            f"THEN TRY_CAST(round(TRY_CAST(replace({t}, ',', '.') AS DECIMAL(30,10)), 2) AS DECIMAL(10,2)) END)")


def money_ok(expr: str) -> str:
    t = f"trim({expr})"
    return f"coalesce(regexp_full_match({t}, '[0-9]{{0,8}}([.,][0-9]*)?') AND regexp_matches({t}, '[0-9]'), false)"


def decimal_text(expr: str, type_: str) -> str:
    t = f"replace(trim({expr}), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({t} AS {type_}) END)"


def iso_date(expr: str) -> str:
    return f"CAST(try_strptime(trim({expr}), '%Y-%m-%dT%H:%M:%S') AS DATE)"


def div_round(num: str, den: str, scale: int, digits: int) -> str:
    """``round(num / den, digits)`` half away from zero, exactly: both
    operands are decimals of at most ``scale`` places, compared as integers."""
    def as_int(x: str) -> str:
        # the digits of the value at a fixed scale, read as one integer
        return f"CAST(replace(CAST(CAST(({x}) AS DECIMAL(38,{scale})) AS VARCHAR), '.', '') AS HUGEINT)"
    n, d = as_int(num), as_int(den)
    q = f"(sign({n}) * sign({d}) * ((abs({n}) * {2 * 10 ** digits} + abs({d})) // (2 * abs({d}))))"
    return f"CAST(CAST({q} AS DECIMAL(30,0)) * CAST({1 / 10 ** digits:.{digits}f} AS DECIMAL({digits + 1},{digits})) AS DECIMAL(38,{digits}))"
