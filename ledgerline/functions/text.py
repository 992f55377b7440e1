"""String rules of the warehouse as Spark ``Column`` expressions.

Source systems compare codes ignoring letter case and trailing spaces, and
strip only the ASCII space (U+0020): tabs and no-break spaces are data. Two
normal forms carry those semantics:

* ``code(c)``: spaces trimmed on both sides, upper-cased; used to decode codes.
* ``key(c)``: trailing spaces dropped, upper-cased; used for join, grouping
  and sort keys (leading spaces still matter).

Stored values are never rewritten by these helpers; only comparisons use them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's ``trim`` keeps tabs)."""
    return F.trim(col(c))


def code(c: ColumnOrName) -> Column:
    return F.upper(F.trim(col(c)))


def key(c: ColumnOrName) -> Column:
    return F.upper(F.rtrim(col(c)))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only U+0020 spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def decode(c: ColumnOrName, mapping: Mapping[str, Sequence[str]], default: str | None = "N/A") -> Column:
    """Map ``code(c)`` onto labels: ``{label: [codes...]}``; anything else gives ``default``."""
    normal = code(c)
    expr = None
    for label, codes in mapping.items():
        cond = normal.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Code tables of the source systems (label: accepted codes after code()).
MARITAL_STATUS_CODES = {"Married": ["M"], "Single": ["S"]}
GENDER_CODES = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
PRODUCT_LINE_CODES = {"Mountain": ["M"], "Road": ["R"], "Other Sales": ["S"], "Touring": ["T"]}
COUNTRY_CODES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def trim_names(c: ColumnOrName) -> Column:
    """Outer spaces stripped; all-space becomes ''; NULL stays NULL."""
    return F.trim(col(c))


def decode_marital_status(c: ColumnOrName) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_gender(c: ColumnOrName) -> Column:
    return decode(c, GENDER_CODES)


def decode_product_line(c: ColumnOrName) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def standardize_country(c: ColumnOrName) -> Column:
    """Known codes become names, blank or NULL becomes 'N/A', others pass through untrimmed."""
    c = col(c)
    normal = code(c)
    expr = None
    for label, codes in COUNTRY_CODES.items():
        cond = normal.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(c.isNull() | (normal == F.lit("")), F.lit("N/A")).otherwise(c)


def split_product_key(c: ColumnOrName) -> tuple[Column, Column]:
    """(category id, product number): characters 1-5 and 7 onward of the raw key."""
    c = col(c)
    return F.substring(c, 1, 5), F.substr(c, F.lit(7))


def strip_id_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Drop one leading ``prefix`` (any letter case)."""
    c = col(c)
    return F.when(F.upper(c).startswith(prefix.upper()),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_id_separators(c: ColumnOrName, sep: str = "-") -> Column:
    return F.replace(col(c), F.lit(sep), F.lit(""))


def prefer_master(master: ColumnOrName, fallback: ColumnOrName, unknown: str = "N/A") -> Column:
    """``master`` unless it equals ``unknown`` ignoring case and trailing spaces (or is NULL)."""
    m = col(master)
    return F.when(key(m) != F.lit(unknown.upper()), m).otherwise(
        F.coalesce(col(fallback), F.lit(unknown)))


# Whitespace removed from names before comparing them: ASCII whitespace, the
# vertical tab, every Unicode space separator (no-break spaces included) and
# the byte-order mark. The pattern reads the same in Java and RE2 syntax.
WHITESPACE_PATTERN = r"[\s\x{0B}\p{Z}\x{FEFF}]+"


def squeeze_name(c: ColumnOrName) -> Column:
    """Upper-case with every whitespace character removed (spaces, tabs, no-break spaces)."""
    return F.upper(F.regexp_replace(col(c), WHITESPACE_PATTERN, ""))
