"""Column helpers for messy text: lenient numbers, address splitting, name tidying."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_from_text(col: str | Column) -> Column:
    """Whole number from text after trimming; null, blank or non-integer text gives null."""
    return F.trim(_c(col)).try_cast("bigint")


def count_from_text(col: str | Column, thousands: bool = True) -> Column:
    """Counts written like ``63,697``: separators removed, blank or other text null."""
    c = F.trim(_c(col))
    if thousands:
        c = F.regexp_replace(c, ",", "")
    return c.try_cast("bigint")


def before_first(col: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_c(col), sep, 1)


def after_first(col: str | Column, sep: str = ",") -> Column:
    """Text after the first ``sep`` (blanks kept); null when there is none."""
    c = _c(col)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c)))


def part_from_right(col: str | Column, n: int, separators: str = ",.",
                    max_parts: int = 4) -> Column:
    """The ``n``-th part counted from the right, splitting on any of ``separators``.

    Null when the part is absent or empty, and for every ``n`` when the text has more than
    ``max_parts`` parts (the object-name parsing rule of four-part names).
    """
    parts = F.split(_c(col), "[" + re.escape(separators) + "]")
    part = F.try_element_at(parts, F.lit(-n))
    return F.when((F.size(parts) <= max_parts) & (part != ""), part)


def clean_name(heading: str | Column, position: Column | None = None) -> Column:
    """A column name from a heading: lower case, blanks as underscores, no brackets or punctuation.

    An empty heading is named after its position, if one is given.
    """
    h = named = _c(heading)
    if position is not None:
        named = F.when(h == "", F.concat(F.lit("Unnamed: "), position.cast("string"))).otherwise(h)
    return F.regexp_replace(F.translate(F.lower(named), " ", "_"), "[()',]", "")
