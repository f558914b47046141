"""Column expressions: record splitting, id lists, UTC calendar math, shares.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation (or at least inside the JVM for the higher-order
array functions) and never calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRAY_OF_LONGS = "array<bigint>"
_MICROS_PER_DAY = 86_400_000_000

_INTEGER_RE = r"^-?[0-9]+\z"
_UNSIGNED_RE = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing(c, sep: str) -> Column:
    """Remove every trailing occurrence of the one-character separator ``sep``."""
    return F.regexp_replace(_col(c), re.escape(sep) + r"+\z", "")


def split_keep_inner(c, sep: str) -> Column:
    """Split like ``java.lang.String.split``: leading and inner empty fields stay,
    trailing empty fields are dropped, ``""`` gives ``[""]`` and a value made only
    of separators gives ``[]``. NULL stays NULL."""
    c = _col(c)
    stripped = drop_trailing(c, sep)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def is_integer_text(c) -> Column:
    """True when the text is an optionally negative decimal integer that fits a BIGINT."""
    c = _col(c)
    return c.rlike(_INTEGER_RE) & c.try_cast("bigint").isNotNull()


def is_unsigned_text(c) -> Column:
    """True when the text is an unsigned decimal integer that fits a BIGINT."""
    c = _col(c)
    return c.rlike(_UNSIGNED_RE) & c.try_cast("bigint").isNotNull()


def _list_elements(c) -> Column:
    """Comma-separated text to its trimmed, non-empty elements; NULL or 'null' give []."""
    c = _col(c)
    parts = F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+\z", ""))
    return (
        F.when(c.isNull() | (F.regexp_replace(c, r"^\s+|\s+\z", "") == "null"),
               F.array().cast("array<string>"))
        .otherwise(F.filter(parts, lambda x: x != ""))
    )


# What no well-formed id list holds: other characters, white space inside an
# element, or a sign that doesn't start one. None of these patterns nests a
# repetition, so lists may have any length.
_MALFORMED_LIST_RE = r"[^-0-9,\s]|[-0-9]\s*-|-(?![0-9])|[0-9]\s+[0-9]"


def _is_id_list(c) -> Column:
    return ~_col(c).rlike(_MALFORMED_LIST_RE)


def _fast_elements(c) -> Column:
    return F.array_remove(F.split(F.regexp_replace(_col(c), r"\s+", ""), ","), "")


def list_size(c) -> Column:
    """Number of elements of a stored id list (0 for NULL, ``null`` or ``" , "``)."""
    c = _col(c)
    return F.when(_is_id_list(c), F.size(_fast_elements(c))).otherwise(F.size(_list_elements(c)))


def id_list(c) -> Column:
    """Parse a stored id list (``"3,3, 5,"``) into ``array<bigint>``.

    NULL, the text ``null`` and lists without elements give an empty array; white
    space around elements is ignored, empty elements are skipped and repeats are
    kept. Elements that are not integers are dropped.
    """
    c = _col(c)
    slow = F.filter(F.transform(_list_elements(c), lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    return (
        F.when(c.isNull(), F.array().cast(ARRAY_OF_LONGS))
        .when(_is_id_list(c), F.array_compact(_fast_elements(c).try_cast(ARRAY_OF_LONGS)))
        .otherwise(slow)
    )


def text_id_list(c) -> tuple[Column, Column]:
    """Parse a raw-log id list strictly.

    Returns ``(value, ok)``: ``value`` is NULL for the text ``null`` and otherwise
    the ``array<bigint>`` of its elements; ``ok`` is false when an element is not
    an integer.
    """
    c = _col(c)
    elements = _fast_elements(c).try_cast(ARRAY_OF_LONGS)
    # Elements beyond the range of BIGINT become NULL.
    ok = (c == "null") | (_is_id_list(c) & ~F.coalesce(F.exists(elements, lambda x: x.isNull()), F.lit(True)))
    value = F.when(c == "null", F.lit(None).cast(ARRAY_OF_LONGS)).otherwise(elements)
    return value, ok


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def minute_of(ts) -> Column:
    """Timestamp truncated to its minute (time-zone independent)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 60) * 60)


def parse_utc_seconds(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; NULL when malformed."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.concat(c, F.lit("Z")).try_cast("timestamp"),
    )


def share_hundredths(part, whole) -> Column:
    """The share of ``part`` in ``whole`` as whole hundredths.

    The quotient is a double before it is rounded: 23 of 40 is a little less than
    57.5 hundredths, and so 57.
    """
    share = _col(part).cast("double") / _col(whole)
    return F.floor(share * 100 + 0.5).cast("bigint")


def format_hundredths(h) -> Column:
    """Render a count of hundredths as the shortest decimal with at least one
    fractional digit: 50 -> ``0.5``, 33 -> ``0.33``, 100 -> ``1.0``, 0 -> ``0.0``."""
    h = _col(h).cast("bigint")
    units = (h / 100).cast("bigint").cast("string")
    rest = h % 100
    return (
        F.when(rest == 0, F.concat(units, F.lit(".0")))
        .when(rest % 10 == 0, F.concat(units, F.lit("."), (rest / 10).cast("bigint").cast("string")))
        .otherwise(F.concat(units, F.lit("."), F.lpad(rest.cast("string"), 2, "0")))
    )
