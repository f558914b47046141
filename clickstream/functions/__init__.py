"""Column expressions shared by the jobs. All run inside the JVM."""

from clickstream.functions.expressions import (
    ARRAY_OF_LONGS,
    drop_trailing,
    format_hundredths,
    id_list,
    is_integer_text,
    is_unsigned_text,
    list_size,
    minute_of,
    parse_utc_seconds,
    share_hundredths,
    split_keep_inner,
    text_id_list,
    utc_date,
)

__all__ = [
    "ARRAY_OF_LONGS",
    "drop_trailing",
    "format_hundredths",
    "id_list",
    "is_integer_text",
    "is_unsigned_text",
    "list_size",
    "minute_of",
    "parse_utc_seconds",
    "share_hundredths",
    "split_keep_inner",
    "text_id_list",
    "utc_date",
]
