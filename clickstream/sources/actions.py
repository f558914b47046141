"""The user action log: stored table and raw ``_``-separated text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clickstream.functions import is_integer_text, parse_utc_seconds, split_keep_inner, text_id_list

# Field order of a raw action line; the typed schema of a parsed line follows it.
ACTION_FIELDS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]
LIST_FIELDS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

PARSED_ACTION_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("action_date", DateType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_id", LongType()),
    StructField("action_time", TimestampType()),
    StructField("search_keyword", StringType()),
    StructField("click_category_id", LongType()),
    StructField("click_product_id", LongType()),
    *[StructField(name, ArrayType(LongType())) for name in LIST_FIELDS],
    StructField("city_id", LongType()),
])


def annotate_action_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse raw action lines; adds the typed fields and ``reason`` (NULL when valid).

    One trailing carriage return is dropped, the line is split on ``_`` with
    trailing empty fields dropped, and exactly 13 fields must remain. Integers,
    the date, the ``yyyy-MM-dd HH:mm:ss`` UTC time and the four id lists must
    parse; ``null`` marks a missing keyword, list or city.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    fields = split_keep_inner(text, "_")
    f = {name: F.get(F.col("_f"), i) for i, name in enumerate(ACTION_FIELDS)}

    date_ok = f["action_date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & f["action_date"].try_cast("date").isNotNull()
    time_value = parse_utc_seconds(f["action_time"])
    lists = {name: text_id_list(f[name]) for name in LIST_FIELDS}
    city_ok = (f["city_id"] == "null") | is_integer_text(f["city_id"])

    checks: list[tuple[Column, str]] = [
        (F.size("_f") != 13, "expected 13 fields"),
        (~date_ok, "bad action_date"),
        (~is_integer_text(f["user_id"]), "bad user_id"),
        (~is_integer_text(f["page_id"]), "bad page_id"),
        (time_value.isNull(), "bad action_time"),
        (~is_integer_text(f["click_category_id"]), "bad click_category_id"),
        (~is_integer_text(f["click_product_id"]), "bad click_product_id"),
        *[(~lists[name][1], f"bad {name}") for name in LIST_FIELDS],
        (~city_ok, "bad city_id"),
    ]
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)

    typed = F.struct(
        reason.alias("reason"),
        f["action_date"].try_cast("date").alias("action_date"),
        f["user_id"].try_cast("bigint").alias("user_id"),
        f["session_id"].alias("session_id"),
        f["page_id"].try_cast("bigint").alias("page_id"),
        time_value.alias("action_time"),
        F.when(f["search_keyword"] != "null", f["search_keyword"]).alias("search_keyword"),
        f["click_category_id"].try_cast("bigint").alias("click_category_id"),
        f["click_product_id"].try_cast("bigint").alias("click_product_id"),
        *[lists[name][0].alias(name) for name in LIST_FIELDS],
        F.when(f["city_id"] != "null", f["city_id"].try_cast("bigint")).alias("city_id"),
    )
    # The typed fields are produced by a generator so that a later filter on
    # ``reason`` stays above it: the line is split and checked once per row,
    # instead of the filter being pushed down with the split inlined per field.
    return lines.withColumn("_f", fields).select(*lines.columns, F.inline(F.array(typed)))


def parse_action_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of ``source_file, line_no, line``."""
    annotated = annotate_action_lines(lines)
    return annotated.where(F.col("reason").isNull()).select(*PARSED_ACTION_SCHEMA.fieldNames())


def action_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that fail parsing, unchanged, with the first failed check."""
    annotated = annotate_action_lines(lines)
    return annotated.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def parsed_lines_as_actions(parsed: DataFrame) -> DataFrame:
    """Parsed lines in the stored table's layout (lists rendered back to text),
    so that every analysis of the stored table applies to raw logs as well."""
    return parsed.select(
        *[
            F.array_join(F.col(c), ",").alias(c) if c in LIST_FIELDS else F.col(c)
            for c in ACTION_FIELDS
        ]
    )
