"""Operations logs: subscriber traffic, JSON profiles and block-check reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions import is_unsigned_text, split_keep_inner

# ---------------------------------------------------------------- traffic log


def annotate_traffic_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Tab-separated traffic records: subscriber is field 2, up and down bytes the
    third- and second-to-last fields. Adds ``subscriber, up, down, reason``."""
    fields = split_keep_inner(F.col(line), "\t")
    up = F.try_element_at(F.col("_f"), F.lit(-3))
    down = F.try_element_at(F.col("_f"), F.lit(-2))
    reason = (
        F.when(F.col(line) == "", F.lit("empty line"))
        .when(F.size("_f") < 5, F.lit("fewer than 5 fields"))
        .when(~is_unsigned_text(up), F.lit("up bytes not an unsigned integer"))
        .when(~is_unsigned_text(down), F.lit("down bytes not an unsigned integer"))
    )
    return lines.withColumn("_f", fields).select(
        "*",
        reason.alias("reason"),
        F.get(F.col("_f"), 1).alias("subscriber"),
        up.try_cast("bigint").alias("up"),
        down.try_cast("bigint").alias("down"),
    ).drop("_f")


def parse_traffic_lines(lines: DataFrame) -> DataFrame:
    """Valid traffic records as ``subscriber, up, down``; repeats stay."""
    return annotate_traffic_lines(lines).where(F.col("reason").isNull()).select("subscriber", "up", "down")


def traffic_line_rejects(lines: DataFrame) -> DataFrame:
    """Traffic lines that cannot be read, unchanged, with a reason."""
    return annotate_traffic_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


# --------------------------------------------------------------- profiles


def annotate_profile_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """JSON-object lines to ``username, age, reason``.

    ``username`` is kept only when it is a JSON string, ``age`` only when it is
    a JSON number without a fractional part (``20.0`` reads as 20).
    """
    text = F.col(line)
    v = F.try_parse_json(text)
    kind = F.schema_of_variant(F.col("_v"))
    age_v = F.variant_get(F.col("_v"), "$.age", "variant")
    age_kind = F.schema_of_variant(age_v)
    age_num = F.try_variant_get(F.col("_v"), "$.age", "decimal(38,10)")
    user_v = F.variant_get(F.col("_v"), "$.username", "variant")
    is_number = age_kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | age_kind.startswith("DECIMAL")
    # The decimal is rounded; its text shows a smaller fraction.
    fraction = F.variant_get(age_v, "$", "string").rlike(r"^[^eE]*\.[0-9]*[1-9][^eE]*\z")
    whole = F.when(is_number & ~fraction & (age_num == F.floor(age_num)), age_num.try_cast("bigint"))
    # A parser stops after the first value; inside brackets, nothing may follow it.
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = in_list.isNotNull() & F.variant_get(in_list, "$[1]", "variant").isNull() \
        & F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not JSON"))
        .when(~kind.startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~alone, F.lit("text after the object"))
    )
    return lines.withColumn("_v", v).select(
        "*",
        reason.alias("reason"),
        F.when(F.schema_of_variant(user_v) == "STRING",
               F.variant_get(F.col("_v"), "$.username", "string")).alias("username"),
        whole.alias("age"),
    ).drop("_v")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Readable profile lines as typed ``username, age`` records."""
    return annotate_profile_lines(lines).where(F.col("reason").isNull()).select("username", "age")


def profile_line_rejects(lines: DataFrame) -> DataFrame:
    """Profile lines that are not exactly one JSON object."""
    return annotate_profile_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


# ------------------------------------------------------- block-check report

MISSING_RE = r"^(.*): MISSING ([0-9]+) blocks of total size ([0-9]+) B\.\z"


def parse_missing_block_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines of the form ``<path>: MISSING <n> blocks of total size <bytes> B.``
    as ``line, path, blocks, bytes``; other lines are dropped."""
    text = F.col(line)
    return lines.where(text.rlike(MISSING_RE)).select(
        text.alias("line"),
        F.regexp_extract(text, MISSING_RE, 1).alias("path"),
        F.regexp_extract(text, MISSING_RE, 2).try_cast("bigint").alias("blocks"),
        F.regexp_extract(text, MISSING_RE, 3).try_cast("bigint").alias("bytes"),
    )
