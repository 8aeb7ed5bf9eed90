"""Parsers that turn raw collector lines into typed rows.

Every parser returns the input lines with the typed columns plus ``reason``:
null for a line that parses, otherwise a short code saying why it was set
aside.  ``accepted`` and ``rejected`` split that result, so a job can land
both halves from one pass over the input (see ``plans.landing``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstrand.functions.parsing import (
    csv_fields, is_digits, is_integer_text, json_document, json_field_text, json_type,
)
from clickstrand.functions.timefmt import millis_in_range

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]
BEHAVIOR_JSON_COLUMNS = [*BEHAVIOR_COLUMNS, "counts"]
ACTIVITY_COLUMNS = ["seq", "user_id", "activity_id", "dt", "event_type", "province"]
PRODUCT_VIEW_COLUMNS = ["seq", "product_id", "user_id", "operation", "ts"]
REJECT_COLUMNS = ["seq", "file", "value", "reason"]


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that parsed, with the given typed columns."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _field(fields: Column, i: int) -> Column:
    # try_element_at gives null past the end instead of failing under ANSI mode
    return F.try_element_at(fields, F.lit(i))


def parse_behavior_csv(lines: DataFrame) -> DataFrame:
    """``user_id,item_id,category_id,behavior,ts_ms`` lines.

    A line parses when it has at least five comma-separated fields and field 5
    is a signed 64-bit integer written in ASCII digits (epoch milliseconds,
    UTC).  Fields 1-4 are kept exactly as written; further fields are ignored.
    Reasons: ``blank`` (empty line), ``short`` (fewer than five fields),
    ``bad_ts`` (any other field 5, including one ending in a carriage return,
    and times too far from the epoch for a timestamp).
    """
    split = lines.select("seq", "file", "value", csv_fields(F.col("value")).alias("_f"))
    fields = F.col("_f")
    ts_text = _field(fields, 5)
    reason = (F.when(F.col("value") == "", F.lit("blank"))
              .when(F.size(fields) < 5, F.lit("short"))
              .when(~is_integer_text(ts_text) | ~millis_in_range(ts_text.try_cast("bigint")), F.lit("bad_ts")))
    return split.select(
        "seq", "file", "value",
        _field(fields, 1).alias("user_id"),
        _field(fields, 2).alias("item_id"),
        _field(fields, 3).alias("category_id"),
        _field(fields, 4).alias("behavior"),
        F.when(reason.isNull(), F.timestamp_millis(ts_text.try_cast("bigint"))).alias("ts"),
        reason.alias("reason"))


def parse_behavior_json(lines: DataFrame) -> DataFrame:
    """JSON lines ``{"userId","itemId","categoryId","type","timestamp","counts"}``.

    A line parses when it is one complete JSON object with non-null ``itemId``
    and ``type`` and a usable ``timestamp``: a JSON integer, or a string of only
    ASCII digits, read as epoch milliseconds.  Ids become text (a string's
    content or a number's digits).  ``counts`` is the JSON integer, else 1.
    Reasons: ``blank`` (empty or white space), ``not_json`` (not one complete
    JSON object), ``missing`` (itemId, type or a usable timestamp absent).
    """
    # parse once per line: a separate projection keeps the document a column
    # instead of re-inlining the parse into every field expression
    docs = lines.select("seq", "file", "value", json_document(F.col("value")).alias("_doc"))
    doc = F.col("_doc")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    ts_type = json_type(doc, "$.timestamp")
    ts_text = json_field_text(doc, "$.timestamp")
    ts_ms = (F.when(ts_type == "BIGINT", F.try_variant_get(doc, "$.timestamp", "bigint"))
             .when((ts_type == "STRING") & is_digits(ts_text), ts_text.try_cast("bigint")))
    item = json_field_text(doc, "$.itemId")
    kind = json_field_text(doc, "$.type")
    counts = F.when(json_type(doc, "$.counts") == "BIGINT",
                    F.try_variant_get(doc, "$.counts", "bigint")).otherwise(F.lit(1).cast("bigint"))
    fields = docs.select(
        "seq", "file", "value",
        json_field_text(doc, "$.userId").alias("user_id"), item.alias("item_id"),
        json_field_text(doc, "$.categoryId").alias("category_id"), kind.alias("behavior"),
        ts_ms.alias("_ms"), counts.alias("counts"), doc.isNull().alias("_bad"), is_object.alias("_obj"))
    reason = (F.when(F.trim(F.col("value"), F.lit(" \t\r\n")) == "", F.lit("blank"))
              .when(F.col("_bad") | ~F.col("_obj"), F.lit("not_json"))
              .when(F.col("item_id").isNull() | F.col("behavior").isNull() | F.col("_ms").isNull()
                    | ~millis_in_range(F.col("_ms")), F.lit("missing")))
    return fields.select(
        "seq", "file", "value", "user_id", "item_id", "category_id", "behavior",
        F.when(reason.isNull(), F.timestamp_millis("_ms")).alias("ts"),
        "counts", reason.alias("reason"))


def parse_activity(lines: DataFrame) -> DataFrame:
    """``user_id,activity_id,dt,event_type,province`` lines, all kept as text
    exactly as written (no trimming; ``dt`` is never parsed).
    Reasons: ``blank`` (empty line), ``short`` (fewer than five fields)."""
    split = lines.select("seq", "file", "value", csv_fields(F.col("value")).alias("_f"))
    fields = F.col("_f")
    reason = (F.when(F.col("value") == "", F.lit("blank"))
              .when(F.size(fields) < 5, F.lit("short")))
    return split.select(
        "seq", "file", "value",
        _field(fields, 1).alias("user_id"),
        _field(fields, 2).alias("activity_id"),
        _field(fields, 3).alias("dt"),
        _field(fields, 4).alias("event_type"),
        _field(fields, 5).alias("province"),
        reason.alias("reason"))


def parse_product_view(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``productN,userN,operation,ts_ms`` lines.

    Empty and space-only lines are skipped (not rejects).  Fields are split on
    ``sep`` and trimmed of spaces; a line parses with at least four fields whose
    third and fourth are ASCII digits.  Reasons: ``short`` and ``bad_number``.
    """
    present = lines.where(F.trim(F.col("value")) != "").select(
        "seq", "file", "value",
        F.transform(csv_fields(F.col("value"), sep), lambda f: F.trim(f)).alias("_f"))
    fields = F.col("_f")
    op_text, ts_text = _field(fields, 3), _field(fields, 4)
    reason = (F.when(F.size(fields) < 4, F.lit("short"))
              .when(~is_digits(op_text) | ~is_digits(ts_text)
                    | op_text.try_cast("bigint").isNull() | ts_text.try_cast("bigint").isNull()
                    | ~millis_in_range(ts_text.try_cast("bigint")),
                    F.lit("bad_number")))
    return present.select(
        "seq", "file", "value",
        _field(fields, 1).alias("product_id"),
        _field(fields, 2).alias("user_id"),
        F.when(reason.isNull(), op_text.try_cast("bigint")).alias("operation"),
        F.when(reason.isNull(), F.timestamp_millis(ts_text.try_cast("bigint"))).alias("ts"),
        reason.alias("reason"))


def page_views(behavior: DataFrame, code: str = "pv") -> DataFrame:
    """Behavior rows whose code equals ``code`` exactly (case-sensitive, untrimmed)."""
    return behavior.where(F.col("behavior") == F.lit(code))
