"""Expressions over raw feed messages (JSON text).

A message is usable when its text is one JSON object.  Everything else is
malformed and carries a reason: ``blank`` (empty or white space only),
``not_object`` (complete JSON that is an array, number, string, boolean or
null) or ``invalid_json`` (unparsable or cut off).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``parsed``: their text as the only element of a JSON array, null if unparsable.

    Inside an array nothing may follow the value.  All functions below read
    this column, so a message is parsed once.  Repeated keys need
    ``config.allow_repeated_json_keys``.
    """
    return messages.withColumn("parsed", F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))))


def field(name: str) -> Column:
    """A top-level field as a variant; null when it is missing, a variant null when it is JSON null."""
    return F.try_variant_get("parsed", f"$[0].{name}", "variant")


def is_object() -> Column:
    """Whether a parsed message is exactly one JSON object."""
    single = F.col("parsed").isNotNull() & F.try_variant_get("parsed", "$[1]", "variant").isNull()
    return F.coalesce(single & F.col("value").rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def json_objects(messages: DataFrame) -> DataFrame:
    """Messages that are one JSON object, with ``parsed``.

    Rows are kept by expanding a list of one or no element: Spark would move
    a filter below the parsing and parse every message again for it.
    """
    return (with_parsed(messages)
            .select("*", F.explode(F.when(is_object(), F.array(F.lit(True)))).alias("kept"))
            .drop("kept"))


def malformed_reason() -> Column:
    """Why a parsed message is not a JSON object, or null when it is one."""
    single = F.try_variant_get("parsed", "$[0]", "variant").isNotNull() & F.try_variant_get("parsed", "$[1]", "variant").isNull()
    return (F.when(is_object(), F.lit(None).cast("string"))
            .when(F.col("value").rlike(r"^\s*$"), F.lit("blank"))
            .when(single, F.lit("not_object"))
            .otherwise(F.lit("invalid_json")))


def message_kind() -> Column:
    """``malformed``, ``delete``, ``limit``, ``post`` or ``other`` for a parsed message."""
    return (F.when(~is_object(), F.lit("malformed"))
            .when(field("delete").isNotNull(), F.lit("delete"))
            .when(field("limit").isNotNull(), F.lit("limit"))
            .when(field("text").isNotNull() | field("lang").isNotNull() | field("entities").isNotNull(), F.lit("post"))
            .otherwise(F.lit("other")))


def string_field(path: str) -> Column:
    """The string at a path below the message, or null when it is missing or of another type."""
    typed = F.schema_of_variant(field(path)) == "STRING"
    return F.when(typed, F.try_variant_get("parsed", f"$[0].{path}", "string"))


def text_field(name: str) -> Column:
    """A string field as is and a number or boolean as its JSON text; '' for anything else."""
    text = F.try_variant_get("parsed", f"$[0].{name}", "string")
    nested = text.rlike(r"^[\[{]") & F.schema_of_variant(field(name)).rlike("^(OBJECT|ARRAY)")
    return F.when(nested, F.lit("")).otherwise(F.coalesce(text, F.lit("")))


def hashtag_texts() -> Column:
    """``entities.hashtags[*].text`` in order, repeats kept.

    Elements whose ``text`` is missing or not a string are skipped; a missing
    or null list gives an empty one.
    """
    def text_of(tag: Column) -> Column:
        raw = F.try_variant_get(tag, "$.text", "variant")
        return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(tag, "$.text", "string"))

    tags = F.try_variant_get("parsed", "$[0].entities.hashtags", "array<variant>")
    texts = F.filter(F.transform(tags, text_of), lambda text: text.isNotNull())
    return F.coalesce(texts, F.array().cast("array<string>"))


def created_at_time(created_at: Column) -> Column:
    """Parse ``'Mon Mar 02 12:00:01 +0000 2026'``; null when it does not fit.

    The weekday name carries no information and Spark's parser cannot read it,
    so it is cut off before parsing.
    """
    body = F.regexp_extract(created_at, r"^[A-Za-z]{3} (.+)$", 1)
    return F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy"))
