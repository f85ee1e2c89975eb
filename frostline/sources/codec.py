"""Decode JSON payloads into typed columns and encode rows as JSON.

Decoding is permissive. Unknown fields are dropped. A missing, null or mistyped field becomes null without
affecting the others. A payload that is not a JSON object decodes to all nulls.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import evaluate_once
from frostline.functions.geo import location_columns
from frostline.functions.times import parse_time
from frostline.sources.formats import MessageFormat

_PARSE_ERROR_COLUMN = "_fault"


def parse_payloads(messages_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Parse the binary or string ``payload`` column, distinguishing type mismatches from malformed JSON.

    Adds two structs. ``fields`` holds the typed values under their JSON names and is null unless the payload is a
    JSON object. ``texts`` holds the same fields as raw strings and is null unless the object has a mistyped
    field.

    Spark's parser returns partial results for both type mismatches and malformed JSON. Parsing again with an
    all-string schema distinguishes the two, and only runs for payloads that failed the first parse.
    """
    raw_fields = _from_json(
        dict.fromkeys(message_format.fields, "STRING"), message_format.non_finite
    )
    is_object = F.isnull(f"texts.{_PARSE_ERROR_COLUMN}")
    return (
        messages_df.withColumn(
            "fields", _from_json(message_format.fields, message_format.non_finite)
        )
        .withColumn(
            "texts", F.when(F.isnotnull(f"fields.{_PARSE_ERROR_COLUMN}"), raw_fields)
        )
        .withColumn("fields", evaluate_once(F.when(is_object, F.col("fields"))))
        .withColumn("texts", F.when(is_object, F.col("texts")))
    )


def expand_fields(parsed_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Flatten the output of ``parse_payloads`` into the columns described in ``decode_json``."""
    columns = {
        column: F.col(f"fields.{name}")
        for name, column in message_format.columns.items()
    }
    df = parsed_df.withColumns(columns).drop("fields", "texts")
    if "location" in columns:
        df = df.withColumns(location_columns())
    return with_event_timestamp(df, message_format) if "event_time" in columns else df


def decode_json(messages_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Replace ``payload`` with one column per field, plus ``ts`` and location coordinates where applicable."""
    return expand_fields(
        parse_payloads(messages_df, message_format), message_format
    ).drop("payload")


def encode_json(df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Serialize rows to a JSON ``payload``, omitting null fields. Keep ``message_id`` and, if present, ``slot``."""
    fields = [
        F.col(column).alias(name) for name, column in message_format.columns.items()
    ]
    id_columns = ["message_id", "slot"] if "slot" in df.columns else ["message_id"]
    return df.select(
        *id_columns,
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("payload"),
    )


def with_event_timestamp(df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Parse the ``event_time`` string into a ``ts`` column, which is null if the value is invalid for the format."""
    return df.withColumn("ts", parse_time("event_time", message_format.time_separator))


def _from_json(fields: Mapping[str, str], allow_non_finite: bool) -> Column:
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in {**fields, _PARSE_ERROR_COLUMN: "STRING"}.items()
    )
    options = {
        "columnNameOfCorruptRecord": _PARSE_ERROR_COLUMN,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    return F.from_json(F.col("payload").cast("string"), schema, options)
