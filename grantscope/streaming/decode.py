"""Decoding messages into project records, tag rows and dead letters.

A message is valid when its value is JSON text of an object that satisfies the
record rules of batch ingest. Streamed text arrives already entity-decoded, so it is
not decoded again. All of this is stateless and works on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_URL_PREFIX
from grantscope.functions import variant as V
from grantscope.functions.dates import epoch_ms_to_date
from grantscope.operators import records as R
from grantscope.operators.tagging import tag_records

MESSAGE_KEYS = ["event_partition", "event_offset", "event_key", "event_time"]
DECODED_COLUMNS = [
    "event_partition", "event_offset", "event_key", "is_valid", "project_id", "title", "status", "lead_funder",
    "grant_category", "abstract_text", "tech_abstract_text", "potential_impact", "start_ms", "end_ms", "error",
]


def decode_messages(events: DataFrame) -> DataFrame:
    """Each message typed as a record, with ``is_valid``, ``error_type`` and ``error``."""
    parsed = V.with_parsed_json(events, "event_value", "record")
    checked = R.check_records(parsed, keep=MESSAGE_KEYS + ["event_value"])
    reason = F.col("reason")
    error_type = (
        F.when(F.col("event_value").isNull(), F.lit("null_value"))
        .when(F.col("record").isNull(), F.lit("invalid_json"))
        .when(reason == "record is not a JSON object", F.lit("not_object"))
        .when(reason.isNotNull(), F.lit("invalid_record"))
    )
    error = (
        F.when(F.col("event_value").isNull(), F.lit("message has no value"))
        .when(F.col("record").isNull(), F.lit("value is not valid JSON"))
        .otherwise(reason)
    )
    return checked.withColumn("error_type", error_type).withColumn("error", error).withColumn(
        "is_valid", F.col("error").isNull()
    )


def decoded_view(decoded: DataFrame) -> DataFrame:
    return decoded.select(*DECODED_COLUMNS)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Invalid messages keyed by their id (string or number), else ``unknown``."""
    member = V.field(F.col("record"), "id")
    kind = V.kind(member)
    text = F.try_variant_get(member, "$", "string")
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    whole = F.try_variant_get(member, "$", "decimal(38,0)")  # a double such as 1e20 written out
    digits = F.when(kind.isin("DOUBLE", "FLOAT") & (whole.cast("double") == F.try_variant_get(member, "$", "double")), whole.cast("string"))
    dl_key = F.when((kind == "STRING") & (text != ""), text).when(numeric, F.coalesce(digits, text)).otherwise(F.lit("unknown"))
    return decoded.where(~F.col("is_valid")).select(
        "event_partition", "event_offset", F.coalesce(dl_key, F.lit("unknown")).alias("dl_key"),
        F.col("event_value").alias("original"), "error_type", "error",
    )


def dead_letter_messages(letters: DataFrame) -> DataFrame:
    """Dead letters as JSON messages ``{original, error, error_type}`` keyed by ``dl_key``."""
    value = F.to_json(F.struct("original", "error", "error_type"), {"ignoreNullFields": "false"})
    return letters.select("event_partition", "event_offset", F.col("dl_key").alias("key"), value.alias("value"))


def read_letters(messages: DataFrame) -> DataFrame:
    """The dead letters that :func:`dead_letter_messages` wrote."""
    letter = F.from_json("value", "original string, error_type string, error string").alias("letter")
    rows = messages.select("event_partition", "event_offset", F.col("key").alias("dl_key"), letter)
    return rows.select("event_partition", "event_offset", "dl_key", "letter.*")


def message_tag_rows(decoded: DataFrame, keywords, url_prefix: str = DEFAULT_URL_PREFIX, ingested_at=None) -> DataFrame:
    """Tag rows of the valid messages (no funder condition), keeping the offsets.

    ``ingested_at`` defaults to the time of the micro-batch that processes the row.
    """
    valid = decoded.where(F.col("is_valid")).withColumns(
        {"start_date": epoch_ms_to_date(F.col("start_ms")), "end_date": epoch_ms_to_date(F.col("end_ms"))}
    )
    keep = ["event_partition", "event_offset", "project_id", "title", "status", "lead_funder", "grant_category", "start_date", "end_date"]
    tagged = tag_records(valid, keywords, keep)
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return tagged.select(
        *keep, "category", "keyword", "found_in",
        R.project_url(F.col("project_id"), url_prefix).alias("project_url"),
        stamp.alias("ingested_at"),
    )
