"""Project records: validation, entity decoding, fund dates and wide rows.

A record is valid when it is a JSON object whose ``id`` and ``title`` are strings,
whose optional text fields are absent, null or strings, whose ``created``, ``start``
and ``end`` are absent, null or integer-valued, and - when a date is missing and
``links`` is not empty - whose ``links`` is an object holding a list of objects.
Unknown keys are ignored. Invalid records are kept apart with a reason so one bad
record never costs the rest of its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.functions import variant as V
from grantscope.functions.dates import epoch_ms_to_date, timestamp_lit
from grantscope.functions.text import decode_entities

# Optional text members of a record and their column names.
TEXT_MEMBERS = [
    ("status", "status"),
    ("leadFunder", "lead_funder"),
    ("grantCategory", "grant_category"),
    ("leadOrganisationDepartment", "department"),
    ("abstractText", "abstract_text"),
    ("techAbstractText", "tech_abstract_text"),
    ("potentialImpact", "potential_impact"),
    ("href", "href"),
]
# Optional integer members (epoch milliseconds) and their column names.
INTEGER_MEMBERS = [("created", "created"), ("start", "start_ms"), ("end", "end_ms")]
# Text that is entity-decoded before use.
DECODED_COLUMNS = ["title", "abstract_text", "tech_abstract_text", "potential_impact"]

VALIDATED_COLUMNS = [
    "file_path", "position", "project_id", "title", "status", "lead_funder", "grant_category",
    "department", "abstract_text", "tech_abstract_text", "potential_impact", "href", "created",
    "start_ms", "end_ms",
]
REJECTED_COLUMNS = ["file_path", "page_num", "position", "record", "reason"]
PROJECT_ROW_COLUMNS = [
    "project_id", "title", "status", "lead_funder", "grant_category", "department", "start_date",
    "end_date", "project_url", "ingested_at",
]


def _required_string_error(rec: Column, name: str) -> Column:
    member = V.field(rec, name)
    return F.when(
        V.is_absent_or_null(member),
        F.when(member.isNull() & ~V.is_object(rec), F.lit("record is not a JSON object")).otherwise(
            F.lit(f"{name} is missing")
        ),
    ).when(~V.is_string(member), F.lit(f"{name} is not a string"))


def _links_error(rec: Column) -> Column:
    links = V.field(rec, "links")
    link = V.field(links, "link")
    link_list = V.as_array(link)
    date_missing = V.is_absent_or_null(V.field(rec, "start")) | V.is_absent_or_null(V.field(rec, "end"))
    bad_list = link.isNotNull() & (
        link_list.isNull() | F.exists(link_list, lambda x: ~V.is_object(x))
    )
    bad = date_missing & ~V.is_falsy(links) & (~V.is_object(links) | bad_list)
    return F.when(bad, F.lit("links is not an object holding a list of objects"))


def record_error(rec: Column) -> Column:
    """The first rule a record breaks, or NULL when it is valid."""
    checks = [_required_string_error(rec, "id"), _required_string_error(rec, "title")]
    for member, _ in TEXT_MEMBERS:
        m = V.field(rec, member)
        checks.append(F.when(~V.is_absent_or_null(m) & ~V.is_string(m), F.lit(f"{member} is not a string")))
    for member, _ in INTEGER_MEMBERS:
        m = V.field(rec, member)
        checks.append(F.when(~V.is_absent_or_null(m) & ~V.is_integer_like(m), F.lit(f"{member} is not an integer")))
    checks.append(_links_error(rec))
    return F.coalesce(*checks)


def _first_fund_link(rec: Column) -> Column:
    links = F.try_variant_get(rec, "$.links.link", "array<variant>")
    fund = F.filter(links, lambda link: V.string_value(V.field(link, "rel")) == "FUND")
    return F.try_element_at(fund, F.lit(1))


def _resolved_ms(rec: Column, member: str) -> Column:
    top = V.field(rec, member)
    from_link = V.integer_value(V.field(_first_fund_link(rec), member))
    return F.when(V.is_absent_or_null(top), from_link).otherwise(V.integer_value(top))


def check_records(elements: DataFrame, keep=("file_path", "page_num", "position")) -> DataFrame:
    """Type each exploded element and mark it valid or not.

    Input columns ``file_path, page_num, position, record`` (VARIANT). Adds
    ``is_valid``, ``reason``, the typed members of :data:`VALIDATED_COLUMNS` and the
    fund-resolved ``fund_start_ms``/``fund_end_ms`` (NULL for invalid records).
    """
    rec = F.col("record")
    with_reason = elements.withColumn("reason", record_error(rec)).withColumn(
        "is_valid", F.col("reason").isNull()
    )
    ok = F.col("is_valid")
    typed = [
        F.when(ok, V.string_value(V.field(rec, "id"))).alias("project_id"),
        F.when(ok, V.string_value(V.field(rec, "title"))).alias("title"),
    ]
    typed += [F.when(ok, V.string_value(V.field(rec, m))).alias(c) for m, c in TEXT_MEMBERS]
    typed += [F.when(ok, V.integer_value(V.field(rec, m))).alias(c) for m, c in INTEGER_MEMBERS]
    typed += [
        F.when(ok, _resolved_ms(rec, "start")).alias("fund_start_ms"),
        F.when(ok, _resolved_ms(rec, "end")).alias("fund_end_ms"),
    ]
    return with_reason.select(*keep, "record", "is_valid", "reason", *typed)


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("is_valid")).drop("record", "reason", "is_valid")


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("is_valid")).select(
        "file_path", "page_num", "position", F.to_json("record").alias("record"), "reason"
    )


def with_fund_dates(records: DataFrame) -> DataFrame:
    """Add the UTC ``start_date``/``end_date`` of the fund-resolved milliseconds."""
    return records.withColumn("start_date", epoch_ms_to_date(F.col("fund_start_ms"))).withColumn(
        "end_date", epoch_ms_to_date(F.col("fund_end_ms"))
    )


def decode_text(records: DataFrame, columns=DECODED_COLUMNS) -> DataFrame:
    """Decode HTML character references once in the title and the searched text.

    Only values holding an ``&`` can contain a reference, so only those cross into
    Python; every other value is passed to the UDF as NULL and kept as it is.
    """
    def decoded(c: str) -> Column:
        text = F.col(c)
        return F.coalesce(decode_entities(F.when(text.contains("&"), text)), text)

    return records.withColumns({c: decoded(c) for c in columns})


def funder_filter(records: DataFrame, funder: str = DEFAULT_FUNDER) -> DataFrame:
    """Records of one lead funder, compared exactly; NULL funders never match."""
    return records.where(F.col("lead_funder") == F.lit(funder))


def project_url(project_id: Column, prefix: str = DEFAULT_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), project_id)


def project_rows(
    records: DataFrame, ingested_at, url_prefix: str = DEFAULT_URL_PREFIX, keep=("file_path", "position")
) -> DataFrame:
    """Shape decoded, dated records into the wide project row of the raw table."""
    return records.select(
        *keep,
        "project_id",
        "title",
        "status",
        "lead_funder",
        "grant_category",
        "department",
        "start_date",
        "end_date",
        project_url(F.col("project_id"), url_prefix).alias("project_url"),
        timestamp_lit(ingested_at).alias("ingested_at"),
    )
