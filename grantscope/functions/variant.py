"""Type tests on untyped JSON held as VARIANT.

Landed pages and stream messages are parsed once with ``try_parse_json``; record
rules are then checked field by field on the VARIANT value, all inside the JVM.
``schema_of_variant`` names a value's JSON type: ``STRING``, ``BIGINT``,
``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<...>`` or
``ARRAY<...>``; a missing key gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_END = "end of text"


def with_parsed_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the text column ``text`` parsed once into VARIANT (NULL if invalid).

    The parse is the output of a one-element generator, so the optimizer cannot push
    later filters below it and inline the parse into every check of the document;
    each body is parsed exactly once. The parser ignores what follows the first value, so
    the text is parsed as the first element of a list whose second element marks its end.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END}"]')))
    alone = F.transform(F.array(whole), lambda pair: F.when(_is_alone(pair), F.variant_get(pair, "$[0]", "variant")))
    return df.select("*", F.explode_outer(alone).alias(name))


def _is_alone(pair: Column) -> Column:
    """Whether exactly one value stands before the end mark."""
    return (F.try_variant_get(pair, "$[1]", "string") == _END) & F.variant_get(pair, "$[2]", "variant").isNull()


def field(value: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as VARIANT; SQL NULL when absent."""
    return F.variant_get(value, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON type name of a VARIANT value (NULL for SQL NULL)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_absent_or_null(value: Column) -> Column:
    """True for a missing member or a JSON null."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def string_value(value: Column) -> Column:
    """The text of a JSON string, NULL for anything else."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def integer_value(value: Column, allow_bool: bool = True) -> Column:
    """The integer a JSON value stands for, or NULL when it is not integer-valued.

    Integers, numbers without a fraction and strings holding an integer count;
    booleans count as 1 and 0 when ``allow_bool``.
    """
    k = kind(value)
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    whole_number = (k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")) & (as_double == as_long.cast("double"))
    integer_text = (k == "STRING") & F.trim(F.try_variant_get(value, "$", "string")).rlike(_INTEGER_TEXT)
    ok = k.isin(*_INT_KINDS) | whole_number | integer_text
    if allow_bool:
        ok = ok | (k == "BOOLEAN")
    return F.when(F.coalesce(ok, F.lit(False)), as_long)


def is_integer_like(value: Column, allow_bool: bool = True) -> Column:
    return integer_value(value, allow_bool).isNotNull()


def is_falsy(value: Column) -> Column:
    """Python truthiness of a JSON value: null, false, 0, "", [] and {} are empty."""
    k = kind(value)
    return F.coalesce(
        k.isNull()
        | (k == "VOID")
        | ((k == "BOOLEAN") & ~F.try_variant_get(value, "$", "boolean"))
        | ((k.isin(*_INT_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"))
           & (F.try_variant_get(value, "$", "double") == 0))
        | ((k == "STRING") & (F.try_variant_get(value, "$", "string") == ""))
        | (k == "OBJECT<>")
        | (k.startswith("ARRAY") & (F.size(F.try_variant_get(value, "$", "array<variant>")) == 0)),
        F.lit(False),
    )


def as_array(value: Column) -> Column:
    """The elements of a JSON list as ``array<variant>``; NULL when not a list."""
    return F.try_variant_get(value, "$", "array<variant>")
