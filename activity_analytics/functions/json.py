"""Typed access to JSON text through Spark's VARIANT type.

Event fields are stored as JSON text.  ``try_parse_json`` turns text into a
VARIANT once, on the JVM, and the helpers below read members out of it.  A
VARIANT keeps the distinction the event rules depend on: a missing key reads
as SQL NULL while a JSON ``null`` reads as a VOID variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_SCHEMAS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column | str) -> Column:
    """VARIANT of JSON text; NULL when the text is not JSON."""
    return F.try_parse_json(text)


def member(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT: SQL NULL if absent, VOID if JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_present(v: Column, path: str) -> Column:
    return member(v, path).isNotNull()


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (cheap: casts to an empty struct)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_object_at(v: Column, path: str) -> Column:
    """True when there is a JSON object at ``path``; unlike ``member``, this doesn't copy the value."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "VOID", F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``; NULL when absent, null, or not a string."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def bool_at(v: Column, path: str) -> Column:
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "BOOLEAN", F.try_variant_get(m, "$", "boolean"))


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return s.isin(*_INTEGER_SCHEMAS, "FLOAT", "DOUBLE") | s.startswith("DECIMAL")


def number_at(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; NULL when absent or not a number."""
    m = member(v, path)
    return F.when(is_number(m), F.try_variant_get(m, "$", "double"))


def exact_number_at(v: Column, path: str) -> Column:
    """The number at ``path`` as text in one normal form, so equal numbers are equal texts; NULL when absent or not a number.

    A double would merge integers above 2**53, so only numbers written with an exponent, or longer than a decimal, go through one.
    """
    m = member(v, path)
    decimal = F.when(F.schema_of_variant(m).startswith("DECIMAL"), F.to_json(m))
    trimmed = F.regexp_replace(F.regexp_replace(decimal, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
    double = number_at(v, path)
    whole = F.when(double == F.rint(double), double.try_cast("decimal(38,0)")).cast("string")
    return F.coalesce(long_at(v, path).cast("string"), trimmed, whole, double.cast("string"))


def long_at(v: Column, path: str) -> Column:
    """An integer at ``path`` that fits a bigint; NULL for anything else."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m).isin(*_INTEGER_SCHEMAS), F.try_variant_get(m, "$", "bigint"))


def array_at(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def object_text_or_empty(v: Column) -> Column:
    """JSON text when the value is an object, else ``'{}'`` (absent, null, scalar, array)."""
    return F.when(is_object(v), F.to_json(v)).otherwise(F.lit("{}"))


def object_text_at(v: Column, path: str) -> Column:
    """The same for the value at ``path``, which is written as text where it stands."""
    return F.when(is_object_at(v, path), F.try_variant_get(v, path, "string")).otherwise(F.lit("{}"))


def is_unremarkable(v: Column) -> Column:
    """True for values a loader replaces silently: absent, null, false, 0, "" and []."""
    s = F.schema_of_variant(v)
    j = F.to_json(v)
    return (
        v.isNull()
        | (s == "VOID")
        | ((s == "BOOLEAN") & (j == "false"))
        | (is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
        | ((s == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (s.startswith("ARRAY") & (F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)) == 0))
    )


def strict_parse(text: Column) -> tuple[Column, Column]:
    """Validate that ``text`` is exactly one JSON value and parse it.

    ``try_parse_json`` accepts trailing text after a complete value, so the
    text is wrapped as ``[text,<64-bit hash of text>]``: only a text that is
    one complete value leaves its own hash as the array's second element.
    Raw control characters inside strings and ``NaN`` are rejected by the
    parser.  Returns ``(valid, variant)``; the variant is NULL when invalid.
    """
    digest = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    valid = F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == digest, F.lit(False))
    value = F.when(valid, F.try_variant_get(wrapped, "$[0]", "variant"))
    return valid, value


def with_strict_parse(df: DataFrame, text: str, valid: str, value: str) -> DataFrame:
    """``df`` plus ``valid`` and ``value`` columns from ``strict_parse`` of column ``text``.

    The wrapped text is parsed once, into its own column, before the
    validity test and the value read from it; written as one expression the
    parse would be repeated in the test and in the branch that reads it.
    """
    digest = F.xxhash64(F.col(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), digest.cast("string"), F.lit("]")))
    out = df.withColumn("_wrapped", wrapped).withColumn("_digest", digest)
    out = out.withColumn(
        valid, F.coalesce(F.try_variant_get("_wrapped", "$[1]", "bigint") == F.col("_digest"), F.lit(False))
    )
    out = out.withColumn(value, F.when(F.col(valid), F.try_variant_get("_wrapped", "$[0]", "variant")))
    return out.drop("_wrapped", "_digest")


def first_char(text: Column) -> Column:
    """First non-blank character of JSON text; for valid JSON it names the value's kind."""
    return F.substring(F.ltrim(text, F.lit(" \t\n\x0b\f\r")), 1, 1)
