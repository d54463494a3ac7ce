"""Payload decoding and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text for dashboards must keep NULL fields as null rather than
# dropping them, which is what to_json does by default.
JSON_OPTIONS = {"ignoreNullFields": "false"}

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def bytes_to_string(col: Column | str) -> Column:
    """Decode a binary payload as UTF-8 text."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


# A member's name outside of other strings (there its quote is escaped), and its values.
STRING = r'"(?:[^"\\]|\\.)*+"'
NUMBER = r"(-?[0-9][0-9.eE+-]*)"


def _member(names: list[str]) -> str:
    return rf'(?<!\\)"({"|".join(names)})"\s*:\s*'


def json_parse(col: Column | str, schema: T.StructType) -> Column:
    """Permissive typed parse of one JSON object per value.

    Field names match exactly; unknown fields are ignored and missing ones
    are NULL. A JSON string in a double field makes only that field NULL, even
    "NaN"; a bare NaN gives NaN. A number in a string field gives its text as
    written. Malformed JSON, text after the object or a NULL value gives NULLs.
    """
    text = F.col(col) if isinstance(col, str) else col
    doubles = [f.name for f in schema if isinstance(f.dataType, T.DoubleType)]
    strings = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    typed = text
    if doubles:
        typed = F.regexp_replace(typed, _member(doubles) + STRING, '"$1":null')
    if strings:
        typed = F.regexp_replace(typed, _member(strings) + NUMBER, '"$1":"$2"')
    # As the only element of an array, an object must not be followed by anything.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.from_json(F.when(alone & text.rlike(r"\}\s*$"), typed), schema)


def is_json_object(text: Column) -> Column:
    """True where the text is exactly one well-formed JSON object; a bare NaN is allowed."""
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"}
    )
    return F.is_valid_utf8(text) & text.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(listed) == 1)


def null_if_nan(col: Column) -> Column:
    """NULL where a double is NaN, else the value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def timestamp_text(col: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(col, TIMESTAMP_TEXT)


def id_text(col: Column | str) -> Column:
    """Render an identifier typed double as text, never in scientific form.

    Integral values print as their digits followed by ``.0`` (``50000240.0``);
    other values print as Spark renders a double. NaN becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    integral = (F.abs(c) < F.lit(1e18)) & (c == F.floor(c))
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
        .when(integral, F.concat(c.cast("long").cast("string"), F.lit(".0")))
        .otherwise(c.cast("string"))
    )


def json_encode(col: Column) -> Column:
    """Serialise a struct, or an array of structs, keeping NULL fields."""
    return F.to_json(col, JSON_OPTIONS)


def encode_record(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row over ``columns`` (default: all), NaN as null."""
    names = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for n in names:
        c = F.col(n)
        if isinstance(fields[n], (T.DoubleType, T.FloatType)):
            c = null_if_nan(c)
        parts.append(c.alias(n))
    return json_encode(F.struct(*parts))
