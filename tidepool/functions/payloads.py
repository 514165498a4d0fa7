"""Column expressions for message payloads: bytes to text, JSON, event times.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.  JSON is parsed once into a
VARIANT value and fields are read from it; a malformed payload yields NULL
instead of failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer number.
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Payload times are `yyyy-MM-dd HH:mm:ss` or ISO-8601 with an optional offset.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Bytes decoded as UTF-8 text; NULL when absent or not valid UTF-8.

    No character is replaced or normalised, so re-encoding the text gives the
    original bytes back.
    """
    text = _col(c).cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Stands behind the text in the array that is parsed, to see where the text ended.
END_OF_TEXT = "end-of-payload:5d1f3a"


def parse_json_object(text) -> Column:
    """VARIANT of a JSON object; NULL for malformed JSON or any other value.

    An object that repeats a key is one (see ``session.use_utc``), and its last value holds.

    The JSON parser stops at the end of the first value, so the text is parsed
    as the first element of an array with a known second one; anything after
    the object puts the array out of shape.
    """
    t = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{END_OF_TEXT}"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == END_OF_TEXT
    return F.when(t.rlike(r"^\s*\{") & whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_json_object(df: DataFrame, name: str, text) -> DataFrame:
    """Add the parsed JSON object as column ``name``, parsed once per row.

    The value comes out of a generator, which filters on it cannot cross, so
    the optimizer never copies the parsing into them.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_json_object(text).alias(name)))))


def variant_type(v, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``NULL``...)."""
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))


def json_string(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(variant_type(v, path) == "STRING", F.try_variant_get(_col(v), path, "string"))


def json_text(v, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, other values as JSON."""
    sub = F.try_variant_get(_col(v), path, "variant")
    return F.when(
        F.schema_of_variant(sub) == "STRING", F.try_variant_get(_col(v), path, "string")
    ).when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def json_integer(v, path: str, type_name: str = "bigint") -> Column:
    """The value at ``path`` when it is a JSON integer number that fits ``type_name``."""
    return F.when(
        variant_type(v, path).isin(*INTEGER_VARIANT_TYPES),
        F.try_variant_get(_col(v), path, type_name),
    )


def integer_text(s) -> Column:
    """Text holding a decimal integer, as BIGINT; NULL for anything else."""
    t = _col(s)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_event_time(text) -> Column:
    """Payload time text as an instant: UTC unless the text carries an offset."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), F.try_to_timestamp(t))


def typed_fields(v, schema: str) -> dict:
    """Fields of a declared payload schema read from a JSON object variant, with strict types.

    STRING fields must be JSON strings, integer fields JSON integers that fit,
    TIMESTAMP fields time text (UTC unless it carries an offset).  Anything
    else gives NULL for that field.
    """
    from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, TimestampType
    from pyspark.sql.types import _parse_datatype_string

    out = {}
    for field in _parse_datatype_string(schema).fields:
        path = f"$.{field.name}"
        if isinstance(field.dataType, StringType):
            out[field.name] = json_string(v, path)
        elif isinstance(field.dataType, (ByteType, ShortType, IntegerType, LongType)):
            out[field.name] = json_integer(v, path, field.dataType.simpleString())
        elif isinstance(field.dataType, TimestampType):
            out[field.name] = parse_event_time(json_string(v, path))
        else:
            out[field.name] = F.try_variant_get(_col(v), path, field.dataType.simpleString())
    return out


def header_value(headers, name: str) -> Column:
    """Text of the first header called ``name``; NULL if absent."""
    hit = F.filter(_col(headers), lambda h: h["key"] == F.lit(name))
    return utf8_text(F.get(hit, 0)["value"])


def attributes(headers) -> Column:
    """Message headers as a map of name to text (the attribute view of a bus message)."""
    h = _col(headers)
    pairs = F.transform(h, lambda x: F.struct(x["key"].alias("key"), utf8_text(x["value"]).alias("value")))
    return F.when(h.isNotNull(), F.map_from_entries(pairs))
