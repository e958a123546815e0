"""JSON text handling as Catalyst expressions (no Python in the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.schemas import CORRUPT_COLUMN

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def utf8_text(binary: Column) -> Column:
    """Bytes to text; every invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Permissive parse: a mistyped field is NULL and its siblings are kept.

    The schema must carry the corrupt-record column; it holds the input text
    whenever the text is malformed or a field had the wrong kind of value.
    """
    return F.from_json(text, schema, _PARSE_OPTIONS)


def is_malformed(text: Column, parsed: Column) -> Column:
    """True when non-empty text is not a well-formed message for the schema.

    The parser gives a NULL struct, not a corrupt-record text, for input that
    holds nothing but white space, so that case is flagged here as well.
    """
    empty = text.isNull() | (text == F.lit(""))
    bad = parsed.isNull() | parsed.getField(CORRUPT_COLUMN).isNotNull()
    return F.when(empty, F.lit(False)).otherwise(bad)


#: White space JSON allows between tokens.
JSON_WHITE = " \t\r\n"


def ends_like_object(text: Column) -> Column:
    """True when the text's last non-blank character closes an object.

    Spark's JSON reader stops after the first value, so text such as
    ``{...} trailing`` would otherwise pass for an object.
    """
    return F.endswith(F.rtrim(text, F.lit(JSON_WHITE)), F.lit("}"))


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing behind it.

    As an array's only element it gives length one, and as a member's value
    it leaves the object around it well formed; glued values and stray
    closing brackets fail at least one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(alone & whole, F.lit(False))


def is_unglued(text: Column) -> Column:
    """``ends_like_object`` and nothing else behind the first object.

    The strict look at the whole text runs only where a closing brace is
    followed by what cannot follow it within an object, or two braces end
    the text.
    """
    suspicious = text.rlike(r"\}\s*([^\s,\]}]|,\s*[\]}]|\}\s*$)")
    return F.when(~ends_like_object(text), F.lit(False)).when(suspicious, is_one_value(text)).otherwise(F.lit(True))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (never NULL).

    Listing the top-level keys walks the document without building values;
    it gives NULL for malformed text and for any value that is not an object.
    """
    return F.coalesce(F.json_object_keys(text).isNotNull() & ends_like_object(text) & is_one_value(text), F.lit(False))
