"""Strict JSON checks and lenient field conversions, all as JVM-side column expressions.

Messages are parsed with every field read as text first; each field is then
converted on its own.  A field that does not convert becomes NULL instead of
failing the record or the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_record"

# Parser options for standard JSON: double quotes only, no NaN/Infinity, no
# leading zeros, no comments; unparseable text lands in the corrupt-record field.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Text accepted as an event time: ISO-8601 with 'T' or a space, optional
# fraction, optional 'Z' or +hh:mm offset (no zone means UTC).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
# The same for messages: 'T' needs a zone, a space excludes one.
STRICT_TIMESTAMP_TEXT = (r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
                         r"| \d{2}:\d{2}:\d{2}(\.\d{1,9})?)\z")
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
BLANK_TEXT = r"^\s*$"
# JSON numbers that Spark's reader would write in another notation when asked for text: 1e2, 1.50, -0.
RESTATED_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:(?:\.[0-9]++)(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|-0"


def text_fields_schema(fields: tuple[str, ...] | list[str]) -> str:
    """DDL of an all-text struct over ``fields`` plus the corrupt-record field."""
    cols = ", ".join(f"`{name}` STRING" for name in fields)
    return f"{cols}, `{CORRUPT_FIELD}` STRING"


def parse_text_fields(value: Column, fields: tuple[str, ...] | list[str], exact: tuple[str, ...] | list[str] = ()) -> Column:
    """Parse a JSON object, reading each named field as text.

    A JSON string gives its decoded text, any other JSON value its literal text,
    and a JSON null gives NULL.  Numbers keep their notation only in the fields
    named in ``exact``; elsewhere ``1e2`` may read ``100.0``.  Input that is not a strict JSON object sets
    the corrupt-record field.  Field names match exactly, case included.
    """
    if exact:
        # Valid numbers are put in quotes, which keeps their notation.
        number = rf'("(?:{"|".join(exact)})"\s*+:\s*+)({RESTATED_NUMBER})(?=\s*+[,}}])'
        value = F.regexp_replace(value, number, '$1"$2"')
    return F.from_json(value, text_fields_schema(fields), STRICT_JSON_OPTIONS)


def is_single_json_text(value: Column) -> Column:
    """True when ``value`` is exactly one JSON value with only white space around it.

    Wrapping the text in brackets turns trailing content (a second value, stray
    characters) into a second array element or a syntax error.  Text after the
    array's end goes unread, so a value that closes the bracket itself is told by
    a second wrapping, in which one more element must follow it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == F.lit(1)
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == F.lit(2)
    return F.coalesce(alone & followed, F.lit(False))


def is_strict_json(value: Column) -> Column:
    """True when ``value`` is one valid standard JSON value of any kind."""
    wrapped = F.from_json(
        F.concat(F.lit('{"v":'), value, F.lit("}")), f"v STRING, `{CORRUPT_FIELD}` STRING",
        STRICT_JSON_OPTIONS,
    )
    return F.coalesce(wrapped[CORRUPT_FIELD].isNull() & is_single_json_text(value), F.lit(False))


def is_blank(value: Column) -> Column:
    """NULL, empty or white-space-only text."""
    return value.isNull() | value.rlike(BLANK_TEXT)


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Numeric text rounded half up to ``scale`` digits; NULL if not numeric or out of range."""
    wide = text.try_cast("decimal(38,18)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def to_long(text: Column) -> Column:
    """Integral text as a long; NULL otherwise."""
    return text.try_cast("bigint")


def to_event_time(text: Column, pattern: str = TIMESTAMP_TEXT) -> Column:
    """Timestamp text as a UTC instant truncated to milliseconds; NULL if not a timestamp.

    Accepts ISO-8601 with 'Z' or an offset, and ``yyyy-MM-dd HH:mm:ss[.fff]``,
    which is read as UTC whatever the session zone.  ``pattern`` narrows the notations.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    return F.when(text.rlike(pattern), F.date_trunc("millisecond", instant))
