"""JSON path access over Spark's VARIANT type.

A record is parsed once with ``try_parse_json``; paths are then read with ``variant_get``.
Unlike ``from_json`` or ``get_json_object``, a variant tells a missing key (SQL null) from an
explicit JSON null (a variant null), which the acceptance rules of the feeds depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_INTEGER_TEXT = r"^-?[0-9]+$"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_ISO_EXTENDED = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?=" + _ZONE + r"$))?)"
)
_ISO_BASIC = r"^([0-9]{4})([0-9]{2})([0-9]{2})(?:(T[0-9]{2})([0-9]{2})(?:([0-9]{2}(?:\.[0-9]+)?))?" + _ZONE + r")?$"
_END = "end of text"
#: Text beyond this many characters may exceed what the parser takes, so that a failure to
#: parse it doesn't show that it is malformed.
MAX_PARSED = 16_000_000


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; unparseable text gives null.

    The text is parsed as the first element of an array with a known second one, because Spark's
    parser ignores whatever follows a complete value. Text too long for the parser raises an
    error instead of passing for malformed.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    closed = (F.try_variant_get(both, "$[1]", "string") == F.lit(_END)) & (
        F.size(F.try_variant_get(both, "$", "array<variant>")) == 2
    )
    too_long = F.raise_error(F.concat(
        F.lit("JSON text too long to parse: "), F.length(text).cast("string"), F.lit(" characters starting "),
        F.substring(text, 1, 100),
    )).cast("variant")
    return F.when(closed, F.variant_get(both, "$[0]", "variant")).when(
        both.isNull() & (F.length(text) > MAX_PARSED), too_long
    )


def is_object_text(text: Column) -> Column:
    """True when the text starts, after white space, with ``{`` (a JSON object if it parses)."""
    return F.regexp_like(text, F.lit(r"^\s*\{"))


def node(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL null when the path is absent, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def present(n: Column) -> Column:
    return n.isNotNull()


def is_json_null(n: Column) -> Column:
    """True for an explicit JSON null (false when absent)."""
    return F.coalesce(F.is_variant_null(n), F.lit(False))


def json_type(n: Column) -> Column:
    return F.schema_of_variant(n)


def as_string(n: Column) -> Column:
    """The value as text: strings as they are, numbers in their JSON form."""
    return F.try_variant_get(n, "$", "string")


def integer_ok(n: Column, target: str = "bigint", allow_text: bool = False) -> Column:
    """True when the node is a JSON integer that fits ``target`` (or, with ``allow_text``,
    integer text such as ``"2"``). Only meaningful for a present, non-null node."""
    t = json_type(n)
    fits = F.try_variant_get(n, "$", target).isNotNull()
    integral = t.isin(_INTEGRAL_TYPES)
    if allow_text:
        integral = integral | ((t == "STRING") & F.regexp_like(as_string(n), F.lit(_INTEGER_TEXT)))
    return integral & fits


def integer_value(n: Column, target: str = "bigint") -> Column:
    """The integer value (integer text converted); null for JSON null."""
    return F.try_variant_get(n, "$", target)


def value_ok(n: Column, check: Column) -> Column:
    """A present field is acceptable when it is an explicit null or passes ``check``."""
    return is_json_null(n) | F.coalesce(check, F.lit(False))


def iso_wall_clock(text: Column) -> Column:
    """Kick-off wall-clock time of an ISO 8601 date or date-time, any UTC offset dropped.

    Takes the extended form (``2024-09-20T19:00:00+01:00``) and the basic one
    (``20240920T190000Z``); a date alone is midnight. Null when the text is neither or names an
    impossible date or time.
    """
    basic = F.regexp_replace(text, _ISO_BASIC, "$1-$2-$3$4:$5:$6")
    # absent parts leave their separators behind
    extended = F.when(
        F.regexp_like(text, F.lit(_ISO_BASIC)), F.regexp_replace(basic, ":+$", "")
    ).otherwise(text)
    whole = F.regexp_like(extended, F.lit(_ISO_EXTENDED + _ZONE + "$")) & (
        F.contains(extended, F.lit("T")) | (F.length(extended) == 10)
    )
    return F.when(whole, F.regexp_extract(extended, _ISO_EXTENDED, 1).try_cast("timestamp_ntz"))


def name_ok(n: Column, max_len: int = 255) -> Column:
    """A name fits when it is a JSON string of at most ``max_len`` characters."""
    return (json_type(n) == "STRING") & (F.length(as_string(n)) <= max_len)
