"""Weather document expressions: strict JSON field access and labels.

A poll body is parsed once into a VARIANT. Field access then checks the JSON
type of each value exactly, so a number sent as a quoted string, a float where
an integer belongs, or a non-string condition reads as null instead of being
coerced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewx.functions.timecols import epoch_seconds_to_local_ntz

# Condition to category labels; any other condition, null included, is the default.
WEATHER_CATEGORY_LABELS = {
    "Clear": "Clair",
    "Clouds": "Nuageux",
    "Rain": "Pluvieux",
    "Drizzle": "Pluvieux",
}
WEATHER_CATEGORY_DEFAULT = "Orageux"

# Epoch seconds Spark can represent as a timestamp (years 0001 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

# The fields of a poll document that jobs read, each with the JSON type that the document gives it.
POLL_FIELDS = ("main struct<temp: variant, humidity: variant>, wind struct<speed: variant>, "
               "weather array<struct<main: variant>>, dt variant")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_first_document(body) -> Column:
    """VARIANT of the first JSON document in ``body``; null if it is incomplete.

    Later documents in the same text are ignored, which is how a multi-line
    JSON file reader treats a file holding more than one document. Of a key
    that a document repeats, the last value holds; such a document keeps only the fields of ``POLL_FIELDS``.
    """
    return F.coalesce(F.try_parse_json(_col(body)), F.to_variant_object(F.from_json(_col(body), POLL_FIELDS)))


def json_type(doc, path: str) -> Column:
    """Type name of the JSON value at ``path`` (``BIGINT``, ``STRING``, ...); null if absent."""
    return F.schema_of_variant(F.try_variant_get(_col(doc), path, "variant"))


def json_number(doc, path: str) -> Column:
    """The JSON number at ``path`` as a double; null when missing or not a number."""
    t = json_type(doc, path)
    is_number = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(_col(doc), path, "double"))


def json_integer(doc, path: str, spark_type: str = "bigint") -> Column:
    """The JSON integer at ``path``; null when missing, fractional or not a number."""
    return F.when(json_type(doc, path).isin(*_INTEGER_TYPES),
                  F.try_variant_get(_col(doc), path, spark_type))


def json_string(doc, path: str) -> Column:
    """The JSON string at ``path``; null when missing or of another type."""
    return F.when(json_type(doc, path) == "STRING", F.try_variant_get(_col(doc), path, "string"))


def parse_in_list(body) -> Column:
    """VARIANT list of the documents in ``body``, parsed between added brackets; null if they don't parse."""
    return F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]")))


def parses_as_field(body) -> Column:
    """Whether ``body`` parses as the value of an added object's field."""
    return F.try_parse_json(F.concat(F.lit('{"":'), _col(body), F.lit("}"))).isNotNull()


def is_single_json_object(in_list, as_field) -> Column:
    """True when a text, ignoring surrounding white space, is exactly one JSON object.

    Takes ``parse_in_list`` and ``parses_as_field`` of the text. A stray closing bracket could end the
    added list early, and a stray brace the added object, but no text can end both.
    """
    first, second = json_type(in_list, "$[0]"), json_type(in_list, "$[1]")
    return F.coalesce(first.startswith("OBJECT") & second.isNull() & _col(as_field), F.lit(False))


def epoch_to_instant(seconds) -> Column:
    """``TIMESTAMP`` instant for epoch seconds; null outside the representable range."""
    s = _col(seconds)
    return F.when(s.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(s))


def weather_category(condition, labels: Mapping[str, str] = WEATHER_CATEGORY_LABELS,
                     default: str = WEATHER_CATEGORY_DEFAULT) -> Column:
    """Category of a condition; exact, case-sensitive match, anything else ``default``."""
    cond = _col(condition)
    expr = None
    for key, label in labels.items():
        expr = F.when(cond == key, label) if expr is None else expr.when(cond == key, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def observation_fields(doc) -> dict[str, Column]:
    """Measures of a parsed poll document, keyed by weather column name."""
    return {
        "temperature": json_number(doc, "$.main.temp"),
        "humidity": json_integer(doc, "$.main.humidity", "int"),
        "wind_speed": json_number(doc, "$.wind.speed"),
        "condition": json_string(doc, "$.weather[0].main"),
        "dt": json_integer(doc, "$.dt", "bigint"),
    }


def local_calendar(dt_seconds, tz: str) -> dict[str, Column]:
    """Local hour of day and day of week (1 Sunday to 7 Saturday) for epoch seconds."""
    local = epoch_seconds_to_local_ntz(dt_seconds, tz)
    return {
        "observation_hour": F.hour(local),
        "day_of_week": F.dayofweek(local),
    }
