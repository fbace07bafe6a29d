"""Column functions that conform single values to a target's rules.

Each function maps a ``Column`` to a ``Column`` and stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL token policies per route: (trim before matching, tokens that mean NULL).
NULL_TOKEN_POLICIES = {
    "mysql_loader": (False, ("",)),
    "spanner_loader": (False, ("", "NULL")),
    "postgresql_source": (True, ("", "\\N", "\\\\N")),
    "sqlite_mysql": (True, ("", "NULL", "null", "\\N", "N/A", "NA")),
}

# Boolean tokens, compared after lower-casing.
SPANNER_TRUE_TOKENS = ("true", "1", "t", "y", "yes")
MYSQL_TRUE_TOKENS = ("t", "true", "1", "yes")
MYSQL_FALSE_TOKENS = ("f", "false", "0", "no", "")

# Text forms of non-finite floating-point values, matched exactly.
NON_FINITE_TOKENS = ("NaN", "Infinity", "-Infinity")

_WS_EDGES = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(c, _WS_EDGES, "")


def normalize_nulls(c: Column, policy: str) -> Column:
    """Turn the policy's NULL tokens into NULL; trimming policies return trimmed text."""
    trim, tokens = NULL_TOKEN_POLICIES[policy]
    value = trim_space(c) if trim else c
    return F.when(value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)


def spanner_boolean(c: Column) -> Column:
    """Spanner loader: NULL, '' and 'NULL' are absent; listed tokens are true, the rest false."""
    return (F.when(c.isNull() | c.isin("", "NULL"), F.lit(None).cast("boolean"))
            .otherwise(F.lower(c).isin(*SPANNER_TRUE_TOKENS)))


def mysql_boolean_text(c: Column) -> Column:
    """MySQL cleaning rule: true tokens give '1', false tokens '0', anything else stays as written."""
    key = F.lower(trim_space(c))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(key.isin(*MYSQL_TRUE_TOKENS), F.lit("1"))
            .when(key.isin(*MYSQL_FALSE_TOKENS), F.lit("0"))
            .otherwise(c))


def null_non_finite(c: Column, data_type: T.DataType) -> Column:
    """NULL for NaN and infinities; text columns match the exact tokens only."""
    if isinstance(data_type, T.StringType):
        return F.when(c.isin(*NON_FINITE_TOKENS), F.lit(None).cast("string")).otherwise(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
        return F.when(bad, F.lit(None).cast(data_type)).otherwise(c)
    return c


def remove_carriage_returns(c: Column) -> Column:
    """Drop every U+000D, wherever it is."""
    return F.regexp_replace(c, "\r", "")


def mysql_clean_text(c: Column) -> Column:
    """Carriage returns removed and the cell trimmed, as the MySQL rules ask."""
    return trim_space(remove_carriage_returns(c))


_ABSENT = ("", "NULL")
_DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_INTEGER_TEXT = r"^[+-]?\d+\z"


def _absent(c: Column) -> Column:
    return c.isNull() | c.isin(*_ABSENT)


def lenient_double(c: Column) -> Column:
    """Text to double; NULL when the text is not a number (see ``reject_of``)."""
    t = trim_space(c)
    low = F.lower(t)
    return (F.when(_absent(c), F.lit(None).cast("double"))
            .when(low == "nan", F.lit(float("nan")))
            .when(low == "infinity", F.lit(float("inf")))
            .when(low == "-infinity", F.lit(float("-inf")))
            .when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def lenient_long(c: Column) -> Column:
    """Text to a 64-bit integer; NULL for fractions, words and out-of-range digits."""
    t = trim_space(c)
    return (F.when(_absent(c), F.lit(None).cast("long"))
            .when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))
            .otherwise(F.lit(None).cast("long")))


def reject_of(raw: Column, converted: Column) -> Column:
    """The raw text when a present value failed to convert, else NULL."""
    return F.when(~_absent(raw) & converted.isNull(), raw).otherwise(F.lit(None).cast("string"))


# Accepted inspection-time forms: date, optional time with ' ' or 'T', optional 'Z' or +-HH:MM.
_TEMPORAL = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d)(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_wall_clock(c: Column) -> Column:
    """The date and time as written, offset discarded, as ``timestamp_ntz``.

    NULL for anything but the accepted forms and for impossible dates.
    """
    def part(i):
        return F.regexp_extract(c, _TEMPORAL, i)

    matched = c.rlike(_TEMPORAL)
    has_time = part(4) != ""

    def num(i):
        return F.when(has_time, part(i).cast("int")).otherwise(F.lit(0))

    ts = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                  num(4), num(5), num(6).cast("decimal(8,6)"))
    return F.when(matched, ts).otherwise(F.lit(None).cast("timestamp_ntz"))


def utc_offset_minutes(c: Column) -> Column:
    """Minutes east of UTC written in the text; 0 for 'Z' or no zone."""
    zone = F.regexp_extract(c, _TEMPORAL, 7)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).cast("int")
    minutes = F.substring(zone, 5, 2).cast("int")
    return F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * (hours * 60 + minutes))


def bad_temporal_text(c: Column) -> Column:
    """True when a present, non-empty value is not an accepted timestamp."""
    return c.isNotNull() & (c != "") & parse_wall_clock(c).isNull()


def mysql_datetime_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of the wall-clock time, offset discarded."""
    return F.date_format(parse_wall_clock(c), "yyyy-MM-dd HH:mm:ss")


def utc_iso_text(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' of the instant in UTC; no zone is taken as UTC."""
    utc = parse_wall_clock(c) - F.make_dt_interval(F.lit(0), F.lit(0), utc_offset_minutes(c))
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def drop_timezone(c: Column, data_type: T.DataType) -> Column:
    """Zone-less timestamp keeping the wall-clock time; no conversion to UTC."""
    if isinstance(data_type, T.StringType):
        return parse_wall_clock(c)
    if isinstance(data_type, T.TimestampType):
        return c.cast("timestamp_ntz")
    return c


_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"


def decimal_digits(c: Column) -> Column:
    """Number of decimal digits of a plain decimal text, else NULL."""
    return F.when(c.rlike(_PLAIN_DECIMAL),
                  F.length(F.regexp_replace(c, r"[^0-9]", ""))).otherwise(F.lit(None).cast("int"))


def fits_decimal38(c: Column) -> Column:
    return decimal_digits(c) <= 38


def to_json_text(c: Column) -> Column:
    """JSON text of a list, struct or map; NULL fields are written as null."""
    return F.to_json(c, {"ignoreNullFields": "false"})


_WRAP = T.StructType([T.StructField("v", T.StringType()), T.StructField("_malformed", T.StringType())])
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed",
                "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _parses_wrapped(c: Column, left: str, right: str) -> Column:
    parsed = F.from_json(F.concat(F.lit(left), c, F.lit(right)), _WRAP, _STRICT_JSON)
    return parsed["_malformed"].isNull()


def is_valid_json(c: Column) -> Column:
    """True when the text is exactly one complete JSON value, white space allowed around it.

    The value is parsed inside an object and inside an array: trailing text,
    a second value or a cut-off document breaks at least one of the two.
    NULL stays NULL.
    """
    ok = _parses_wrapped(c, '{"v":', "}") & _parses_wrapped(c, '{"v":[', "]}")
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


def json_scalar(c: Column, path: str) -> Column:
    """Text of the value at ``path`` ('$.key', '$.key[0]'); NULL for invalid JSON, missing or null."""
    parsed = F.try_parse_json(c)
    # The variant parser refuses objects that repeat a key; the path reader takes the first one.
    value = F.when(parsed.isNull(), F.get_json_object(c, path)).otherwise(F.try_variant_get(parsed, path, "string"))
    return F.when(is_valid_json(c), value).otherwise(F.lit(None).cast("string"))
