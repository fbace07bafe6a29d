"""Other databases' SQL semantics as Spark ``Column`` functions.

A migrated query must give the source database's answer.  These functions
give each dialect's answer for the places where dialects disagree: integer
division, text-to-number casts, NULL ordering, comparing text with numbers,
LIKE, substrings and dates.  No SQL text is parsed or rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def sqlite_int_divide(a: Column, b: Column) -> Column:
    """SQLite integer division: truncated toward zero, NULL for a NULL or zero divisor."""
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("long")).otherwise(
        F.call_function("div", a.cast("long"), b.cast("long")))


def real_divide(a: Column, b: Column) -> Column:
    """Real division with NULL for a NULL or zero divisor instead of an error."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def sqlite_cast_integer(c: Column) -> Column:
    """SQLite CAST(x AS INTEGER): skip leading blanks, read the longest sign-and-digits prefix, else 0."""
    prefix = F.regexp_extract(c, r"^\s*([+-]?\d+)", 1)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(prefix == "", F.lit(0).cast("long")) \
        .otherwise(prefix.try_cast("long"))


def strict_cast_integer(c: Column) -> Column:
    """An integer only when the whole trimmed value is a sign and digits, else NULL."""
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("long")).otherwise(F.lit(None).cast("long"))


def sqlite_text_equals_number(c: Column, number: int) -> Column:
    """SQLite compares a text column with a number literal as text: '00' = 0 is false."""
    return c == F.lit(str(number))


def numeric_text_equals(c: Column, number: int) -> Column:
    """The text read as an integer equals the number; non-integers are false, NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(c.try_cast("long") == F.lit(number), F.lit(False)))


def sort_key(c: Column, dialect: str, descending: bool = False) -> Column:
    """Sort key with the dialect's default NULL position.

    SQLite and MySQL treat NULL as the smallest value; PostgreSQL as the largest.
    """
    nulls_small = dialect in ("sqlite", "mysql")
    if descending:
        return c.desc_nulls_last() if nulls_small else c.desc_nulls_first()
    return c.asc_nulls_first() if nulls_small else c.asc_nulls_last()


def sqlite_like_contains(c: Column, fragment: str) -> Column:
    """SQLite LIKE '%fragment%': ASCII letters compared ignoring case, other letters exactly."""
    return F.translate(c, _UPPER, _LOWER).contains(fragment.translate(str.maketrans(_UPPER, _LOWER)))


def postgres_like_contains(c: Column, fragment: str) -> Column:
    """PostgreSQL LIKE '%fragment%': case-sensitive."""
    return c.contains(fragment)


def ilike_contains(c: Column, fragment: str) -> Column:
    """ILIKE '%fragment%': case ignored."""
    return F.lower(c).contains(fragment.lower())


def regex_full_match(c: Column, pattern: str) -> Column:
    """The whole value matches the regular expression (SIMILAR TO, anchored REGEXP)."""
    return c.rlike(f"(?s)^(?:{pattern})$")


def sqlite_substr(c: Column, start: int, length: int) -> Column:
    """SQLite substr(x, start, length) for literal arguments.

    Index 0 lies before the first character, so substr(x, 0, 4) gives three
    characters; Spark would give four.
    """
    if start >= 1:
        return F.substring(c, start, length)
    if start == 0:
        return F.substring(c, 1, max(length - 1, 0))
    return F.substring(c, start, length)


def position_of(c: Column, needle: str) -> Column:
    """1-based position of the first occurrence, 0 when absent (instr)."""
    return F.instr(c, needle)


def sqlite_concat(*cols: Column) -> Column:
    """SQLite ``||``: NULL when any operand is NULL."""
    return F.concat(*cols)


def year_text(c: Column) -> Column:
    """strftime('%Y', d): the year as four characters."""
    return F.date_format(c, "yyyy")


def quarter_start(c: Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(c, "quarter")


def is_distinct_from(a: Column, b: Column) -> Column:
    """IS DISTINCT FROM: never NULL; two NULLs are not distinct."""
    return ~a.eqNullSafe(b)


def ordered_text_join(values: Column, separator: str = ", ") -> Column:
    """STRING_AGG/GROUP_CONCAT of distinct values in code-point order, for use inside ``agg``.

    Returns NULL when there is nothing to join.
    """
    joined = F.array_join(F.array_sort(F.collect_set(values)), separator)
    return F.when(F.count(values) > 0, joined).otherwise(F.lit(None).cast("string"))


DIALECTS = ("sqlite", "mysql", "postgresql", "spanner", "bigquery")


def divide(a: Column, b: Column, dialect: str, integral: bool = False) -> Column:
    """``a / b`` as ``dialect`` computes it, with NULL for a zero divisor instead of an error.

    SQLite and PostgreSQL truncate when both operands are integers
    (``integral=True``); MySQL, Spanner and BigQuery always divide as reals.
    """
    _check(dialect)
    if integral and dialect in ("sqlite", "postgresql"):
        return sqlite_int_divide(a, b)
    return real_divide(a, b)


def cast_integer(c: Column, dialect: str) -> Column:
    """CAST(text AS INTEGER): SQLite reads a numeric prefix (else 0); the others need the whole value."""
    _check(dialect)
    return sqlite_cast_integer(c) if dialect == "sqlite" else strict_cast_integer(c)


def like_contains(c: Column, fragment: str, dialect: str) -> Column:
    """LIKE '%fragment%': SQLite ignores ASCII case, MySQL's default collation ignores case, the rest do not."""
    _check(dialect)
    if dialect == "sqlite":
        return sqlite_like_contains(c, fragment)
    if dialect == "mysql":
        return ilike_contains(c, fragment)
    return postgres_like_contains(c, fragment)


def substr(c: Column, start: int, length: int, dialect: str) -> Column:
    """SUBSTR(x, start, length): SQLite and PostgreSQL count positions before 1; MySQL gives '' from 0."""
    _check(dialect)
    if start >= 1:
        return F.substring(c, start, length)
    if dialect in ("sqlite", "postgresql"):
        return sqlite_substr(c, start, length) if start == 0 else F.substring(c, 1, max(length + start - 1, 0))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.lit(""))


def text_equals_number(c: Column, number: int, dialect: str) -> Column:
    """A text column compared with a number: SQLite compares text, the others compare numbers."""
    _check(dialect)
    return sqlite_text_equals_number(c, number) if dialect == "sqlite" else numeric_text_equals(c, number)


def _check(dialect: str) -> None:
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; choose one of {DIALECTS}")
