"""Tolerant cell equality, one profile per migration route.

Every profile treats NULL as equal to NULL and to nothing else.  "Text" is
the value's string form with surrounding white space removed.

- ``abs9``: same text; else, both numbers within 1e-9; else same text ignoring case.
- ``abs9_bool``: as ``abs9``, and 1/0 equal true/false either way round.
- ``abs6``: both numbers within 1e-6; else same text, case-sensitive.
- ``rel4``: both numbers and not ``|a-b| > |a|*1e-4 + 1e-10``; else same text ignoring case.
  NaN equals only NaN.
- ``typed6``: both typed int, float or bool within 1e-6; else same text, case-sensitive.

Tolerance is not transitive, so these compare paired cells and are never join keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILES = ("abs9", "abs9_bool", "abs6", "rel4", "typed6")

_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)[+-]?(nan|inf|infinity)$"

_TYPED_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.BooleanType)


def _text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.BooleanType):
        s = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dt, (T.BinaryType,)):
        s = F.hex(c)
    elif isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        s = F.to_json(c)
    else:
        s = c.cast("string")
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def _number(c: Column, dt: T.DataType, booleans: bool) -> Column:
    if isinstance(dt, T.BooleanType):
        return c.cast("double") if booleans else F.lit(None).cast("double")
    if isinstance(dt, T.NumericType):
        return c.cast("double")
    if isinstance(dt, T.StringType):
        t = _text(c, dt)
        return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))
    return F.lit(None).cast("double")


def _close(x: Column, y: Column, tol: float) -> Column:
    both_nan = F.isnan(x) & F.isnan(y)
    same_inf = (x == y)
    return both_nan | same_inf | (F.abs(x - y) < F.lit(tol))


def values_equal(a: Column, b: Column, profile: str,
                 a_type: T.DataType = T.StringType(), b_type: T.DataType = T.StringType()) -> Column:
    """Boolean column: are the two cells equal under ``profile``? Never NULL."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; choose one of {PROFILES}")
    ta, tb = _text(a, a_type), _text(b, b_type)
    # Only abs6 converts booleans to numbers; the other profiles compare their text.
    booleans = profile == "abs6"
    na, nb = _number(a, a_type, booleans), _number(b, b_type, booleans)
    both_num = na.isNotNull() & nb.isNotNull()
    if profile in ("abs9", "abs9_bool"):
        eq = (ta == tb) | (both_num & _close(na, nb, 1e-9)) | (~both_num & (F.lower(ta) == F.lower(tb)))
        if profile == "abs9_bool":
            truthy = ("1", "true")
            falsy = ("0", "false")
            la, lb = F.lower(ta), F.lower(tb)
            eq = eq | (la.isin(*truthy) & lb.isin(*truthy)) | (la.isin(*falsy) & lb.isin(*falsy))
    elif profile == "abs6":
        eq = F.when(both_num, _close(na, nb, 1e-6)).otherwise(ta == tb)
    elif profile == "rel4":
        nan_a, nan_b = F.isnan(na), F.isnan(nb)
        differ = F.abs(na - nb) > F.abs(na) * F.lit(1e-4) + F.lit(1e-10)
        num_eq = F.when(nan_a | nan_b, nan_a & nan_b).otherwise((na == nb) | ~differ)
        eq = F.when(both_num, num_eq).otherwise(F.lower(ta) == F.lower(tb))
    else:  # typed6
        typed = isinstance(a_type, _TYPED_NUMERIC) and isinstance(b_type, _TYPED_NUMERIC)
        if typed:
            eq = _close(a.cast("double"), b.cast("double"), 1e-6)
        else:
            eq = ta == tb
    same = F.lit(False)
    if a_type == b_type and not isinstance(a_type, (T.MapType,)):
        # Identical values are equal under every profile; most cells of a good copy take this branch
        # and skip the trimming and number parsing below.
        same = a.eqNullSafe(b)
    return F.when(same, F.lit(True)) \
        .when(a.isNull() & b.isNull(), F.lit(True)) \
        .when(a.isNull() | b.isNull(), F.lit(False)) \
        .otherwise(F.coalesce(eq, F.lit(False)))
