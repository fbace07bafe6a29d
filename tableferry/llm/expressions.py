"""Small column expressions shared by the operators written in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_key(*columns: str) -> Column:
    """A hash of whole values that tells rows apart; equal rows share it."""
    return F.xxhash64(*columns)
