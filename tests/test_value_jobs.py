"""Value jobs over the real and odd tables against plain-Python statements of each rule."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tableferry.jobs import conforming

TEMPORAL = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?)?$")


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def same_multiset(got, want):
    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return Counter(map(norm, got)) == Counter(map(norm, want))


def parse(text):
    m = TEMPORAL.match(text) if text is not None else None
    if not m:
        return None, None
    y, mo, d, h, mi, s, zone = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None, None
    offset = 0
    if zone and zone != "Z":
        offset = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[4:6]))
    return wall, wall - timedelta(minutes=offset)


def test_normalize_temporal_and_drop_timezone(spark, folder):
    want, want_local = [], []
    for r in rows(folder, "inspections"):
        wall, utc = parse(r["inspected_at"])
        want.append((r["inspection_id"], r["inspected_at"], wall and wall.strftime("%Y-%m-%d %H:%M:%S"),
                     utc and utc.strftime("%Y-%m-%dT%H:%M:%SZ")))
        want_local.append((r["inspection_id"], wall, r["received_at"]))
    assert same_multiset([tuple(r) for r in conforming.normalize_temporal(spark, folder).collect()], want)
    assert same_multiset([tuple(r) for r in conforming.drop_timezone(spark, folder).collect()], want_local)


DEC = re.compile(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$")
INT = re.compile(r"^[+-]?\d+$")


def lenient(raw):
    if raw is None or raw in ("", "NULL"):
        return None, None, None, None
    t = raw.strip()
    low = t.lower()
    if low in ("nan", "infinity", "+infinity", "-infinity"):
        d = float(low)
    else:
        d = float(t) if DEC.match(t) else None
    i = int(t) if INT.match(t) and -2**63 <= int(t) < 2**63 else None
    return d, (raw if d is None else None), i, (raw if i is None else None)


def test_cast_lenient(spark, folder):
    want = []
    for r in rows(folder, "inspections"):
        d, drej, _, _ = lenient(r["score"])
        _, _, i, irej = lenient(r["amount"])
        want.append((r["inspection_id"], d, drej, i, irej))
    assert same_multiset([tuple(r) for r in conforming.cast_lenient(spark, folder).collect()], want)


def test_clean_text(spark, folder):
    want = []
    for r in rows(folder, "inspections"):
        n = r["note"]
        clean = None if n is None else n.replace("\r", "")
        want.append((r["inspection_id"], clean, None if clean is None else clean.strip()))
    assert same_multiset([tuple(r) for r in conforming.clean_text(spark, folder).collect()], want)


POLICIES = {"mysql_loader": (False, {""}), "spanner_loader": (False, {"", "NULL"}),
            "postgresql_source": (True, {"", "\\N", "\\\\N"}),
            "sqlite_mysql": (True, {"", "NULL", "null", "\\N", "N/A", "NA"})}


def test_normalize_nulls(spark, folder):
    def apply(v, policy):
        trim, tokens = POLICIES[policy]
        if v is None:
            return None
        v = v.strip() if trim else v
        return None if v in tokens else v
    want = [(r["CDSCode"], p, apply(r["Ext"], p), apply(r["Website"], p))
            for r in rows(folder, "schools") for p in POLICIES]
    assert same_multiset([tuple(r) for r in conforming.normalize_nulls(spark, folder).collect()], want)


def test_nested_to_json(spark, folder):
    by_id = {}
    for r in conforming.nested_to_json(spark, folder).collect():
        by_id.setdefault(r.inspection_id, []).append(r)
    for r in rows(folder, "inspections"):
        got = by_id[r["inspection_id"]][0]
        assert (None if got.tags_json is None else json.loads(got.tags_json)) == r["tags"]
        assert (None if got.contact_json is None else json.loads(got.contact_json)) == r["contact"]
        assert got.tags_json is None or "\\u" not in got.tags_json


def test_conform_to_target_report(spark, folder):
    report = {(r.table_name, r.column_name): r for r in conforming.conform_to_target(spark, folder).collect()}
    insp = rows(folder, "inspections")
    non_finite = sum(1 for r in insp if r["rating"] is not None and (math.isnan(r["rating"]) or math.isinf(r["rating"])))
    assert report[("inspections", "rating")].rule == "null_non_finite"
    assert report[("inspections", "rating")].nulled_values == non_finite
    unreadable = sum(1 for r in insp if r["inspected_at"] is not None and parse(r["inspected_at"])[0] is None)
    assert report[("inspections", "inspected_at")].rule == "drop_timezone"
    assert report[("inspections", "inspected_at")].nulled_values == unreadable
    assert report[("inspections", "tags")].target_type == "LONGTEXT"
    assert report[("inspections", "amount")].rule == "exact_text"
    assert report[("inspections", "amount")].nulled_values == 0
    assert report[("schools", "CDSCode")].nulled_values == 0
