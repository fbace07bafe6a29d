"""Profiles and pre-load checks against brute-force Python over the same tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tableferry.jobs import conforming, profiling
from tableferry.plans.graph import load_depths, load_order
from tableferry.plans.sizing import _route_type

SOURCES = ("schools", "frpm", "satscores", "inspections")


def frame(folder, name) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def catalog(folder) -> pd.DataFrame:
    return frame(folder, "column_catalog")


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_profile_lengths(spark, folder):
    got = {(r.table_name, r.column_name): (r.ordinal, r.max_length, r.max_bytes, r.null_count)
           for r in profiling.profile_lengths(spark, folder).collect()}
    want = {}
    for t in SOURCES:
        df = pq.read_table(os.path.join(folder, f"{t}.parquet"))
        for i, field in enumerate(df.schema):
            if str(field.type) not in ("string", "large_string"):
                continue
            vals = df.column(field.name).to_pylist()
            present = [v for v in vals if v is not None]
            want[(t, field.name)] = (i + 1, max((len(v) for v in present), default=0),
                                     max((len(v.encode("utf-8")) for v in present), default=0),
                                     sum(v is None for v in vals))
    assert got == want


def test_widest_columns_are_a_ranked_prefix(spark, folder):
    rows = profiling.widest_columns(spark, folder).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    for t, rs in by_table.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 20
        assert all(a.max_length >= b.max_length for a, b in zip(rs, rs[1:]))


def test_check_primary_keys(spark, folder):
    got = sorted(tuple(r) for r in profiling.check_primary_keys(spark, folder).collect())
    cat = catalog(folder)
    want = []
    for t in SOURCES:
        keys = cat[(cat.table_name == t) & cat.pk_position.notna()].sort_values("pk_position").column_name.tolist()
        if len(keys) != 1:
            continue
        vals = frame(folder, t)[keys[0]].tolist()
        nulls = sum(v is None for v in vals)
        if nulls:
            want.append((t, None, "null", nulls))
        for v, n in Counter(str(v) for v in vals if v is not None).items():
            if n > 1:
                want.append((t, v, "duplicate", n))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_check_foreign_keys(spark, folder):
    got = sorted((tuple(r) for r in profiling.check_foreign_keys(spark, folder).collect()), key=repr)
    cat = catalog(folder)
    want = []
    for r in cat[cat.fk_table.notna()].itertuples():
        if r.table_name not in SOURCES:
            continue
        parent = set(frame(folder, r.fk_table)[r.fk_column].dropna()) if r.fk_table in SOURCES else set()
        counts = Counter(v for v in frame(folder, r.table_name)[r.column_name] if v is not None)
        want += [(r.table_name, r.column_name, str(v), n) for v, n in counts.items() if v not in parent]
    assert got == sorted(want, key=repr)


def test_check_lengths(spark, folder):
    got = {(r.table_name, r.column_name): (r.char_max_len, r.over_rows, r.max_length)
           for r in profiling.check_lengths(spark, folder).collect()}
    cat = catalog(folder)
    want = {}
    for r in cat[cat.char_max_len.notna()].itertuples():
        if r.table_name not in SOURCES:
            continue
        vals = [v for v in frame(folder, r.table_name)[r.column_name] if v is not None]
        want[(r.table_name, r.column_name)] = (int(r.char_max_len), sum(len(v) > r.char_max_len for v in vals),
                                               max((len(v) for v in vals), default=0))
    assert got == want


def test_infer_primary_keys(spark, folder):
    got = {(r.table_name, r.column_name): r.preferred for r in profiling.infer_primary_keys(spark, folder).collect()}
    want = {}
    for t in SOURCES:
        df = pq.read_table(os.path.join(folder, f"{t}.parquet"))
        ok = []
        for field in df.schema:
            if any(k in str(field.type) for k in ("binary", "list", "struct")):
                continue
            vals = df.column(field.name).to_pylist()
            norm = ["nan" if isinstance(v, float) and math.isnan(v) else v for v in vals]
            if None not in vals and len(set(norm)) == len(norm):
                ok.append(field.name)
        named = [c for c in ok if c.lower().endswith(("id", "code"))]
        chosen = (named or ok or [None])[0]
        want.update({(t, c): int(c == chosen) for c in ok})
    assert got == want


def test_distinct_estimates(spark, folder):
    rows = profiling.profile_distinct_estimate(spark, folder).collect()
    close = 0
    for r in rows:
        vals = frame(folder, r.table_name)[r.column_name]
        true = vals.dropna().nunique()
        assert r.est_distinct <= r.rows
        close += abs(r.est_distinct - true) <= 0.05 * max(true, 1)
        if true == r.rows and vals.isna().sum() == 0:
            assert r.is_candidate, (r.table_name, r.column_name)
    assert close >= 0.95 * len(rows)


def test_infer_column_types(spark, folder):
    got = {(r.table_name, r.column_name): r.inferred_type for r in profiling.infer_column_types(spark, folder).collect()}
    assert got[("schools", "CDSCode")] == "text"
    assert got[("schools", "DOC")] == "text"  # codes such as '00' keep their leading zeros
    for (t, c), kind in got.items():
        vals = [str(v).strip() for v in frame(folder, t)[c] if v is not None and str(v).strip() != ""]
        if kind == "boolean":
            assert vals and set(vals) <= {"0", "1"}
        if kind in ("int", "bigint"):
            assert all(v.lstrip("-").isdigit() and (v == "0" or not v.lstrip("-").startswith("0")) for v in vals)


def test_sample_head_tail(spark, folder):
    got = profiling.sample_head_tail(spark, folder).collect()
    df = frame(folder, "inspections")
    order = df.sort_values(["inspection_id", "received_at", "note"], na_position="first", kind="stable")
    head = order.head(5).inspection_id.tolist()
    tail = order.tail(5).inspection_id.tolist()
    assert [r.inspection_id for r in got if r.which == "head"] == head
    assert [r.inspection_id for r in got if r.which == "tail"] == (tail if len(df) > 5 else [])
    assert all(r.note is None or len(r.note) <= 203 for r in got)


def test_sanitize_and_type_map(spark, folder):
    rows = conforming.sanitize_columns(spark, folder).collect()
    for t in SOURCES:
        names = [r.target_name for r in rows if r.table_name == t]
        assert len({n.lower() for n in names}) == len(names)
        assert all(n.replace("_", "a").isalnum() and not n[0].isdigit() for n in names)
    types = {(r.table_name, r.column_name): r.mysql_type for r in conforming.map_catalog_types(spark, folder).collect()}
    assert types[("district_links", "scores")] == "LONGTEXT"
    assert types[("inspections", "inspection_uuid")] == "VARCHAR(36)"
    assert types[("district_links", "budget")] == "TEXT"
    assert types[("district_links", "active")] == "TINYINT(1)"


def test_load_order_with_cycles():
    tables = ["a", "b", "c", "d", "e"]
    edges = [("b", "a"), ("c", "b"), ("d", "e"), ("e", "d"), ("d", "c"), ("a", "a")]
    depths = load_depths(tables, edges)
    assert depths == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 3}
    assert [t for t, _, _ in load_order(tables, edges)] == ["a", "b", "c", "d", "e"]


def test_load_order_job(spark, folder):
    rows = {r.table_name: (r.depth, r.load_position) for r in conforming.load_order(spark, folder).collect()}
    assert rows["schools"][0] == 0 and rows["frpm"][0] == 1 and rows["district_links"][0] == 0
    assert sorted(p for _, p in rows.values()) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("m,sqlite,postgres", [
    (0, "VARCHAR(255)", "TEXT"), (24, "VARCHAR(50)", "VARCHAR(74)"), (25, "VARCHAR(50)", "VARCHAR(75)"),
    (99, "VARCHAR(198)", "VARCHAR(149)"), (100, "VARCHAR(150)", "TEXT"), (254, "VARCHAR(381)", "TEXT"),
    (255, "TEXT", "TEXT")])
def test_string_sizing_rules(spark, m, sqlite, postgres):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(m,)], "m int")
    assert df.select(_route_type(F.col("m"), "sqlite")).first()[0] == sqlite
    assert df.select(_route_type(F.col("m"), "postgresql")).first()[0] == postgres


def test_size_string_columns(spark, folder):
    rows = {(r.table_name, r.column_name, r.route): (r.max_length, r.target_type)
            for r in profiling.size_string_columns(spark, folder).collect()}
    # Both ends of a foreign key share one size, and key columns never become unsized text.
    for route in ("sqlite", "postgresql"):
        assert rows[("frpm", "CDSCode", route)] == rows[("schools", "CDSCode", route)]
        assert rows[("schools", "CDSCode", route)][1].startswith("VARCHAR")
    note = rows[("inspections", "note", "sqlite")]
    longest = frame(folder, "inspections").note.dropna().map(lambda v: len(v.encode("utf-8"))).max()
    assert note[1] == ("LONGTEXT" if longest > 65535 else "TEXT")


def python_type(values):
    vals = [v.strip() for v in values if v is not None and v.strip() != ""]
    if not vals:
        return "text"
    if all(v in ("0", "1") for v in vals):
        return "boolean"
    ints = [v for v in vals if re.fullmatch(r"-?(0|[1-9]\d*)", v)]
    if len(ints) == len(vals):
        return "int" if all(-2**31 <= int(v) < 2**31 for v in ints) else "bigint"

    def is_date(v):
        try:
            return bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", v)) and date.fromisoformat(v) is not None
        except ValueError:
            return False
    return "date" if all(is_date(v) for v in vals) else "text"


def test_infer_column_types_brute_force(spark, folder):
    got = {(r.table_name, r.column_name): r.inferred_type for r in profiling.infer_column_types(spark, folder).collect()}
    want = {}
    for t in ("schools", "frpm", "satscores"):
        df = pq.read_table(os.path.join(folder, f"{t}.parquet"))
        for field in df.schema:
            if str(field.type) in ("string", "large_string"):
                want[(t, field.name)] = python_type(df.column(field.name).to_pylist())
    assert got == want


def sized(m, b, route, is_key):
    if route == "sqlite":
        kind = ("VARCHAR(255)" if m == 0 else f"VARCHAR({max(50, 2 * m)})" if m < 100
                else f"VARCHAR({math.ceil(1.5 * m)})" if m < 255 else "TEXT")
    else:
        kind = f"VARCHAR({m + 50})" if 0 < m < 100 else "TEXT"
    if kind == "TEXT" and b > 65535:
        kind = "LONGTEXT"
    if is_key and kind in ("TEXT", "LONGTEXT"):
        kind = f"VARCHAR({m})"
    return kind


def test_size_string_columns_brute_force(spark, folder):
    got = {(r.table_name, r.column_name, r.route): (r.max_length, r.target_type)
           for r in profiling.size_string_columns(spark, folder).collect()}
    cat = catalog(folder)
    lengths = {}
    for t in SOURCES:
        df = pq.read_table(os.path.join(folder, f"{t}.parquet"))
        for field in df.schema:
            if str(field.type) in ("string", "large_string"):
                vals = [v for v in df.column(field.name).to_pylist() if v is not None]
                lengths[(t, field.name)] = (max((len(v) for v in vals), default=0),
                                            max((len(v.encode("utf-8")) for v in vals), default=0))
    links = [((r.table_name, r.column_name), (r.fk_table, r.fk_column)) for r in cat[cat.fk_table.notna()].itertuples()]
    group = {}
    for a, b in links:
        ga, gb = group.get(a, {a}), group.get(b, {b})
        merged = ga | gb
        for x in merged:
            group[x] = merged
    keys = {(r.table_name, r.column_name) for r in cat[cat.pk_position.notna()].itertuples()} | set(group)
    want = {}
    for col, (m, b) in lengths.items():
        members = [x for x in group.get(col, {col}) if x in lengths]
        gm = max(lengths[x][0] for x in members) if members else m
        gb = max(lengths[x][1] for x in members) if members else b
        for route in ("sqlite", "postgresql"):
            want[(col[0], col[1], route)] = (gm, sized(gm, gb, route, col in keys))
    assert got == want
