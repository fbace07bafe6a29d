"""Snapshots, loads, resumes, streams and reconciliation: round trips, laws and restarts."""

from __future__ import annotations

import os
import sqlite3
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry.jobs import conforming, profiling, reconciling
from tableferry.jobs.common import catalog, sources, table
from tableferry.operators import reconcile
from tableferry.operators.keys import add_surrogate_key
from tableferry.sources import snapshot, sqlite as sqlite_source, target as tgt
from tableferry.streaming.copy import read_copied, stream_copy
from tableferry.streaming.inspections import ACCEPTED_COLUMNS, stream_load_inspections


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_export_database_is_lossless(spark, odd, scratch):
    tables = sources(spark, odd)
    manifest = {r.table_name: r for r in snapshot.export_database(spark, tables, scratch).collect()}
    assert set(manifest) == set(tables)
    for name, df in tables.items():
        back = snapshot.read_parquet_snapshot(spark, f"{scratch}/{name}")
        assert back.schema == df.schema
        assert reconcile.diff_unordered(df, back).isEmpty()
        assert manifest[name].row_count == df.count()
        assert manifest[name].total_rows == sum(t.count() for t in tables.values())


def test_quarantine_laws(spark, sf, odd, scratch):
    for folder in (sf, odd):
        out = f"{scratch}/{os.path.basename(folder)}"
        counts = profiling.quarantine_split(spark, table(spark, folder, "inspections"), table(spark, folder, "schools"),
                                            catalog(spark, folder), out).first()
        src = table(spark, folder, "inspections")
        assert counts.accepted + counts.refused == src.count()
        accepted = tgt.read_table(spark, out, "inspections")
        refused = tgt.read_table(spark, f"{out}/_quarantine", "inspections")
        assert accepted.groupBy("inspection_id").count().where("count > 1").isEmpty()
        assert reconcile.diff_unordered(src, accepted.unionByName(refused.drop("reasons"))).isEmpty()
        schools = {r[0] for r in table(spark, folder, "schools").select("CDSCode").collect()}
        for r in refused.collect():
            assert r.reasons and len(set(r.reasons)) == len(r.reasons)
            assert ("orphan_key" in r.reasons) == (r.cds_code is not None and r.cds_code not in schools)


def test_append_retry_does_not_double(spark, odd, scratch):
    s = table(spark, odd, "satscores")
    tgt.write_table(s.limit(3), scratch, "t", mode="overwrite", load_id="old")
    tgt.write_table(s, scratch, "t", mode="append", load_id="batch-1")
    tgt.write_table(s, scratch, "t", mode="append", load_id="batch-1")
    assert tgt.read_table(spark, scratch, "t").count() == 3 + s.count()
    tgt.write_table(s, scratch, "t", mode="overwrite")
    assert multiset(tgt.read_table(spark, scratch, "t")) == multiset(s)


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in stored order, one after another (arrival order)."""
    from tableferry.operators.ordering import stored_positions
    pos = stored_positions(df)
    n = df.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        chunk = pos.where((F.col("position") > lo) & (F.col("position") <= hi)).drop("position")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        name = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{name}", f"{folder}/part-{i:03d}.parquet")


class Crash(RuntimeError):
    pass


def test_stream_copy_survives_restart(spark, sf, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    split_into_files(spark, table(spark, sf, "frpm"), src, 3)

    def crash_after_first(batch_id):
        if batch_id == 1:
            raise Crash("stop after writing batch 1, before its commit")

    with pytest.raises(Exception):
        stream_copy(spark, src, f"{scratch}/target", "frpm", f"{scratch}/ckpt", on_batch=crash_after_first)
    stream_copy(spark, src, f"{scratch}/target", "frpm", f"{scratch}/ckpt")
    assert multiset(read_copied(spark, f"{scratch}/target", "frpm")) == multiset(table(spark, sf, "frpm"))


def test_stream_inspections_refuses_resent_rows(spark, sf, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    insp = table(spark, sf, "inspections")
    split_into_files(spark, insp, src, 4)
    schools = table(spark, sf, "schools")
    cat = catalog(spark, sf)

    def crash(batch_id):
        if batch_id == 2:
            raise Crash("stop after writing batch 2")

    with pytest.raises(Exception):
        stream_load_inspections(spark, src, schools, cat, f"{scratch}/target", f"{scratch}/ckpt", on_batch=crash)
    stream_load_inspections(spark, src, schools, cat, f"{scratch}/target", f"{scratch}/ckpt")
    got = tgt.read_table(spark, f"{scratch}/target", "inspections").select(*ACCEPTED_COLUMNS)
    batch = profiling.quarantine_split(spark, insp, schools, cat, f"{scratch}/batch")
    batch.collect()
    want = tgt.read_table(spark, f"{scratch}/batch", "inspections")
    def refusals(folder):
        rows = tgt.read_table(spark, f"{folder}/_quarantine", "inspections").select("inspection_id", "reasons").collect()
        return Counter((r.inspection_id, tuple(r.reasons)) for r in rows)

    assert refusals(f"{scratch}/target") == refusals(f"{scratch}/batch")
    assert got.groupBy("inspection_id").count().where("count > 1").isEmpty()
    assert {r[0] for r in got.select("inspection_id").collect()} == \
        {r[0] for r in want.select("inspection_id").collect()}


def python_abs6(a, b):
    if a is None or b is None:
        return a is None and b is None
    try:
        return abs(float(a) - float(b)) < 1e-6
    except (TypeError, ValueError):
        return str(a).strip() == str(b).strip()


def test_diff_ordered_against_python(spark, odd):
    got = {(r.position, r.column_name) for r in reconciling.diff_ordered(spark, odd).collect()}
    s = pq.read_table(os.path.join(odd, "frpm.parquet")).to_pylist()
    t = pq.read_table(os.path.join(odd, "frpm_loaded.parquet")).to_pylist()
    want = set()
    for i, (a, b) in enumerate(zip(s, t), start=1):
        for col in a:
            x, y = a[col], b[col]
            same = x == y or (isinstance(x, float) and isinstance(y, float) and x != x and y != y)
            if not same and not python_abs6(x, y):
                want.add((i, col))
    assert got == want


def test_diff_unordered_laws(spark, odd):
    f = table(spark, odd, "frpm")
    assert reconcile.diff_unordered(f, f.orderBy(F.rand(7))).isEmpty()
    extra = reconcile.diff_unordered(f, f.unionByName(f.limit(1))).collect()
    assert len(extra) == 1 and extra[0].side == "target_only" and extra[0].copies == 1
    empty = f.limit(0)
    assert reconcile.diff_unordered(empty, empty).isEmpty()


def test_surrogate_key_laws(spark, odd):
    f = table(spark, odd, "frpm")
    keyed = add_surrogate_key(f)
    assert keyed.where(F.col("row_key").isNull()).isEmpty()
    assert keyed.select("row_key").distinct().count() == f.count()
    assert reconcile.diff_unordered(f, keyed.drop("row_key")).isEmpty()
    again = add_surrogate_key(f.orderBy(F.rand(3)).repartition(5))
    assert multiset(keyed) == multiset(again.select(*keyed.columns))


def test_sqlite_source(spark, scratch, odd):
    path = f"{scratch}/db.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE people (id INTEGER PRIMARY KEY AUTOINCREMENT, name TEXT, born TEXT, score REAL)")
    con.executemany("INSERT INTO people (name, born, score) VALUES (?, ?, ?)",
                    [(f"n{i}" if i % 5 else None, "2001-02-03", i / 3) for i in range(1000)])
    con.commit()
    con.close()
    tables, counts = sqlite_source.scan_sqlite(spark, path)
    assert {r.table_name: r.row_count for r in counts.collect()} == {"people": 1000}
    df = tables["people"]
    assert df.where(F.col("name").isNull()).count() == 200 and df.select("id").distinct().count() == 1000


def test_star_copy_reconciles(spark, odd):
    rows = reconciling.reconcile_star_copy(spark, odd).collect()
    assert {r.table_name for r in rows} == {"customer", "orders", "lineitem"}
    assert all(r.verdict == "match" and r.source_rows == r.target_rows for r in rows)


def test_values_equal_counts_match_diff(spark, odd):
    counts = {(r.column_name, r.profile): r.unequal_cells for r in reconciling.values_equal(spark, odd).collect()}
    cells = Counter(r.column_name for r in reconciling.diff_ordered(spark, odd).collect())
    for (col, profile), n in counts.items():
        if profile == "abs6":
            assert n == cells.get(col, 0)
    # The relative profile tolerates the copy's 32-bit float drift, which the absolute one may not.
    assert counts[("enrollment_k12", "rel4")] <= counts[("enrollment_k12", "abs6")]
