"""Jobs that conform source values and names to a target.

Each reads the source tables from a folder and applies one rule of
``tableferry.functions.values`` or ``tableferry.plans`` to every row.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions import values as V
from tableferry.functions.names import sanitize_names
from tableferry.jobs.common import catalog, sources, table
from tableferry.operators.keys import add_surrogate_key as surrogate
from tableferry.operators.load import migrate_database
from tableferry.operators.reconcile import count_differences
from tableferry.plans.conform import apply_conform_plan, conform_plan, conformed_column
from tableferry.plans.graph import load_order as order_tables
from tableferry.plans.targets import MYSQL_DIRECT_COPY, mysql_type_column
from tableferry.session import work_dir


def sanitize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target-safe names for every column of the source tables (names come from the schemas)."""
    rows = []
    for name, df in sources(spark, source_dir).items():
        for i, (src, dst) in enumerate(zip(df.columns, sanitize_names(df.columns)), start=1):
            rows.append((name, i, src, dst))
    return spark.createDataFrame(rows, "table_name string, ordinal int, source_name string, target_name string")


NULL_POLICIES = ("mysql_loader", "spanner_loader", "postgresql_source", "sqlite_mysql")


def normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ext and Website of every school under each route's NULL-token policy."""
    s = table(spark, source_dir, "schools")
    per_policy = [F.struct(F.lit(p).alias("policy"), V.normalize_nulls(F.col("Ext"), p).alias("Ext"),
                           V.normalize_nulls(F.col("Website"), p).alias("Website")) for p in NULL_POLICIES]
    return s.select("CDSCode", F.inline(F.array(*per_policy)))


NORMALIZE_BOOLEANS_SQL = """
SELECT inspection_id, passed,
       CASE WHEN passed IS NULL OR passed IN ('', 'NULL') THEN NULL
            ELSE lower(passed) IN ('true', '1', 't', 'y', 'yes') END AS spanner_value,
       CASE WHEN passed IS NULL THEN NULL
            WHEN lower(trim(passed)) IN ('t', 'true', '1', 'yes') THEN '1'
            WHEN lower(trim(passed)) IN ('f', 'false', '0', 'no', '') THEN '0'
            ELSE passed END AS mysql_value
FROM inspections
"""


def normalize_booleans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The passed flag parsed the Spanner way and the MySQL way."""
    i = table(spark, source_dir, "inspections")
    p = F.col("passed")
    return i.select("inspection_id", "passed", V.spanner_boolean(p).alias("spanner_value"),
                    V.mysql_boolean_text(p).alias("mysql_value"))


NULL_NON_FINITE_SQL = """
SELECT inspection_id,
       CASE WHEN score IN ('NaN', 'Infinity', '-Infinity') THEN NULL ELSE score END AS score,
       CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE rating END AS rating,
       inspector
FROM inspections
"""


def null_non_finite(spark: SparkSession, source_dir: str) -> DataFrame:
    """NaN and infinities become NULL in the float columns; the text column keeps 'Nan'."""
    i = table(spark, source_dir, "inspections")
    return i.select("inspection_id", V.null_non_finite(F.col("score"), T.StringType()).alias("score"),
                    V.null_non_finite(F.col("rating"), T.DoubleType()).alias("rating"), "inspector")


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notes without carriage returns, and additionally trimmed for MySQL."""
    i = table(spark, source_dir, "inspections")
    clean = V.remove_carriage_returns(F.col("note"))
    return i.select("inspection_id", clean.alias("note_clean"), V.trim_space(clean).alias("note_mysql"))


def cast_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score to double and amount to a 64-bit integer, failures kept in reject columns."""
    i = table(spark, source_dir, "inspections")
    score = V.lenient_double(F.col("score"))
    amount = V.lenient_long(F.col("amount"))
    return i.select("inspection_id", score.alias("score_value"), V.reject_of(F.col("score"), score).alias("score_reject"),
                    amount.alias("amount_value"), V.reject_of(F.col("amount"), amount).alias("amount_reject"))


def normalize_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspection times as MySQL DATETIME text and as ISO UTC text."""
    i = table(spark, source_dir, "inspections")
    t = F.col("inspected_at")
    return i.select("inspection_id", "inspected_at", V.mysql_datetime_text(t).alias("mysql_text"),
                    V.utc_iso_text(t).alias("iso_text"))


def drop_timezone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspection times without their zone, keeping the wall-clock time."""
    i = table(spark, source_dir, "inspections")
    return i.select("inspection_id", V.drop_timezone(F.col("inspected_at"), T.StringType()).alias("inspected_local"),
                    "received_at")


DECIMAL_TO_TEXT_SQL = r"""
SELECT inspection_id, amount AS amount_text, digits, digits <= 38 AS fits_decimal
FROM (SELECT inspection_id, amount,
             CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?')
                  THEN CAST(length(regexp_replace(amount, '[^0-9]', '', 'g')) AS INTEGER) END AS digits
      FROM inspections)
"""


def decimal_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact amounts kept as text, with their digit count and whether they fit DECIMAL(38)."""
    i = table(spark, source_dir, "inspections")
    a = F.col("amount")
    return i.select("inspection_id", a.alias("amount_text"), V.decimal_digits(a).alias("digits"),
                    V.fits_decimal38(a).alias("fits_decimal"))


def nested_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags and contact as JSON text, NULL fields kept as null and non-ASCII kept as is."""
    i = table(spark, source_dir, "inspections")
    return i.select("inspection_id", V.to_json_text(F.col("tags")).alias("tags_json"),
                    V.to_json_text(F.col("contact")).alias("contact_json"))


VALIDATE_JSON_SQL = "SELECT inspection_id, findings, json_valid(findings) AS is_valid FROM inspections"


def validate_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each findings text is exactly one complete JSON value."""
    i = table(spark, source_dir, "inspections")
    return i.select("inspection_id", "findings", V.is_valid_json(F.col("findings")).alias("is_valid"))


def add_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyless meal-program table with a content-derived key unique per row."""
    return surrogate(table(spark, source_dir, "frpm"), "row_key")


def conform_to_target(spark: SparkSession, source_dir: str, target: str = "mysql") -> DataFrame:
    """Conform every source table to ``target`` and report, per column, the rule, types and values nulled.

    One aggregation per table counts, for each column, the values that were
    present in the source and are NULL after conforming.
    """
    cat = catalog(spark, source_dir)
    frames = []
    for name, df in sources(spark, source_dir).items():
        steps = conform_plan(df, target, cat.table(name))
        conformed = apply_conform_plan(df, steps)
        pairs = df.select(*[F.col(f"`{s['source']}`").alias(f"s{i}") for i, s in enumerate(steps)],
                          *[conformed_column(df, s).alias(f"t{i}") for i, s in enumerate(steps)])
        aggs = [F.count_if(F.col(f"s{i}").isNotNull() & F.col(f"t{i}").isNull()).alias(f"n{i}")
                for i in range(len(steps))]
        structs = [F.struct(F.lit(s["source"]).alias("column_name"), F.lit(s["target"]).alias("target_name"),
                            F.lit(df.schema[s["source"]].dataType.simpleString()).alias("source_type"),
                            F.lit(s["type"]).alias("target_type"),
                            F.lit(conformed.schema[s["target"]].dataType.simpleString()).alias("target_spark_type"),
                            F.lit(s["rule"]).alias("rule"), F.col(f"n{i}").cast("long").alias("nulled_values"))
                   for i, s in enumerate(steps)]
        frames.append(pairs.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    return reduce(lambda a, b: a.unionByName(b), frames)


def default_cleaning(df: DataFrame) -> DataFrame:
    """The conversion applied by ``custom_transform`` when none is given: MySQL text cleaning."""
    return df.select(*[V.mysql_clean_text(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def custom_transform(spark: SparkSession, source_dir: str,
                     transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Migrate the source tables with user code run on each between export and load, and say what it changed.

    ``transforms`` maps table names to importable functions; by default every table is cleaned for MySQL.  The code's
    names are saved in the plan, so a replay runs them again.  One row per table: the load's counts and the number of
    source rows that do not reach the load as they were.
    """
    out, tables = work_dir(spark, "custom_transform"), sources(spark, source_dir)
    chosen = dict.fromkeys(tables, default_cleaning) if transforms is None else transforms
    report = migrate_database(spark, tables, catalog(spark, source_dir), "mysql", f"{out}/target", transforms=chosen)
    changed = []
    for name, df in tables.items():
        count = F.lit(0).cast("long")
        if name in chosen:
            after = chosen[name](df)
            # A changed set of columns changes every row.
            count = (count_differences(df, after).select("missing").scalar()
                     if after.columns == df.columns else df.select(F.count(F.lit(1))).scalar())
        changed.append(spark.range(1).select(F.lit(name).alias("table_name"), count.cast("long").alias("changed_rows")))
    return report.drop("load_order").join(reduce(DataFrame.unionByName, changed), "table_name")


MAP_CATALOG_TYPES_SQL = (
    "WITH m(k, v) AS (VALUES "
    + ", ".join(f"('{k}', '{v}')" for k, v in MYSQL_DIRECT_COPY.items())
    + """)
SELECT c.table_name, c.column_name,
       CASE WHEN starts_with(lower(c.udt_name), '_') THEN 'LONGTEXT'
            ELSE coalesce(mu.v, md.v,
                          CASE WHEN lower(c.data_type) IN ('character varying', 'varchar', 'character', 'char')
                               THEN 'TEXT' END,
                          'LONGTEXT') END AS mysql_type
FROM column_catalog c
LEFT JOIN m mu ON mu.k = lower(c.udt_name)
LEFT JOIN m md ON md.k = lower(c.data_type)
""")


def map_catalog_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog column's MySQL type under the direct copy's fixed type map."""
    c = table(spark, source_dir, "column_catalog")
    return c.select("table_name", "column_name",
                    mysql_type_column(F.col("udt_name"), F.col("data_type")).alias("mysql_type"))


def load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load depth and position of every catalog table, parents before children."""
    cat = catalog(spark, source_dir)
    names = sorted(set(cat.tables()) | {fk.fk_table for fk in cat.foreign_keys()})
    edges = [(fk.table_name, fk.fk_table) for fk in cat.foreign_keys()]
    return spark.createDataFrame(order_tables(names, edges), "table_name string, depth int, load_position int")

