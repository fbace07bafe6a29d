"""Where SQL dialects disagree, shown on the school tables.

Each job answers one question the way the named dialects do, using the
``Column`` functions of ``tableferry.functions.dialect``.  The SQL beside a
job states the expected answer in standard SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import dialect as D
from tableferry.functions.values import json_scalar
from tableferry.jobs.common import table
from tableferry.operators.ordering import global_positions

DIALECT_DIVIDE_SQL = """
SELECT cds,
       CASE WHEN NumTstTakr = 0 THEN NULL ELSE CAST(trunc(CAST(NumGE1500 AS DOUBLE) / NumTstTakr) AS BIGINT) END AS sqlite_div,
       CASE WHEN NumTstTakr = 0 THEN NULL ELSE CAST(NumGE1500 AS DOUBLE) / NumTstTakr END AS real_div
FROM satscores
"""


def dialect_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQLite's truncating integer division beside real division, NULL for a zero divisor."""
    t = table(spark, source_dir, "satscores")
    return t.select("cds", D.sqlite_int_divide(F.col("NumGE1500"), F.col("NumTstTakr")).alias("sqlite_div"),
                    D.real_divide(F.col("NumGE1500"), F.col("NumTstTakr")).alias("real_div"))


DIALECT_CAST_SQL = r"""
SELECT CDSCode,
       CASE WHEN Zip IS NULL THEN NULL WHEN regexp_extract(Zip, '^\s*([+-]?\d+)', 1) = '' THEN 0
            ELSE CAST(regexp_extract(Zip, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS zip_sqlite,
       CASE WHEN regexp_full_match(regexp_replace(Zip, '^\s+|\s+$', '', 'g'), '[+-]?\d+')
            THEN TRY_CAST(regexp_replace(Zip, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip_strict,
       CASE WHEN Phone IS NULL THEN NULL WHEN regexp_extract(Phone, '^\s*([+-]?\d+)', 1) = '' THEN 0
            ELSE CAST(regexp_extract(Phone, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS phone_sqlite
FROM schools
"""


def dialect_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text-to-integer casts the SQLite way (numeric prefix, else 0) beside a strict cast."""
    s = table(spark, source_dir, "schools")
    return s.select("CDSCode", D.sqlite_cast_integer(F.col("Zip")).alias("zip_sqlite"),
                    D.strict_cast_integer(F.col("Zip")).alias("zip_strict"),
                    D.sqlite_cast_integer(F.col("Phone")).alias("phone_sqlite"))


DIALECT_NULL_ORDER_SQL = """
SELECT cds,
       row_number() OVER (ORDER BY AvgScrMath ASC NULLS FIRST, cds ASC) AS sqlite_pos,
       row_number() OVER (ORDER BY AvgScrMath ASC NULLS LAST, cds ASC) AS postgres_pos
FROM satscores
"""


def dialect_null_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row positions by math score with SQLite's (NULL first) and PostgreSQL's (NULL last) default."""
    t = table(spark, source_dir, "satscores").select("cds", "AvgScrMath")
    a = global_positions(t, [D.sort_key(F.col("AvgScrMath"), "sqlite"), F.col("cds").asc()], "sqlite_pos")
    b = global_positions(t, [D.sort_key(F.col("AvgScrMath"), "postgresql"), F.col("cds").asc()], "postgres_pos")
    return a.select("cds", "sqlite_pos").join(b.select("cds", "postgres_pos"), "cds")


DIALECT_COMPARE_SQL = """
SELECT CDSCode, DOC, DOC = '52' AS sqlite_eq_52, DOC = '0' AS sqlite_eq_0,
       CASE WHEN DOC IS NULL THEN NULL ELSE coalesce(TRY_CAST(DOC AS BIGINT) = 0, false) END AS numeric_eq_0
FROM schools
"""


def dialect_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """A text code compared with numbers: as text (SQLite) and as an integer."""
    s = table(spark, source_dir, "schools")
    doc = F.col("DOC")
    return s.select("CDSCode", "DOC", D.sqlite_text_equals_number(doc, 52).alias("sqlite_eq_52"),
                    D.sqlite_text_equals_number(doc, 0).alias("sqlite_eq_0"),
                    D.numeric_text_equals(doc, 0).alias("numeric_eq_0"))


DIALECT_PATTERN_MATCH_SQL = r"""
SELECT CDSCode,
       contains(translate(School, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'academy') AS sqlite_like,
       School LIKE '%academy%' AS postgres_like,
       School ILIKE '%academy%' AS ilike,
       regexp_full_match(School, '(?s)St\. .*') AS starts_st
FROM schools
"""


def dialect_pattern_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """'%academy%' as SQLite LIKE, PostgreSQL LIKE and ILIKE, and an anchored regular expression."""
    s = table(spark, source_dir, "schools")
    name = F.col("School")
    return s.select("CDSCode", D.sqlite_like_contains(name, "academy").alias("sqlite_like"),
                    D.postgres_like_contains(name, "academy").alias("postgres_like"),
                    D.ilike_contains(name, "academy").alias("ilike"),
                    D.regex_full_match(name, r"St\. .*").alias("starts_st"))


DIALECT_STRINGS_SQL = """
SELECT CDSCode, substr(School, 1, 3) AS sub0, CAST(instr(School, 'a') AS INTEGER) AS pos_a,
       CAST(length(School) AS INTEGER) AS name_len, School || ' (' || City || ')' AS label
FROM schools
"""


def dialect_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQLite substr from index 0, instr, length in code points and ``||``."""
    s = table(spark, source_dir, "schools")
    name = F.col("School")
    return s.select("CDSCode", D.sqlite_substr(name, 0, 4).alias("sub0"),
                    D.position_of(name, "a").alias("pos_a"), F.length(name).alias("name_len"),
                    D.sqlite_concat(name, F.lit(" ("), F.col("City"), F.lit(")")).alias("label"))


DIALECT_DATES_SQL = """
SELECT CDSCode, strftime(OpenDate, '%Y') AS open_year, CAST(month(OpenDate) AS INTEGER) AS open_month,
       CAST(date_trunc('quarter', OpenDate) AS DATE) AS quarter_start,
       ClosedDate > DATE '2000-01-01' AS closed_after_2000
FROM schools
"""


def dialect_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year as text, month, quarter start and a comparison with a date literal."""
    s = table(spark, source_dir, "schools")
    return s.select("CDSCode", D.year_text(F.col("OpenDate")).alias("open_year"),
                    F.month("OpenDate").alias("open_month"), D.quarter_start(F.col("OpenDate")).alias("quarter_start"),
                    (F.col("ClosedDate") > F.lit("2000-01-01").cast("date")).alias("closed_after_2000"))


DIALECT_JSON_VALUE_SQL = """
SELECT inspection_id,
       CASE WHEN json_valid(findings) THEN json_extract_string(findings, '$.severity') END AS severity,
       CASE WHEN json_valid(findings) THEN json_extract_string(findings, '$.k') END AS k,
       CASE WHEN json_valid(findings) THEN json_extract_string(findings, '$.items[0]') END AS first_item
FROM inspections
"""


def dialect_json_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scalars at keys of JSON text (``->>``, JSON_VALUE); NULL for invalid JSON or missing keys."""
    i = table(spark, source_dir, "inspections")
    f = F.col("findings")
    return i.select("inspection_id", json_scalar(f, "$.severity").alias("severity"),
                    json_scalar(f, "$.k").alias("k"), json_scalar(f, "$.items[0]").alias("first_item"))


DIALECT_ANY_ALL_SQL = """
SELECT s.CDSCode,
       EXISTS (SELECT 1 FROM satscores t WHERE t.cds = s.CDSCode AND t.AvgScrMath > 600) AS in_any,
       CASE WHEN EXISTS (SELECT 1 FROM satscores t WHERE t.cds = s.CDSCode AND t.AvgScrMath <= 500) THEN false
            WHEN EXISTS (SELECT 1 FROM satscores t WHERE t.cds = s.CDSCode AND t.AvgScrMath IS NULL) THEN NULL
            ELSE true END AS all_above_500
FROM schools s
"""


def dialect_any_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """ANY (EXISTS) and ALL (NOT EXISTS) membership of schools in high-score sets.

    Scores are reduced to one row per school before the join, so the join's
    right side is unique per key.
    """
    s = table(spark, source_dir, "schools").select("CDSCode")
    m = F.col("AvgScrMath")
    per = table(spark, source_dir, "satscores").groupBy(F.col("cds").alias("CDSCode")).agg(
        F.max(F.coalesce(m > 600, F.lit(False))).alias("_any"),
        F.max(F.coalesce(m <= 500, F.lit(False))).alias("_fail"),
        F.max(m.isNull()).alias("_null"))
    j = s.join(per, "CDSCode", "left")
    all_above = (F.when(F.col("_fail"), F.lit(False)).when(F.col("_null"), F.lit(None).cast("boolean"))
                 .otherwise(F.lit(True)))
    return j.select("CDSCode", F.coalesce(F.col("_any"), F.lit(False)).alias("in_any"),
                    all_above.alias("all_above_500"))


DIALECT_STRING_AGG_SQL = """
SELECT county_code, string_agg(DISTINCT district_name, ', ' ORDER BY district_name) AS districts,
       count(DISTINCT district_name) AS n_districts
FROM frpm GROUP BY county_code
"""


def dialect_string_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county its distinct district names in code-point order, joined (STRING_AGG/GROUP_CONCAT).

    (county, name) pairs are made distinct first, so a hot county sends one
    row per name, not one per school-year.
    """
    f = table(spark, source_dir, "frpm").select("county_code", "district_name").distinct()
    return f.groupBy("county_code").agg(D.ordered_text_join(F.col("district_name")).alias("districts"),
                                        F.count("district_name").alias("n_districts"))


DIALECT_NULL_LOGIC_SQL = """
SELECT cds, AvgScrRead IS DISTINCT FROM AvgScrWrite AS read_vs_write,
       CASE WHEN AvgScrMath IS NULL THEN 'none' WHEN AvgScrMath >= 500 THEN 'high' ELSE 'low' END AS band
FROM satscores
"""


def dialect_null_logic(spark: SparkSession, source_dir: str) -> DataFrame:
    """IS DISTINCT FROM, and IF written as CASE, with NULLs on both sides."""
    t = table(spark, source_dir, "satscores")
    m = F.col("AvgScrMath")
    band = F.when(m.isNull(), "none").when(m >= 500, "high").otherwise("low")
    return t.select("cds", D.is_distinct_from(F.col("AvgScrRead"), F.col("AvgScrWrite")).alias("read_vs_write"),
                    band.alias("band"))
