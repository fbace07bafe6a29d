"""The query shapes a migrated school database must answer, as DataFrame jobs.

Each job reads the source tables from a folder and answers one question in
the style of the migration workload: filters, arithmetic, joins, grouped
and conditional aggregates, distinct, ranking, top-k and paging.  The SQL
constant beside each job states the same question in standard SQL over
tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.jobs.common import table
from tableferry.operators.ordering import global_positions, global_ranks, top_k_per_group

YEAR = "2014-2015"


def county_code(c="CDSCode"):
    return F.substring(F.col(c), 1, 2)


FILTER_PREDICATES_SQL = """
SELECT CDSCode, enrollment_k12 AS enrollment, free_meal_count_k12 AS free_meals
FROM frpm
WHERE academic_year = '2014-2015' AND enrollment_k12 BETWEEN 100 AND 500
  AND (charter_school = 1 OR free_meal_count_k12 IS NOT NULL)
"""


def filter_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """School-years of one year with 100 to 500 pupils that are charters or report free meals."""
    f = table(spark, source_dir, "frpm")
    cond = ((F.col("academic_year") == YEAR) & F.col("enrollment_k12").between(100, 500)
            & ((F.col("charter_school") == 1) | F.col("free_meal_count_k12").isNotNull()))
    return f.where(cond).select(
        "CDSCode", F.col("enrollment_k12").alias("enrollment"), F.col("free_meal_count_k12").alias("free_meals"))


PROJECT_ARITHMETIC_SQL = """
SELECT CDSCode, academic_year,
       CASE WHEN enrollment_k12 = 0 THEN NULL ELSE free_meal_count_k12 / enrollment_k12 END AS free_share,
       abs(enrollment_k12 - enrollment_ages_5_17) AS age_gap
FROM frpm
"""


def project_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-meal share (NULL for a zero or missing enrollment) and the gap between two enrollments."""
    f = table(spark, source_dir, "frpm")
    return f.select("CDSCode", "academic_year",
                    F.try_divide("free_meal_count_k12", "enrollment_k12").alias("free_share"),
                    F.abs(F.col("enrollment_k12") - F.col("enrollment_ages_5_17")).alias("age_gap"))


JOIN_INNER_SQL = """
SELECT f.CDSCode, f.academic_year, s.School, s.Zip, s.Phone
FROM frpm f JOIN schools s ON f.CDSCode = s.CDSCode
WHERE f.charter_school = 1
"""


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charter school-years with their school's directory entry."""
    f = table(spark, source_dir, "frpm").where(F.col("charter_school") == 1).select("CDSCode", "academic_year")
    s = table(spark, source_dir, "schools").select("CDSCode", "School", "Zip", "Phone")
    return f.join(s, "CDSCode").select("CDSCode", "academic_year", "School", "Zip", "Phone")


JOIN_LEFT_SQL = """
SELECT t.cds, t.sname, s.School, s.County
FROM satscores t LEFT JOIN schools s ON t.cds = s.CDSCode
"""


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every test-score row with its school's name and county, NULL where the school is unknown."""
    t = table(spark, source_dir, "satscores").select("cds", "sname")
    s = table(spark, source_dir, "schools").select(F.col("CDSCode").alias("cds"), "School", "County")
    return t.join(s, "cds", "left").select("cds", "sname", "School", "County")


JOIN_DERIVED_TOPK_SQL = """
WITH counts AS (
  SELECT substr(CDSCode, 1, 2) AS county_code, count(*) AS n
  FROM schools WHERE StatusType = 'Active' GROUP BY 1),
top AS (SELECT county_code, n FROM counts ORDER BY n DESC, county_code ASC LIMIT 3)
SELECT s.CDSCode, top.county_code, s.School, top.n AS active_in_county
FROM schools s JOIN top ON substr(s.CDSCode, 1, 2) = top.county_code
WHERE s.StatusType = 'Active'
"""


def join_derived_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active schools in the three counties with the most active schools."""
    s = table(spark, source_dir, "schools").where(F.col("StatusType") == "Active") \
        .select("CDSCode", "School", county_code().alias("county_code"))
    counts = s.groupBy("county_code").agg(F.count(F.lit(1)).alias("active_in_county"))
    top = counts.orderBy(F.col("active_in_county").desc(), F.col("county_code").asc()).limit(3)
    # Three rows at most: broadcasting them is bounded whatever the data size.
    return s.join(F.broadcast(top), "county_code").select("CDSCode", "county_code", "School", "active_in_county")


SCALAR_SUBQUERY_SQL = """
SELECT cds, sname, AvgScrRead FROM satscores
WHERE AvgScrRead = (SELECT max(AvgScrRead) FROM satscores)
"""


def scalar_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with the highest reading score, ties kept."""
    t = table(spark, source_dir, "satscores")
    top = t.select(F.max("AvgScrRead")).scalar()
    return t.where(F.col("AvgScrRead") == top).select("cds", "sname", "AvgScrRead")


AGG_GLOBAL_SQL = """
SELECT count(*) AS row_count, count(NumTstTakr) AS takers_rows, avg(AvgScrMath) AS avg_math,
       min(AvgScrRead) AS min_read, max(AvgScrWrite) AS max_write
FROM satscores
"""


def agg_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table count, non-NULL count, average, minimum and maximum of test scores."""
    t = table(spark, source_dir, "satscores")
    return t.agg(F.count(F.lit(1)).alias("row_count"), F.count("NumTstTakr").alias("takers_rows"),
                 F.avg("AvgScrMath").alias("avg_math"), F.min("AvgScrRead").alias("min_read"),
                 F.max("AvgScrWrite").alias("max_write"))


AGG_COUNT_DISTINCT_SQL = """
SELECT (SELECT count(DISTINCT CDSCode) FROM frpm WHERE academic_year = '2014-2015') AS schools_2014,
       (SELECT count(DISTINCT district_code) FROM frpm) AS districts
"""


def agg_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct schools reporting in one year and distinct districts overall, in one pass."""
    f = table(spark, source_dir, "frpm")
    # Reduce to distinct (school, district, in-year) triples first: map-side combined.
    slim = f.select("CDSCode", "district_code", (F.col("academic_year") == YEAR).alias("in_year")).distinct()
    return slim.agg(F.count_distinct(F.when(F.col("in_year"), F.col("CDSCode"))).alias("schools_2014"),
                    F.count_distinct("district_code").alias("districts"))


AGG_GROUP_HAVING_SQL = """
SELECT county_code, count(*) AS rows, sum(enrollment_k12) AS total_enrollment,
       avg(enrollment_k12) AS avg_enrollment
FROM frpm WHERE academic_year = '2014-2015'
GROUP BY county_code HAVING count(*) >= 3
"""


def agg_group_having(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-county enrollment totals for one year, counties with at least three rows."""
    f = table(spark, source_dir, "frpm").where(F.col("academic_year") == YEAR)
    return (f.groupBy("county_code").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum("enrollment_k12").alias("total_enrollment"),
                                         F.avg("enrollment_k12").alias("avg_enrollment"))
            .where(F.col("rows") >= 3))


AGG_CONDITIONAL_RATIO_SQL = """
SELECT county_code, locally, directly,
       CASE WHEN directly = 0 THEN NULL ELSE 100.0 * CAST(locally AS DOUBLE) / directly END AS ratio
FROM (SELECT substr(CDSCode, 1, 2) AS county_code,
             count(*) FILTER (WHERE FundingType = 'Locally funded') AS locally,
             count(*) FILTER (WHERE FundingType = 'Directly funded') AS directly
      FROM schools GROUP BY 1)
"""


def agg_conditional_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county, locally funded schools as a percentage of directly funded ones."""
    s = table(spark, source_dir, "schools")
    counts = s.groupBy(county_code().alias("county_code")).agg(
        F.count_if(F.col("FundingType") == "Locally funded").alias("locally"),
        F.count_if(F.col("FundingType") == "Directly funded").alias("directly"))
    return counts.withColumn("ratio", F.try_divide(F.col("locally") * F.lit(100.0), F.col("directly").cast("double")))


SELECT_DISTINCT_SQL = "SELECT DISTINCT County, City FROM schools"


def select_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (County, City) pairs, compared exactly."""
    return table(spark, source_dir, "schools").select("County", "City").distinct()


WINDOW_RANK_SQL = """
SELECT cds, AvgScrMath,
       CAST(rank() OVER (ORDER BY AvgScrMath DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (ORDER BY AvgScrMath DESC) AS INTEGER) AS drnk,
       CAST(row_number() OVER (ORDER BY AvgScrMath DESC, cds ASC) AS INTEGER) AS rn
FROM satscores WHERE rtype = 'S' AND AvgScrMath IS NOT NULL
"""


def window_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """RANK, DENSE_RANK and ROW_NUMBER of school math scores over the whole table.

    Computed with range partitioning and per-partition offsets, never by a
    window that sorts the whole table in one task.
    """
    t = table(spark, source_dir, "satscores").where(
        (F.col("rtype") == "S") & F.col("AvgScrMath").isNotNull()).select("cds", "AvgScrMath")
    numbered = global_positions(t, [F.col("AvgScrMath").desc(), F.col("cds").asc()], name="rn")
    ranked = global_ranks(numbered, "AvgScrMath", descending=True, rank="rnk", dense="drnk")
    return ranked.select("cds", "AvgScrMath", "rnk", "drnk", F.col("rn").cast("int").alias("rn"))


WINDOW_TOPK_PER_GROUP_SQL = """
SELECT county_code, CDSCode, enrollment, rnk FROM (
  SELECT county_code, CDSCode, enrollment_k12 AS enrollment,
         CAST(rank() OVER (PARTITION BY county_code ORDER BY enrollment_k12 DESC) AS INTEGER) AS rnk
  FROM frpm WHERE academic_year = '2014-2015' AND enrollment_k12 IS NOT NULL)
WHERE rnk <= 3
"""


def window_topk_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three largest school-years by enrollment in each county for one year, ties kept."""
    f = table(spark, source_dir, "frpm").where(
        (F.col("academic_year") == YEAR) & F.col("enrollment_k12").isNotNull()) \
        .select("county_code", "CDSCode", F.col("enrollment_k12").alias("enrollment"))
    top = top_k_per_group(f, ["county_code"], [F.col("enrollment").desc()], 3)
    return top.select("county_code", "CDSCode", "enrollment", F.col("rnk").cast("int"))


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frpm_count_k12 DESC, CDSCode ASC, school_name ASC NULLS FIRST) AS INTEGER) AS pos,
       CDSCode, school_name, frpm_count_k12 AS frpm_count
FROM (SELECT DISTINCT * FROM frpm WHERE academic_year = '2014-2015' AND frpm_count_k12 IS NOT NULL)
ORDER BY pos LIMIT 10
"""


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten distinct school-years of one year with the most free or reduced-price meals."""
    f = table(spark, source_dir, "frpm").where(
        (F.col("academic_year") == YEAR) & F.col("frpm_count_k12").isNotNull()).distinct()
    order = [F.col("frpm_count_k12").desc(), F.col("CDSCode").asc(), F.col("school_name").asc_nulls_first()]
    ten = f.orderBy(*order).limit(10)
    w = Window.orderBy(*order)  # ten rows
    return ten.select(F.row_number().over(w).cast("int").alias("pos"), "CDSCode", "school_name",
                      F.col("frpm_count_k12").alias("frpm_count"))


LIMIT_OFFSET_SQL = """
SELECT pos, cds, AvgScrRead FROM (
  SELECT CAST(row_number() OVER (ORDER BY AvgScrRead DESC, cds ASC) AS INTEGER) AS pos, cds, AvgScrRead
  FROM satscores WHERE AvgScrRead IS NOT NULL)
WHERE pos BETWEEN 11 AND 15
"""


def limit_offset(spark: SparkSession, source_dir: str, skip: int = 10, take: int = 5) -> DataFrame:
    """A page of schools by reading score: skip ``skip`` rows, take ``take``."""
    t = table(spark, source_dir, "satscores").where(F.col("AvgScrRead").isNotNull()).select("cds", "AvgScrRead")
    order = [F.col("AvgScrRead").desc(), F.col("cds").asc()]
    page = t.orderBy(*order).offset(skip).limit(take)
    w = Window.orderBy(*order)  # one page of rows
    return page.select((F.row_number().over(w) + skip).cast("int").alias("pos"), "cds", "AvgScrRead")
