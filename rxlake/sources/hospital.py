"""Typing of the hospital quality-measure feed, and reports over it.

The feed arrives as 18 text columns.  Five are typed: denominator (whole
number), lower and higher estimates (decimal numbers) and the measurement
period's start and end dates.  A row whose non-null value in one of those
five does not convert is quarantined with the names of the failing columns;
the other 13 columns, score included, are copied as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.measures import count_if, ratio
from rxlake.schemas import HOSPITAL_NAMES

NOT_AVAILABLE = "Not Available"
DEFAULT_DATE_FORMAT = "MM/dd/yyyy"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Text of the comparison with the national rate, as the feed spells it.
BETTER = "Better Than the National Rate"
NO_DIFFERENT = "No Different Than the National Rate"
WORSE = "Worse Than the National Rate"
TOO_FEW = "Number of Cases Too Small"

TYPED_FIELDS = ["denominator", "lower_estimate", "higher_estimate", "start_date", "end_date"]


def _typed(df: DataFrame, date_format: str) -> dict[str, tuple[Column, Column]]:
    """For each typed field: (converted value, conversion failed)."""
    out = {}
    for name in ("denominator", "lower_estimate", "higher_estimate"):
        text = F.when(F.col(name) != F.lit(NOT_AVAILABLE), F.col(name))
        if name == "denominator":
            value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        else:
            value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        out[name] = (value, text.isNotNull() & value.isNull())
    for name in ("start_date", "end_date"):
        value = F.try_to_date(F.col(name), date_format)
        if date_format == DEFAULT_DATE_FORMAT:
            value = F.when(F.col(name).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), value)
        out[name] = (value, F.col(name).isNotNull() & value.isNull())
    return out


def _failing(df: DataFrame, date_format: str) -> Column:
    """Names of the typed fields whose non-null value does not convert."""
    typed = _typed(df, date_format)
    return F.filter(
        F.array(*[F.when(bad, F.lit(name)) for name, (_, bad) in typed.items()]),
        lambda x: x.isNotNull(),
    )


def hospital_load(feed: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Feed rows whose five typed fields all convert, as the 18-column table."""
    typed = _typed(feed, date_format)
    columns = [typed[n][0].alias(n) if n in typed else F.col(n) for n in HOSPITAL_NAMES]
    return feed.where(F.size(_failing(feed, date_format)) == 0).select(*columns)


def hospital_rejects(feed: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Feed rows that fail typing, as delivered, with the failing column names."""
    return feed.select(*HOSPITAL_NAMES, _failing(feed, date_format).alias("failing_columns")).where(
        F.size("failing_columns") > 0
    )


def hospital_row_count(hospital: DataFrame) -> DataFrame:
    return hospital.agg(F.count(F.lit(1)).alias("row_count"))


def hospital_profile(hospital: DataFrame) -> DataFrame:
    return hospital.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("facility_id").alias("distinct_facilities"),
        F.count_distinct("state").alias("distinct_states"),
        F.count_distinct("measure_id").alias("distinct_measures"),
    )


def hospital_measures_by_state(hospital: DataFrame) -> DataFrame:
    """Rows and distinct facilities per state as written, largest first."""
    return (
        hospital.groupBy("state")
        .agg(F.count(F.lit(1)).alias("measure_rows"),
             F.count_distinct("facility_id").alias("distinct_facilities"))
        .orderBy(F.desc("measure_rows"), F.asc_nulls_last("state"))
    )


def hospital_preview(hospital: DataFrame, n: int = 10) -> DataFrame:
    return hospital.limit(int(n))


def hospital_quality_kpis(hospital: DataFrame) -> DataFrame:
    """Per state and measure: facilities, rows, numeric scores and the
    comparison with the national rate."""
    numeric = F.when(F.col("score").rlike(DECIMAL_PATTERN), F.col("score").try_cast("double"))
    comparison = F.col("compared_to_national")
    return hospital.groupBy("state", "measure_id").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.count(F.lit(1)).alias("rows"),
        F.count(numeric).alias("scored_rows"),
        F.avg(numeric).alias("mean_score"),
        count_if(comparison == F.lit(BETTER)).alias("better"),
        count_if(comparison == F.lit(NO_DIFFERENT)).alias("no_different"),
        count_if(comparison == F.lit(WORSE)).alias("worse"),
        count_if(comparison == F.lit(TOO_FEW)).alias("too_few"),
        count_if(comparison == F.lit(NOT_AVAILABLE)).alias("not_available"),
    )


def hospital_quality_trend(hospital: DataFrame) -> DataFrame:
    """Per facility, measure and measurement period: the mean numeric score
    and its change from the facility's previous period of that measure.

    Periods are ordered by end date, then start date; the window per facility
    and measure holds one row per period, a handful at most."""
    numeric = F.when(F.col("score").rlike(DECIMAL_PATTERN), F.col("score").try_cast("double"))
    periods = hospital.groupBy("facility_id", "measure_id", "start_date", "end_date").agg(
        F.avg(numeric).alias("score"), F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("facility_id", "measure_id").orderBy(
        F.asc_nulls_first("end_date"), F.asc_nulls_first("start_date"))
    return periods.select(
        "facility_id", "measure_id", "start_date", "end_date", "rows", "score",
        F.lag("score").over(w).alias("prev_score"),
    ).withColumn("score_change", F.col("score") - F.col("prev_score"))


def hospital_state_summary(hospital: DataFrame) -> DataFrame:
    """Per non-null state: hospitals, rows worse than the national rate and
    rows with a Better / No Different / Worse comparison."""
    comparison = F.col("compared_to_national")
    return hospital.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count_distinct("facility_id").alias("hospitals"),
        count_if(comparison == F.lit(WORSE)).alias("worse_rows"),
        count_if(comparison.isin(BETTER, NO_DIFFERENT, WORSE)).alias("compared_rows"),
    )


def state_health_overview(state_mart: DataFrame, hospital: DataFrame, year: int | None = None) -> DataFrame:
    """A year's prescription spend per state beside hospital quality results.

    ``year`` defaults to the latest report year of the mart."""
    if year is None:
        latest = state_mart.agg(F.max("report_year").alias("_year"))
        # ``latest`` is one row.
        mart_year = state_mart.join(
            F.broadcast(latest), state_mart["report_year"] == latest["_year"]
        ).drop("_year")
    else:
        mart_year = state_mart.where(F.col("report_year") == F.lit(int(year)))
    rx = mart_year.where(F.col("state_code").isNotNull()).select(
        "state_code", "total_drug_spend", "total_claims", "total_providers"
    )
    hosp = hospital_state_summary(hospital).withColumnRenamed("state", "h_state")
    joined = rx.join(hosp, rx["state_code"] == hosp["h_state"], "full_outer")
    return joined.select(
        F.coalesce("state_code", "h_state").alias("state_code"),
        "total_drug_spend", "total_claims", "total_providers",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("hospitals", "worse_rows", "compared_rows")],
    ).withColumn("worse_share", ratio("worse_rows", "compared_rows"))


# Plain SQL of the same results over the raw feed ``hospital_measure_feed``.
HOSPITAL_TYPED_SQL = r"""
SELECT facility_id, facility_name, address, city_town, state, zip_code, county_parish,
       telephone_number, measure_id, measure_name, compared_to_national,
       CASE WHEN regexp_matches(denominator, '^[+-]?[0-9]+$') THEN TRY_CAST(denominator AS BIGINT) END AS denominator,
       score,
       CASE WHEN regexp_matches(lower_estimate, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(lower_estimate AS DOUBLE) END AS lower_estimate,
       CASE WHEN regexp_matches(higher_estimate, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(higher_estimate AS DOUBLE) END AS higher_estimate,
       footnote,
       CASE WHEN regexp_matches(start_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS start_date,
       CASE WHEN regexp_matches(end_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS end_date,
       denominator AS raw_denominator, lower_estimate AS raw_lower, higher_estimate AS raw_higher,
       start_date AS raw_start, end_date AS raw_end
FROM hospital_measure_feed
"""

HOSPITAL_LOAD_SQL = f"""
SELECT facility_id, facility_name, address, city_town, state, zip_code, county_parish,
       telephone_number, measure_id, measure_name, compared_to_national, denominator, score,
       lower_estimate, higher_estimate, footnote, start_date, end_date
FROM ({HOSPITAL_TYPED_SQL}) t
WHERE (raw_denominator IS NULL OR raw_denominator = 'Not Available' OR denominator IS NOT NULL)
  AND (raw_lower IS NULL OR raw_lower = 'Not Available' OR lower_estimate IS NOT NULL)
  AND (raw_higher IS NULL OR raw_higher = 'Not Available' OR higher_estimate IS NOT NULL)
  AND (raw_start IS NULL OR start_date IS NOT NULL)
  AND (raw_end IS NULL OR end_date IS NOT NULL)
"""

HOSPITAL_ROW_COUNT_SQL = f"SELECT COUNT(*) AS row_count FROM ({HOSPITAL_LOAD_SQL})"

HOSPITAL_PROFILE_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT facility_id) AS distinct_facilities,
       COUNT(DISTINCT state) AS distinct_states, COUNT(DISTINCT measure_id) AS distinct_measures
FROM ({HOSPITAL_LOAD_SQL})
"""

HOSPITAL_MEASURES_BY_STATE_SQL = f"""
SELECT state, COUNT(*) AS measure_rows, COUNT(DISTINCT facility_id) AS distinct_facilities
FROM ({HOSPITAL_LOAD_SQL}) GROUP BY state
ORDER BY measure_rows DESC, state ASC NULLS LAST
"""

HOSPITAL_QUALITY_KPIS_SQL = rf"""
SELECT state, measure_id, COUNT(DISTINCT facility_id) AS facilities, COUNT(*) AS rows,
       COUNT(CASE WHEN regexp_matches(score, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 1 END) AS scored_rows,
       AVG(CASE WHEN regexp_matches(score, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(score AS DOUBLE) END) AS mean_score,
       COUNT(CASE WHEN compared_to_national = 'Better Than the National Rate' THEN 1 END) AS better,
       COUNT(CASE WHEN compared_to_national = 'No Different Than the National Rate' THEN 1 END) AS no_different,
       COUNT(CASE WHEN compared_to_national = 'Worse Than the National Rate' THEN 1 END) AS worse,
       COUNT(CASE WHEN compared_to_national = 'Number of Cases Too Small' THEN 1 END) AS too_few,
       COUNT(CASE WHEN compared_to_national = 'Not Available' THEN 1 END) AS not_available
FROM ({HOSPITAL_LOAD_SQL}) GROUP BY state, measure_id
"""


def _state_health_overview_sql() -> str:
    from rxlake.operators.reports import STATE_YEARS_SQL

    return f"""
WITH m AS ({STATE_YEARS_SQL}),
rx AS (SELECT state_code, total_drug_spend, total_claims, total_providers FROM m
       WHERE report_year = (SELECT MAX(report_year) FROM rx_prescriber_drug) AND state_code IS NOT NULL),
h AS (SELECT state, COUNT(DISTINCT facility_id) AS hospitals,
             COUNT(CASE WHEN compared_to_national = 'Worse Than the National Rate' THEN 1 END) AS worse_rows,
             COUNT(CASE WHEN compared_to_national IN ('Better Than the National Rate',
                   'No Different Than the National Rate', 'Worse Than the National Rate') THEN 1 END) AS compared_rows
      FROM ({HOSPITAL_LOAD_SQL}) WHERE state IS NOT NULL GROUP BY state)
SELECT COALESCE(rx.state_code, h.state) AS state_code, rx.total_drug_spend, rx.total_claims,
       rx.total_providers, CAST(COALESCE(h.hospitals, 0) AS BIGINT) AS hospitals,
       CAST(COALESCE(h.worse_rows, 0) AS BIGINT) AS worse_rows,
       CAST(COALESCE(h.compared_rows, 0) AS BIGINT) AS compared_rows,
       CAST(COALESCE(h.worse_rows, 0) AS DOUBLE) / NULLIF(COALESCE(h.compared_rows, 0), 0) AS worse_share
FROM rx FULL OUTER JOIN h ON rx.state_code = h.state
"""


STATE_HEALTH_OVERVIEW_SQL = _state_health_overview_sql()

HOSPITAL_QUALITY_TREND_SQL = rf"""
WITH p AS (
  SELECT facility_id, measure_id, start_date, end_date, COUNT(*) AS rows,
         AVG(CASE WHEN regexp_matches(score, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(score AS DOUBLE) END) AS score
  FROM ({HOSPITAL_LOAD_SQL}) GROUP BY facility_id, measure_id, start_date, end_date)
SELECT facility_id, measure_id, start_date, end_date, rows, score,
       LAG(score) OVER (PARTITION BY facility_id, measure_id
                        ORDER BY end_date ASC NULLS FIRST, start_date ASC NULLS FIRST) AS prev_score,
       score - LAG(score) OVER (PARTITION BY facility_id, measure_id
                                ORDER BY end_date ASC NULLS FIRST, start_date ASC NULLS FIRST) AS score_change
FROM p
"""
