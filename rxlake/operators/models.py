"""Staging, fact and dimension models over the raw prescriber table.

Staging and fact are lazy projections that Catalyst inlines into whatever
reads them, so they cost no pass over the data of their own.  The dimensions
are distinct values of one column, classified after the distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions import taxonomy
from rxlake.functions.measures import ratio

STG_COLUMNS = [
    "prscrbr_npi", "prscrbr_last_org_name", "prscrbr_first_name", "prscrbr_type",
    "prscrbr_city", "prscrbr_state_abrvtn", "brnd_name", "gnrc_name",
    "total_claims", "total_beneficiaries", "total_drug_cost", "report_year",
]
FCT_COLUMNS = STG_COLUMNS[:-1] + ["avg_cost_per_claim", "report_year"]


def stg_prescribers(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging layer: the twelve columns the models use, renamed, one row per
    raw row.  Nothing is filtered, trimmed or deduplicated.  Columns named in
    ``extra`` are carried along after the twelve."""
    return raw.select(
        "prscrbr_npi", "prscrbr_last_org_name", "prscrbr_first_name", "prscrbr_type",
        "prscrbr_city", "prscrbr_state_abrvtn", "brnd_name", "gnrc_name",
        F.col("tot_clms").cast("bigint").alias("total_claims"),
        F.col("tot_benes").cast("bigint").alias("total_beneficiaries"),
        F.col("tot_drug_cst").cast("double").alias("total_drug_cost"),
        F.col("report_year").cast("int").alias("report_year"),
        *extra,
    )


def fct_prescriptions(stg: DataFrame) -> DataFrame:
    """Prescription fact: a NULL specialty becomes ``Unknown`` (merging with
    the literal value) and a row-level cost per claim is added.  Columns
    beyond the staging twelve are carried along at the end."""
    extra = [c for c in stg.columns if c not in STG_COLUMNS]
    return stg.select(
        "prscrbr_npi", "prscrbr_last_org_name", "prscrbr_first_name",
        F.coalesce(F.col("prscrbr_type"), F.lit("Unknown")).alias("prscrbr_type"),
        "prscrbr_city", "prscrbr_state_abrvtn", "brnd_name", "gnrc_name",
        "total_claims", "total_beneficiaries", "total_drug_cost",
        ratio("total_drug_cost", "total_claims").alias("avg_cost_per_claim"),
        "report_year",
        *extra,
    )


def fact_from_raw(raw: DataFrame) -> DataFrame:
    """Shortcut for ``fct_prescriptions(stg_prescribers(raw))``."""
    return fct_prescriptions(stg_prescribers(raw))


def fct_with_day_supply(raw: DataFrame) -> DataFrame:
    """The fact with days supplied (``tot_day_suply``) as a 14th column,
    ``total_day_supply``; the first 13 columns equal the fact's."""
    with_days = raw.withColumn("total_day_supply", F.col("tot_day_suply").cast("bigint"))
    return fct_prescriptions(stg_prescribers(with_days, extra=("total_day_supply",)))


def dim_geography(stg: DataFrame) -> DataFrame:
    """One row per distinct non-null state code with its name and region.

    The distinct runs before classification, so the CASE expressions are
    evaluated once per code rather than once per row."""
    codes = (
        stg.select(F.col("prscrbr_state_abrvtn").alias("state_code"))
        .where(F.col("state_code").isNotNull())
        .distinct()
    )
    return codes.select(
        "state_code",
        taxonomy.state_name("state_code").alias("state_name"),
        taxonomy.region("state_code").alias("region"),
    )


def dim_specialty(fct: DataFrame) -> DataFrame:
    """One row per distinct specialty of the fact with its specialty group."""
    specialties = fct.select(F.col("prscrbr_type").alias("specialty")).distinct()
    return specialties.select(
        "specialty",
        taxonomy.specialty_group("specialty").alias("specialty_group"),
    )


# Plain SQL of the same results over the raw table ``rx_prescriber_drug``, used to test the
# models above.
STG_PRESCRIBERS_SQL = """
SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name, prscrbr_type, prscrbr_city,
       prscrbr_state_abrvtn, brnd_name, gnrc_name, CAST(tot_clms AS BIGINT) AS total_claims,
       CAST(tot_benes AS BIGINT) AS total_beneficiaries,
       CAST(tot_drug_cst AS DOUBLE) AS total_drug_cost, CAST(report_year AS INTEGER) AS report_year
FROM rx_prescriber_drug
"""

FCT_PRESCRIPTIONS_SQL = """
SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name,
       COALESCE(prscrbr_type, 'Unknown') AS prscrbr_type, prscrbr_city, prscrbr_state_abrvtn,
       brnd_name, gnrc_name, CAST(tot_clms AS BIGINT) AS total_claims,
       CAST(tot_benes AS BIGINT) AS total_beneficiaries,
       CAST(tot_drug_cst AS DOUBLE) AS total_drug_cost,
       CAST(tot_drug_cst AS DOUBLE) / NULLIF(tot_clms, 0) AS avg_cost_per_claim,
       CAST(report_year AS INTEGER) AS report_year
FROM rx_prescriber_drug
"""

FCT_WITH_DAY_SUPPLY_SQL = """
SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name,
       COALESCE(prscrbr_type, 'Unknown') AS prscrbr_type, prscrbr_city, prscrbr_state_abrvtn,
       brnd_name, gnrc_name, CAST(tot_clms AS BIGINT) AS total_claims,
       CAST(tot_benes AS BIGINT) AS total_beneficiaries,
       CAST(tot_drug_cst AS DOUBLE) AS total_drug_cost,
       CAST(tot_drug_cst AS DOUBLE) / NULLIF(tot_clms, 0) AS avg_cost_per_claim,
       CAST(report_year AS INTEGER) AS report_year,
       CAST(tot_day_suply AS BIGINT) AS total_day_supply
FROM rx_prescriber_drug
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT state_code, {taxonomy.state_name_sql('state_code')} AS state_name,
       {taxonomy.region_sql('state_code')} AS region
FROM (SELECT DISTINCT prscrbr_state_abrvtn AS state_code FROM rx_prescriber_drug
      WHERE prscrbr_state_abrvtn IS NOT NULL)
"""

DIM_SPECIALTY_SQL = f"""
SELECT specialty, {taxonomy.specialty_group_sql('specialty')} AS specialty_group
FROM (SELECT DISTINCT COALESCE(prscrbr_type, 'Unknown') AS specialty FROM rx_prescriber_drug)
"""


def join_geography(fct: DataFrame, geography: DataFrame) -> DataFrame:
    """The fact with state_name and region from the geography dimension.

    A left join on the state code: a NULL or unknown code keeps its row with
    NULL attributes.  The dimension holds one row per distinct code; adaptive
    execution broadcasts it when its measured size allows."""
    geo = geography.select(
        F.col("state_code").alias("_geo_code"), "state_name", "region"
    )
    return fct.join(geo, fct["prscrbr_state_abrvtn"] == geo["_geo_code"], "left").drop("_geo_code")


def join_specialty(fct: DataFrame, specialty: DataFrame) -> DataFrame:
    """The fact with specialty_group from the specialty dimension."""
    spec = specialty.select(F.col("specialty").alias("_spec"), "specialty_group")
    return fct.join(spec, fct["prscrbr_type"] == spec["_spec"], "left").drop("_spec")


def join_star(fct: DataFrame, geography: DataFrame, specialty: DataFrame) -> DataFrame:
    """The fact with both dimensions' attributes."""
    return join_specialty(join_geography(fct, geography), specialty)
