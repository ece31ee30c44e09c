"""The four marts: spend by state, by specialty, by prescriber and by drug pair.

Each mart is defined as the fact left-joined to its dimensions and grouped.
The dimensions are functions of their key (a state code's name and region, a
specialty's group), and every dimension key is itself a grouping key, so the
marts aggregate the fact first and classify the few aggregated keys after.
That gives the same rows as joining first, but skips a second scan of the
fact to build the dimension and a join on every fact row.

Sums of money are exact to the cent (see ``measures.money_sum``); distinct
counts are exact.  With one distinct count per aggregate, Spark plans a
partial aggregate on (keys, NPI) before the exchange, so a large state does
not become one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions import taxonomy
from rxlake.functions.measures import money_sum, money_sum_sql, ratio, to_minor_units

MART_NAMES = [
    "mart_drug_spend_by_state",
    "mart_specialty_summary",
    "mart_top_prescribers",
    "mart_brand_generic_summary",
]
#: Marts that come out the same from ``prescriber_totals`` as from the fact.
PRESCRIBER_MARTS = ["mart_drug_spend_by_state", "mart_specialty_summary", "mart_top_prescribers"]


def prescriber_totals(fct: DataFrame) -> DataFrame:
    """The fact without its drugs: one row per prescriber, their attributes and year.

    Costs are exact decimals, so that sums of these sums are exact too."""
    cents = F.sum(to_minor_units("total_drug_cost")).cast("decimal(20,0)")
    return fct.groupBy(
        "prscrbr_npi", "prscrbr_first_name", "prscrbr_last_org_name", "prscrbr_city", "prscrbr_state_abrvtn",
        "prscrbr_type", "report_year",
    ).agg(
        (cents * F.lit(Decimal("0.01"))).alias("total_drug_cost"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_beneficiaries").alias("total_beneficiaries"),
    )


def _totals() -> list:
    return [
        money_sum("total_drug_cost").alias("total_drug_spend"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("total_beneficiaries").cast("bigint").alias("total_beneficiaries"),
    ]


def mart_drug_spend_by_state(fct: DataFrame) -> DataFrame:
    """Spend, claims, beneficiaries and providers per state code and year.

    A NULL state code is its own group with NULL name and region."""
    agg = fct.groupBy(
        F.col("prscrbr_state_abrvtn").alias("state_code"), "report_year"
    ).agg(*_totals(), F.count_distinct("prscrbr_npi").alias("total_providers"))
    return agg.select(
        "state_code",
        taxonomy.state_name("state_code").alias("state_name"),
        taxonomy.region("state_code").alias("region"),
        "report_year",
        "total_drug_spend",
        "total_claims",
        "total_beneficiaries",
        "total_providers",
        ratio("total_drug_spend", "total_claims").alias("avg_cost_per_claim"),
        ratio("total_drug_spend", "total_beneficiaries").alias("cost_per_beneficiary"),
        ratio("total_claims", "total_providers").alias("claims_per_provider"),
    )


def mart_specialty_summary(fct: DataFrame) -> DataFrame:
    """Spend, claims, beneficiaries and prescribers per specialty and year."""
    agg = fct.groupBy(F.col("prscrbr_type").alias("specialty"), "report_year").agg(
        *_totals(), F.count_distinct("prscrbr_npi").alias("total_prescribers")
    )
    return agg.select(
        "specialty",
        taxonomy.specialty_group("specialty").alias("specialty_group"),
        "report_year",
        "total_drug_spend",
        "total_claims",
        "total_beneficiaries",
        "total_prescribers",
        ratio("total_drug_spend", "total_claims").alias("avg_cost_per_claim"),
    )


def mart_top_prescribers(fct: DataFrame) -> DataFrame:
    """Totals per prescriber, their attributes and year; unranked.

    An NPI seen with two cities or names in a year gives two rows."""
    agg = fct.groupBy(
        "prscrbr_npi",
        "prscrbr_first_name",
        "prscrbr_last_org_name",
        "prscrbr_city",
        "prscrbr_state_abrvtn",
        F.col("prscrbr_type").alias("specialty"),
        "report_year",
    ).agg(*_totals())
    return agg.select(
        "prscrbr_npi",
        "prscrbr_first_name",
        "prscrbr_last_org_name",
        "prscrbr_city",
        "prscrbr_state_abrvtn",
        taxonomy.state_name("prscrbr_state_abrvtn").alias("state_name"),
        "specialty",
        taxonomy.specialty_group("specialty").alias("specialty_group"),
        "report_year",
        "total_drug_spend",
        "total_claims",
        "total_beneficiaries",
        ratio("total_drug_spend", "total_claims").alias("avg_cost_per_claim"),
    )


def mart_brand_generic_summary(fct: DataFrame) -> DataFrame:
    """Totals per year and brand-generic name pair, labelled Brand or Generic."""
    agg = fct.groupBy("report_year", "brnd_name", "gnrc_name").agg(
        *_totals(), F.count_distinct("prscrbr_npi").alias("total_prescribers")
    )
    return agg.select(
        "report_year",
        "brnd_name",
        "gnrc_name",
        taxonomy.brand_generic("brnd_name", "gnrc_name").alias("brand_generic"),
        "total_drug_spend",
        "total_claims",
        "total_beneficiaries",
        "total_prescribers",
        ratio("total_drug_spend", "total_claims").alias("avg_cost_per_claim"),
        ratio("total_drug_spend", "total_beneficiaries").alias("avg_cost_per_beneficiary"),
    )


def build_mart(name: str, fct: DataFrame) -> DataFrame:
    """The mart called ``name`` over the fact ``fct``."""
    return {
        "mart_drug_spend_by_state": mart_drug_spend_by_state,
        "mart_specialty_summary": mart_specialty_summary,
        "mart_top_prescribers": mart_top_prescribers,
        "mart_brand_generic_summary": mart_brand_generic_summary,
    }[name](fct)


# Plain SQL of the same results over the raw table ``rx_prescriber_drug``: each mart written
# the plain way, as the fact joined to its dimension and grouped.
FACT_SQL = """
SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name,
       COALESCE(prscrbr_type, 'Unknown') AS prscrbr_type, prscrbr_city, prscrbr_state_abrvtn,
       brnd_name, gnrc_name, tot_clms AS total_claims, tot_benes AS total_beneficiaries,
       tot_drug_cst AS total_drug_cost, report_year
FROM rx_prescriber_drug
"""
GEO_SQL = f"""
SELECT state_code, {taxonomy.state_name_sql('state_code')} AS state_name,
       {taxonomy.region_sql('state_code')} AS region
FROM (SELECT DISTINCT prscrbr_state_abrvtn AS state_code FROM rx_prescriber_drug
      WHERE prscrbr_state_abrvtn IS NOT NULL)
"""
_SPEND = money_sum_sql("f.total_drug_cost")

MART_BRAND_GENERIC_SUMMARY_SQL = f"""
SELECT CAST(f.report_year AS INTEGER) AS report_year, f.brnd_name, f.gnrc_name,
       CASE WHEN f.brnd_name = f.gnrc_name THEN 'Generic' ELSE 'Brand' END AS brand_generic,
       {_SPEND} AS total_drug_spend,
       CAST(SUM(f.total_claims) AS BIGINT) AS total_claims,
       CAST(SUM(f.total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       COUNT(DISTINCT f.prscrbr_npi) AS total_prescribers,
       {_SPEND} / NULLIF(SUM(f.total_claims), 0) AS avg_cost_per_claim,
       {_SPEND} / NULLIF(SUM(f.total_beneficiaries), 0) AS avg_cost_per_beneficiary
FROM ({FACT_SQL}) f
GROUP BY f.report_year, f.brnd_name, f.gnrc_name
"""
