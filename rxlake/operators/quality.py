"""Data-quality checks on the built models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.measures import from_minor_units, to_minor_units

# The not-null checks of the warehouse: model and the columns that must
# never be null in it.
NOT_NULL_CHECKS: list[tuple[str, list[str]]] = [
    ("stg_prescribers", ["prscrbr_npi", "report_year", "total_drug_cost"]),
    ("fct_prescriptions", ["prscrbr_npi", "report_year"]),
    ("mart_drug_spend_by_state", ["state_code", "report_year", "total_drug_spend"]),
    ("mart_specialty_summary", ["specialty", "total_drug_spend"]),
    ("mart_top_prescribers", ["prscrbr_npi", "total_drug_spend"]),
    ("mart_brand_generic_summary", ["brand_generic", "total_drug_spend"]),
]


def not_null_suite(built: dict[str, DataFrame]) -> DataFrame:
    """One row per check: model, column, rows where it is null, passed.

    Each model is read once: all of its checked columns are counted in one
    aggregate and unpivoted."""
    parts = []
    for model, columns in NOT_NULL_CHECKS:
        counts = built[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        parts.append(
            counts.unpivot([], columns, "column_name", "failures").select(
                F.lit(model).alias("model"), "column_name",
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def yearly_totals(df: DataFrame, spend: str, claims: str) -> DataFrame:
    """Exact spend (in minor units) and claims per report year."""
    return df.groupBy("report_year").agg(
        F.sum(to_minor_units(spend)).alias("cents"),
        F.sum(claims).cast("bigint").alias("claims"),
    )


def cross_mart_consistency(fct: DataFrame, built_marts: dict[str, DataFrame]) -> DataFrame:
    """Per year and mart: the mart's spend and claims beside the fact's."""
    fact = yearly_totals(fct, "total_drug_cost", "total_claims").select(
        "report_year", F.col("cents").alias("fact_cents"), F.col("claims").alias("fact_claims")
    )
    parts = []
    for name, mart in built_marts.items():
        totals = yearly_totals(mart, "total_drug_spend", "total_claims")
        parts.append(
            fact.join(totals, "report_year", "left").select(
                F.col("report_year").cast("int"),
                F.lit(name).alias("model"),
                from_minor_units("cents").alias("total_drug_spend"),
                F.col("claims").alias("total_claims"),
                from_minor_units("fact_cents").alias("fact_spend"),
                "fact_claims",
                (F.col("cents").eqNullSafe(F.col("fact_cents"))
                 & F.col("claims").eqNullSafe(F.col("fact_claims"))).alias("matches"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
