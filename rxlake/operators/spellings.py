"""One spelling for each state, specialty and drug name.

Spellings are variants of each other if only spaces at their ends or the case of
the letters A to Z tell them apart.  The commonest one is their standard.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The list of names that each standardized column belongs to.  Both names of a drug
#: share one, so that those of a generic product stay equal.
NAME_LISTS = {"prscrbr_state_abrvtn": "state", "prscrbr_type": "specialty", "brnd_name": "drug", "gnrc_name": "drug"}


def _folded(name: Column) -> Column:
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def replaced_spellings(stg: DataFrame) -> DataFrame:
    """The spellings in staging rows that are not the standard: name_list, spelling,
    standard, and rows, how often the spelling is held.

    Of equally common spellings the first by code point is the standard."""
    held = F.explode(F.array(*[
        F.struct(F.lit(names).alias("name_list"), F.col(column).alias("spelling")) for column, names in NAME_LISTS.items()]))
    spellings = stg.select(held.alias("held")).select("held.*").where("spelling is not null").groupBy(
        "name_list", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    trimmed = spellings.groupBy("name_list", F.trim("spelling").alias("standard")).agg(F.sum("rows").alias("n"))
    standards = trimmed.groupBy("name_list", _folded(F.col("standard")).alias("folded")).agg(
        F.min(F.struct(-F.col("n"), "standard"))["standard"].alias("standard"))
    return spellings.withColumn("folded", _folded(F.col("spelling"))).join(standards, ["name_list", "folded"]).where(
        "spelling != standard").select("name_list", "spelling", "standard", "rows")


def standardize_names(stg: DataFrame, replaced: DataFrame) -> DataFrame:
    """Staging rows with the spellings listed in ``replaced`` exchanged for their
    standards.  Missing names stay missing, and other columns as they are."""
    out = stg
    for column, names in NAME_LISTS.items():
        standard = replaced.where(F.col("name_list") == names).select(
            F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard"))
        out = out.join(standard, F.col(column) == F.col("_spelling"), "left").withColumn(
            column, F.coalesce("_standard", column)).drop("_spelling", "_standard")
    return out.select(*stg.columns)


# Plain SQL of the staging rows with standard names, over the raw table ``rx_prescriber_drug``.
_FOLDED_SQL = f"translate(trim({{0}}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _standard_sql(column: str, names: str) -> str:
    return f"(SELECT standard FROM s WHERE s.names = '{names}' AND s.folded = {_FOLDED_SQL.format('r.' + column)})"


STANDARDIZE_NAMES_SQL = f"""
WITH v AS ({' UNION ALL '.join(
    f"SELECT '{names}' AS names, trim({column}, ' ') AS name FROM rx_prescriber_drug WHERE {column} IS NOT NULL"
    for column, names in NAME_LISTS.items())}),
n AS (SELECT names, name, {_FOLDED_SQL.format('name')} AS folded, COUNT(*) AS n FROM v GROUP BY ALL),
s AS (SELECT names, folded, name AS standard FROM n
      QUALIFY ROW_NUMBER() OVER (PARTITION BY names, folded ORDER BY n DESC, name) = 1)
SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name,
       {_standard_sql('prscrbr_type', 'specialty')} AS prscrbr_type, prscrbr_city,
       {_standard_sql('prscrbr_state_abrvtn', 'state')} AS prscrbr_state_abrvtn,
       {_standard_sql('brnd_name', 'drug')} AS brnd_name, {_standard_sql('gnrc_name', 'drug')} AS gnrc_name,
       tot_clms AS total_claims, tot_benes AS total_beneficiaries, tot_drug_cst AS total_drug_cost,
       CAST(report_year AS INTEGER) AS report_year
FROM rx_prescriber_drug r
"""
