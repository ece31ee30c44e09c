"""What drives drug spend: prices, volumes and what is prescribed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.measures import from_minor_units, money_sum_sql, ratio, to_minor_units
from rxlake.operators.marts import MART_BRAND_GENERIC_SUMMARY_SQL


def prescriber_cost_index(fct: DataFrame) -> DataFrame:
    """Each prescriber's yearly spend beside what the same claims would have cost
    at each drug's average cost of the year.

    A drug is a generic name, and a missing one is a drug of its own.  Rows without
    an NPI, claims or cost don't count, nor do drugs without claims in the year."""
    amounts = fct.where("prscrbr_npi is not null and total_claims is not null and total_drug_cost is not null")
    per_drug = amounts.groupBy("report_year", "prscrbr_npi", "gnrc_name").agg(
        F.sum(to_minor_units("total_drug_cost")).alias("cents"), F.sum("total_claims").alias("claims"))
    # One row per drug and year: adaptive execution broadcasts it once its size is known.
    averages = per_drug.groupBy(F.col("report_year").alias("_year"), F.col("gnrc_name").alias("_drug")).agg(
        F.try_divide(F.sum("cents").cast("double"), F.sum("claims")).alias("average")).where("average is not null")
    same = (F.col("report_year") == F.col("_year")) & F.col("gnrc_name").eqNullSafe(F.col("_drug"))
    totals = per_drug.join(averages, same).groupBy("prscrbr_npi", "report_year").agg(
        from_minor_units(F.sum("cents")).alias("total_drug_spend"),
        F.sum("claims").cast("bigint").alias("total_claims"),
        from_minor_units(F.sum(F.col("claims") * F.col("average"))).alias("expected_spend"))
    return totals.select(
        "prscrbr_npi", F.col("report_year").cast("int"), "total_drug_spend", "total_claims", "expected_spend",
        (F.col("total_drug_spend") - F.col("expected_spend")).alias("excess_spend"),
        ratio("total_drug_spend", "expected_spend").alias("cost_index"))


def spend_change_drivers(brand_mart: DataFrame) -> DataFrame:
    """Each product's change in spend from the year before, split into the effect
    of more claims and that of dearer ones.

    Covers the years that follow another one in the mart.  New and dropped products
    have no such split, nor have those without claims or spend to compare."""
    years = brand_mart.select("report_year").distinct()
    followed = years.join(years.select((F.col("report_year") + 1).alias("report_year")), "report_year")
    values = F.struct(to_minor_units("total_drug_spend").alias("cents"), F.col("total_claims").alias("claims"))
    product = ["report_year", "brnd_name", "gnrc_name"]
    # Each row is sent once as its own year's and once as the year before of the next.
    now = brand_mart.select(*product, values.alias("now"), F.lit(None).cast("struct<cents:bigint,claims:bigint>").alias("before"))
    before = now.select((F.col("report_year") + 1).alias("report_year"), *product[1:],
                        F.col("before").alias("now"), F.col("now").alias("before"))
    both = now.unionByName(before).join(followed, "report_year", "left_semi").groupBy(*product).agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    cents, cents_before = (F.coalesce(c, F.lit(0)) for c in ("now.cents", "before.cents"))
    change = from_minor_units(cents - cents_before)
    comparable = F.col("now.cents").isNotNull() & F.col("now.claims").isNotNull()
    volume = F.when(comparable, (F.col("now.claims") - F.col("before.claims"))
                    * from_minor_units(ratio("before.cents", "before.claims")))
    status = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "dropped").otherwise("continuing")
    return both.select(
        F.col("report_year").cast("int"), "brnd_name", "gnrc_name", status.alias("status"),
        from_minor_units(cents_before).alias("previous_spend"), from_minor_units(cents).alias("spend"),
        change.alias("spend_change"), volume.alias("volume_effect"), (change - volume).alias("price_effect"))


def drugs_prescribed_together(fct: DataFrame) -> DataFrame:
    """Pairs of generic drugs that at least one prescriber prescribes both of, with
    the share of the prescribers of either who prescribe both.

    A prescriber's drugs are one list, no longer than the catalogue of drugs.  Its
    pairs are counted where the list is, so the shuffle carries counts of pairs."""
    prescribed = fct.where("prscrbr_npi is not null and gnrc_name is not null")
    lists = prescribed.groupBy("prscrbr_npi").agg(F.array_sort(F.collect_set("gnrc_name")).alias("drugs"))
    pairs = (
        lists.select("drugs", F.posexplode("drugs").alias("at", "drug_a"))
        .select("drug_a", F.explode(F.expr("slice(drugs, at + 2, size(drugs))")).alias("drug_b"))
        .groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("prescribers_both"))
    )
    sizes = lists.select(F.explode("drugs").alias("drug")).groupBy("drug").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("drug").alias(f"drug_{side}"), F.col("n").alias(f"prescribers_{side}")),
                           f"drug_{side}")
    either = F.col("prescribers_a") + F.col("prescribers_b") - F.col("prescribers_both")
    return pairs.select("drug_a", "drug_b", "prescribers_a", "prescribers_b", "prescribers_both",
                        ratio("prescribers_both", either).alias("overlap"))


# Plain SQL of the same results over the raw table ``rx_prescriber_drug``, used by the tests.
PRESCRIBER_COST_INDEX_SQL = f"""
WITH r AS (
  SELECT *, SUM(tot_drug_cst) OVER drug / NULLIF(SUM(tot_clms) OVER drug, 0) AS average
  FROM rx_prescriber_drug
  WHERE prscrbr_npi IS NOT NULL AND tot_clms IS NOT NULL AND tot_drug_cst IS NOT NULL
  WINDOW drug AS (PARTITION BY report_year, gnrc_name)),
t AS (
  SELECT prscrbr_npi, CAST(report_year AS INTEGER) AS report_year, {money_sum_sql('tot_drug_cst')} AS spend,
         CAST(SUM(tot_clms) AS BIGINT) AS claims, SUM(tot_clms * average) AS expected
  FROM r WHERE average IS NOT NULL GROUP BY prscrbr_npi, report_year)
SELECT prscrbr_npi, report_year, spend AS total_drug_spend, claims AS total_claims,
       expected AS expected_spend, spend - expected AS excess_spend, spend / NULLIF(expected, 0) AS cost_index
FROM t
"""

SPEND_CHANGE_DRIVERS_SQL = f"""
WITH m AS ({MART_BRAND_GENERIC_SUMMARY_SQL}),
y AS (SELECT DISTINCT report_year FROM m WHERE report_year - 1 IN (SELECT report_year FROM m)),
c AS (SELECT *, TRUE AS here FROM m WHERE report_year IN (SELECT report_year FROM y)),
p AS (SELECT * REPLACE (report_year + 1 AS report_year), TRUE AS here FROM m
      WHERE report_year + 1 IN (SELECT report_year FROM y)),
j AS (
  SELECT COALESCE(c.report_year, p.report_year) AS report_year,
         CASE WHEN c.here THEN c.brnd_name ELSE p.brnd_name END AS brnd_name,
         CASE WHEN c.here THEN c.gnrc_name ELSE p.gnrc_name END AS gnrc_name,
         CASE WHEN p.here IS NULL THEN 'new' WHEN c.here IS NULL THEN 'dropped' ELSE 'continuing' END AS status,
         COALESCE(p.total_drug_spend, 0) AS previous_spend, COALESCE(c.total_drug_spend, 0) AS spend,
         CASE WHEN c.total_drug_spend IS NOT NULL
              THEN (c.total_claims - p.total_claims) * p.total_drug_spend / NULLIF(p.total_claims, 0) END AS volume_effect
  FROM c FULL JOIN p ON c.report_year = p.report_year AND c.brnd_name IS NOT DISTINCT FROM p.brnd_name
                    AND c.gnrc_name IS NOT DISTINCT FROM p.gnrc_name)
SELECT CAST(report_year AS INTEGER) AS report_year, brnd_name, gnrc_name, status, previous_spend, spend,
       spend - previous_spend AS spend_change, volume_effect, spend - previous_spend - volume_effect AS price_effect
FROM j
"""

DRUGS_PRESCRIBED_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT prscrbr_npi, gnrc_name FROM rx_prescriber_drug
           WHERE prscrbr_npi IS NOT NULL AND gnrc_name IS NOT NULL),
n AS (SELECT gnrc_name, COUNT(*) AS n FROM d GROUP BY gnrc_name),
p AS (SELECT a.gnrc_name AS drug_a, b.gnrc_name AS drug_b, COUNT(*) AS n
      FROM d a JOIN d b ON a.prscrbr_npi = b.prscrbr_npi AND a.gnrc_name < b.gnrc_name GROUP BY ALL)
SELECT drug_a, drug_b, a.n AS prescribers_a, b.n AS prescribers_b, p.n AS prescribers_both,
       p.n / (a.n + b.n - p.n) AS overlap
FROM p JOIN n a ON a.gnrc_name = drug_a JOIN n b ON b.gnrc_name = drug_b
"""
