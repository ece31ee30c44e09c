"""Peer clusters of prescribers by drug and cost profile.

Each prescriber-year becomes a small feature vector: spend, claims and cost
per claim (log-scaled, as they span orders of magnitude), the generic share
of claims and the number of distinct drugs.  Features are standardised and
grouped with Spark ML's k-means, which trains with one distributed pass over
the vectors per iteration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.measures import money_sum, ratio
from rxlake.session import stage_parquet

FEATURES = ["log_spend", "log_claims", "log_cost_per_claim", "generic_claim_share", "log_drugs"]


def prescriber_profiles(fct: DataFrame) -> DataFrame:
    """One row per non-null NPI and year with its profile and features."""
    generic = F.col("brnd_name").isNotNull() & (F.col("brnd_name") == F.col("gnrc_name"))
    agg = fct.where(F.col("prscrbr_npi").isNotNull()).groupBy("prscrbr_npi", "report_year").agg(
        money_sum("total_drug_cost").alias("spend"),
        F.sum("total_claims").cast("bigint").alias("claims"),
        F.sum(F.when(generic, F.col("total_claims"))).alias("generic_claims"),
        F.count_distinct("gnrc_name").alias("drugs"),
    )
    return agg.select(
        "prscrbr_npi", F.col("report_year").cast("int"), "spend", "claims",
        ratio("spend", "claims").alias("cost_per_claim"),
        F.coalesce(ratio("generic_claims", "claims"), F.lit(0.0)).alias("generic_claim_share"),
        F.col("drugs").cast("bigint"),
    ).select(
        "*",
        F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.coalesce("claims", F.lit(0)).cast("double"), F.lit(0.0))).alias("log_claims"),
        F.log1p(F.greatest(F.coalesce("cost_per_claim", F.lit(0.0)), F.lit(0.0))).alias("log_cost_per_claim"),
        F.log1p(F.col("drugs").cast("double")).alias("log_drugs"),
    )


def fit_peer_clusters(profiles: DataFrame, k: int = 8, seed: int = 7) -> PipelineModel:
    """Fit the scaling and k-means stages on prescriber profiles."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    return pipeline.fit(profiles)


def prescriber_peer_clusters(fct: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Each prescriber-year with its profile and peer cluster number.

    k-means reads its input once per iteration, so the profiles are written
    to the shared folder first instead of being re-aggregated every pass."""
    profiles = stage_parquet(prescriber_profiles(fct), "peer-profiles")
    model = fit_peer_clusters(profiles, k, seed)
    return model.transform(profiles).select(
        "prscrbr_npi", "report_year", "spend", "claims", "cost_per_claim",
        "generic_claim_share", "drugs", F.col("cluster").cast("int"),
    )
