"""Approximate answers and samples that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import enrich, sketches
from larder.plans.curated import Archive, ReviewSite


def approx_distinct_reviewers(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct reviewers per business, from HyperLogLog sketches."""
    reviews = ReviewSite(spark, root).reviews
    return reviews.groupBy("business_id").agg(
        sketches.distinct_estimate("user_id", lg_k).alias("reviewers")
    )


def approx_dish_price_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Exact priced-item count with approximate median and 90th percentile per dish.

    Spark's percentile sketch keeps the rank error under ``n / accuracy``.
    """
    items = Archive(spark, root).items.where(
        F.col("price").isNotNull() & F.col("dish_id").isNotNull()
    )
    priced = enrich.once_per_key(items.select("id", "dish_id", "price"), "id")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return priced.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("priced_items"), q.alias("_q")
    ).select(
        "dish_id", "priced_items",
        F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price"),
    )


def approx_heavy_dishes(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Dishes named by at least ``min_share`` of all raw menu items, with their share."""
    items = Archive(spark, root).raw_items
    heavy = sketches.heavy_hitters(items, "dish_id", min_share)
    return heavy.select(F.col("value").alias("dish_id"), F.col("share").alias("share_estimate"))


def review_sample_by_stars(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rated reviews of each rating.

    The decision is a seeded hash of the review id, so copies of a review
    are kept together and only the sample is deduplicated.
    """
    reviews = ReviewSite(spark, root).reviews.where(F.col("stars").isNotNull())
    sample = sketches.hash_sample(reviews, "review_id", fraction, seed)
    return enrich.once_per_key(sample, "review_id")
