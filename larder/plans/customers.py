"""How reviewers choose and rate: prior ratings, and businesses that share their guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import asof, overlaps
from larder.plans.curated import ReviewSite
from larder.session import ensure_checkpoint_dir


def review_prior_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each rated review beside the number and mean of its business's ratings from earlier days.

    Shows whether reviewers follow the rating they find.  Reviews of the same day do not
    count, so all reviews of one business and day have the same two figures.
    """
    reviews = ReviewSite(spark, root).rated_reviews.select("review_id", "business_id", "date", "stars")
    before = asof.totals_before(reviews, "business_id", "date", {"_n": F.count("*"), "_stars": F.sum("stars")}, F.year("date"))
    return reviews.join(before, ["business_id", "date"]).select(
        "review_id", "business_id", "date", "stars", F.coalesce("_n", F.lit(0)).alias("prior_reviews"),
        (F.col("_stars") / F.col("_n")).alias("prior_rating"))


def shared_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per business, the ``k`` others that most of its reviewers have reviewed too."""
    ensure_checkpoint_dir(spark)
    customers = ReviewSite(spark, root).reviews.select("business_id", "user_id").distinct().checkpoint()
    sizes = customers.groupBy("business_id").agg(F.count("*").alias("customers"))
    return overlaps.most_shared(customers, "business_id", "user_id", k).join(sizes, "business_id").select(
        "business_id", "rank", F.col("other").alias("other_id"), "shared", "customers")


REVIEW_PRIOR_RATING_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, date, stars FROM review WHERE stars IS NOT NULL)
SELECT *, coalesce(count(*) OVER earlier, 0), avg(stars) OVER earlier
FROM r WINDOW earlier AS (PARTITION BY business_id ORDER BY date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

SHARED_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT business_id, user_id FROM review),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared
    FROM c a JOIN c b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
ranked AS (
    SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY shared DESC, other_id) AS rank, other_id, shared
    FROM pairs)
SELECT *, (SELECT count(*) FROM c WHERE c.business_id = ranked.business_id) FROM ranked WHERE rank <= 10
"""
