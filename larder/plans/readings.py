"""What further records tell about the archive and the review site.

``place_reading`` holds transcriptions of menu places by other hands, and
``review_arrival`` the moment at which each review was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import columns as C
from larder.operators import enrich
from larder.plans.curated import Archive
from larder.sources.tables import read_table


def place_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Per menu, the place that most transcribers read, to correct misread names.

    The menu's own place and every further reading have one vote each; readings
    that differ only in case, accents, punctuation or missing spaces agree.  Ties go
    to the menu's own place, then to the first key in order.  ``place`` is the
    winning reading as the menu has it, else its most frequent spelling; readings
    without letters or digits have no vote, and menus without any vote no row.
    """
    own = enrich.once_per_key(Archive(spark, root).raw_menu.select(F.col("id").alias("menu_id"), "place"), "menu_id")
    further = enrich.once_per_key(read_table(spark, root, "place_reading", schemas.PLACE_READING), "id")
    votes = own.withColumn("own", F.lit(1)).unionByName(further.select("menu_id", "place", F.lit(0).alias("own")))
    keyed = votes.withColumn("key", F.replace(C.loose_name_key("place"), F.lit(" "), F.lit(""))).where("key != ''")
    spellings = keyed.groupBy("menu_id", "key", "place").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
    readings = spellings.groupBy("menu_id", "key").agg(
        F.sum("n").alias("votes"), F.max("own").alias("own"), F.max_by("place", F.struct("own", "n", "place")).alias("place"))
    best = Window.partitionBy("menu_id").orderBy(F.desc("votes"), F.desc("own"), "key")
    return readings.withColumns({"best": F.row_number().over(best), "readings": F.sum("votes").over(Window.partitionBy("menu_id"))}).where(
        "best = 1").select("menu_id", "place", "votes", "readings", (F.col("own") == 0).alias("corrected"))


def review_lateness(spark: SparkSession, root: str, allowances: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Per month of review dates, how many reviews arrive and what share comes within each allowance.

    Shows how long weekly counts must stay open: ``within_14`` is the share of
    reviews delivered at most 14 days after the end of their day, in UTC.
    """
    arrivals = enrich.once_per_key(read_table(spark, root, "review_arrival", schemas.REVIEW_ARRIVAL), "review_id")
    late = F.date_diff(C.utc_date("arrived"), F.col("date"))
    shares = [F.avg((late <= days).cast("double")).alias(f"within_{days}") for days in allowances]
    return arrivals.groupBy(F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("reviews"), *shares)
