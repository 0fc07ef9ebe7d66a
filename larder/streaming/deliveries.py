"""Structured Streaming over delivery notices: completing them with their reviews, and bursts of reviews.

Both jobs keep bounded state.  What can still matter is decided by event time: the day of
a review, and the moment of its delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder import schemas
from larder.session import run_folder
from larder.sources.tables import complete, marked
from larder.streaming.reviews import _run, _write_batch, latest_per_key, read_batches, review_stream

DELIVERED = schemas.schema_from("review_id string, user_id string, business_id string, stars bigint, date date, arrived timestamp")
ALERTS = schemas.schema_from("business_id string, alerted timestamp, recent bigint, before bigint")

DAY = 86_400_000_000  # microseconds


def arrival_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery notices at ``path`` (a folder, or a pattern of names) as a stream."""
    reader = spark.readStream.schema(marked(schemas.REVIEW_ARRIVAL))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return complete(reader.parquet(path), schemas.REVIEW_ARRIVAL)


def join_deliveries(reviews: DataFrame, notices: DataFrame, table: str, checkpoint: str, wait: int = 30, lateness: str = "1830 days") -> None:
    """Append each review that was delivered within ``wait`` days, with its moment of delivery, to ``table``.

    A row waits for its counterpart until the watermark says that none in time can
    follow, then its state is dropped.  ``lateness`` is how far a stream may fall behind the
    newest row seen: reviews are published in rough order only, some years late.  The
    watermark follows the slower stream, so either may run ahead.
    """
    days = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)
    written = reviews.select("review_id", "user_id", "business_id", "stars", "date", days.alias("written")).withWatermark(
        "written", lateness).dropDuplicates(["review_id", "written"])
    delivered = notices.select(F.col("review_id").alias("_noticed"), "arrived").withWatermark("arrived", lateness).dropDuplicates(["_noticed", "arrived"])
    joined = written.join(delivered, (F.col("review_id") == F.col("_noticed")) & (F.col("arrived") >= F.col("written"))
                          & (F.col("arrived") < F.col("written") + F.expr(f"INTERVAL {wait} DAYS")))
    _run(joined.select(DELIVERED.names), checkpoint, lambda df, batch_id: _write_batch(df, table, batch_id))


def burst_alerts(times: list[int], alerted: int | None, start: int, days: int, least: int, factor: int) -> list[tuple[int, int, int]]:
    """``(time, recent, before)`` of the alerts among the moments from ``start`` on.

    ``times`` are all deliveries of two spans before ``start`` and later, in order; ``alerted`` is the last
    alert before ``start``.
    """
    span, found = days * DAY, []
    old = middle = i = 0
    while i < len(times):
        now = times[i]
        while i < len(times) and times[i] == now:
            i += 1
        while times[middle] <= now - span:
            middle += 1
        while times[old] <= now - 2 * span:
            old += 1
        recent, before = i - middle, middle - old
        if now >= start and recent >= least and recent >= factor * before and (alerted is None or now - alerted >= span):
            found.append((now, recent, before))
            alerted = now
    return found


def watch_bursts(notices: DataFrame, table: str, checkpoint: str, days: int = 7, least: int = 3, factor: int = 3, lateness: str = "1 hour",
                 groups: int = 1024) -> None:
    """Write an alert whenever a business gets far more reviews than in the span before.

    A moment is a burst if the last ``days`` days brought at least ``least`` reviews and ``factor`` times
    those of the ``days`` before; one alert silences a business for as long.  Notices come in
    order of delivery; those without a moment of delivery are passed over.  A business keeps the
    deliveries of two spans and its last alerts, and is forgotten once nothing came for that long.

    Deliveries of one moment can be split over two batches.  The last moment is therefore
    looked at again with the next batch, and an alert written again replaces its figures.

    A call of the stateful function costs far more than the few deliveries of most businesses, so
    each call watches all businesses of one of ``groups`` groups.  The number belongs to the
    checkpoint: a run that goes on from there must use the same.
    """
    span = days * DAY

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        arrivals: dict[str | None, list[int]] = {}
        for frame in frames:
            for business, at in zip(frame["business_id"].tolist(), frame["at"].tolist(), strict=True):
                arrivals.setdefault(business, []).append(at)
        watermark = state.getCurrentWatermarkMs()
        stored = state.get[0] if state.exists else []
        watched = {business: (times, last, previous) for business, times, last, previous in stored
                   if business in arrivals or times[-1] + 2 * span >= watermark * 1000}
        rows = []
        for business, new in arrivals.items():
            times, last, previous = watched.get(business, ([], None, None))
            start = min(new)
            # An alert at the first moment of this batch may still change; the one before it counts.
            before = last if last is not None and last < start else previous
            times = sorted([*times, *new])
            found = burst_alerts(times, before, start, days, least, factor)
            alerts = [a for a in (previous, last) if a is not None and a < start] + [t for t, _, _ in found]
            last, previous = ([*alerts[::-1], None, None])[:2]
            watched[business] = ([t for t in times if t > times[-1] - 2 * span], last, previous)
            rows += [(business, *row) for row in found]
        state.update(([(business, *kept) for business, kept in watched.items()],))
        newest = max(times[-1] for times, _, _ in watched.values())
        state.setTimeoutTimestamp(max((newest + 2 * span) // 1000, watermark) + 1)
        if rows:
            yield pd.DataFrame(rows, columns=["business_id", "at", "recent", "before"])

    once = notices.where(F.col("arrived").isNotNull()).withWatermark("arrived", lateness).dropDuplicates(["review_id", "arrived"])
    group = F.pmod(F.xxhash64("business_id"), F.lit(groups)).alias("group")
    alerts = once.select(group, "business_id", "arrived", F.unix_micros("arrived").alias("at")).groupBy("group").applyInPandasWithState(
        watch, "business_id string, at long, recent long, before long",
        "businesses array<struct<business_id: string, times: array<long>, last: long, previous: long>>", "append",
        GroupStateTimeout.EventTimeTimeout)
    rows = alerts.select("business_id", F.timestamp_micros("at").alias("alerted"), "recent", "before")
    _run(rows, checkpoint, lambda df, batch_id: _write_batch(df, table, batch_id))


# ---------------------------------------------------------------------------
# The jobs over a table folder.  Given the folder of an earlier run, they go on from there.


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrival_stream(spark, f"{root.rstrip('/')}/review_arrival.parque[t]")


def review_delivery_join(spark: SparkSession, root: str, wait: int = 30, state: str | None = None) -> DataFrame:
    """Streams reviews and delivery notices together; returns the reviews delivered in time."""
    base = state or run_folder(spark, root)
    reviews = review_stream(spark, f"{root.rstrip('/')}/review.parque[t]")
    join_deliveries(reviews, _arrivals(spark, root), f"{base}/table", f"{base}/_checkpoint", wait)
    return read_batches(spark, f"{base}/table", DELIVERED).drop("batch_id")


def review_burst_alerts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the delivery notices and returns the alerts on bursts of reviews."""
    base = state or run_folder(spark, root)
    watch_bursts(_arrivals(spark, root), f"{base}/table", f"{base}/_checkpoint")
    return latest_per_key(read_batches(spark, f"{base}/table", ALERTS), ["business_id", "alerted"], ["recent", "before"])


REVIEW_DELIVERY_JOIN_SQL = """
SELECT DISTINCT r.review_id, user_id, r.business_id, stars, r.date, timezone('UTC', arrived) AS arrived
FROM review r JOIN review_arrival a USING (review_id)
WHERE timezone('UTC', arrived) >= r.date AND timezone('UTC', arrived) < r.date + INTERVAL 30 DAY
"""
