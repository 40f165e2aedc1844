"""Streaming per-movie aggregates, whose state store size scales with the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, unix_seconds, window

from reelrank.defaults import TOP_N, MIN_RATINGS
from reelrank.functions.times import utc_date
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources.tables import publish_once
from reelrank.streaming.consumer import Consumer
from reelrank.streaming.running_table import RunningTable, latest_per


class RunningItemStats(Consumer):
    """Maintains each movie's rating count and mean across historical and streamed ratings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        min_ratings: int = MIN_RATINGS,
    ) -> None:
        super().__init__(spark, folder)
        self._min_ratings = min_ratings
        self._before = publish_once(
            spark,
            f"{folder}/history",
            "start",
            lambda: _aggregate_item_totals(history, "old"),
        )
        schema = (
            "item_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE, "
            "n_new BIGINT, newly_eligible BOOLEAN"
        )
        self._stats = RunningTable(
            spark, f"{folder}/item_stats", schema, latest_per(["item_id"])
        )
        if not self._stats.exists():
            zero_totals = dict.fromkeys(["n_new", "total_new"], lit(0).cast("bigint"))
            self._stats.add(
                self._figures(self._before.withColumns(zero_totals)), batch_id=-1
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _aggregate_item_totals(filter_valid_ratings(stream), "new")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_totals = batch.join(self._before, "item_id", "left").fillna(0)
        self._stats.add(self._figures(updated_totals), batch_id)

    def result(self) -> DataFrame:
        """Return per-movie stats, flagging movies that reached ``min_ratings`` via the stream."""
        return self._stats.read()

    def _figures(self, totals: DataFrame) -> DataFrame:
        n_ratings = col("n_old") + col("n_new")
        was_ineligible = col("n_old") < self._min_ratings
        return totals.withColumns(
            {
                "n_ratings": n_ratings,
                "avg_rating": (col("total_old") + col("total_new")) / n_ratings,
                "newly_eligible": was_ineligible & (n_ratings >= self._min_ratings),
            }
        )


class TrendingMovies(Consumer):
    """Ranks the ``k`` most rated movies in each seven-day sliding window of arrival time.

    Windows start at UTC midnight and stay open indefinitely unless ``lateness`` sets a watermark
    delay, such as "2 days".
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = TOP_N,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._k, self._lateness = k, lateness
        schema = "window_start DATE, position INT, item_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE"
        keep_latest = latest_per(["window_start", "item_id"])
        self._charts = RunningTable(
            spark, f"{folder}/charts", schema, lambda df: self._chart(keep_latest(df))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ratings = filter_valid_ratings(stream)
        if self._lateness:
            ratings = ratings.withWatermark("arrived_at", self._lateness)
        counts = ratings.groupBy(
            window("arrived_at", "7 days", "1 day"), "item_id"
        ).agg(count("*").alias("n_ratings"), avg("rating").alias("avg_rating"))
        return counts.withColumn("window_start", utc_date(unix_seconds("window.start")))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Counts only increase, so an updated row outside the batch's top k cannot enter the
        # window's overall top k.
        self._charts.add(self._chart(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the top ``k`` movies of every non-empty window, including open windows."""
        return self._charts.read()

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["window_start"], [desc("n_ratings"), "item_id"], self._k
        )


def _aggregate_item_totals(ratings: DataFrame, suffix: str) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        count("*").alias(f"n_{suffix}"), F.sum("rating").alias(f"total_{suffix}")
    )
