"""Rating-level streaming consumers that must detect duplicates no matter how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from reelrank import schemas
from reelrank.defaults import PROFILE_MOVIES
from reelrank.functions.times import SECONDS_PER_DAY, event_time, utc_date
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.ratings import filter_valid_ratings, raters, recency_key
from reelrank.operators.skew import LookupTable, deduplicate_locally
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import publish_once
from reelrank.streaming.consumer import Consumer
from reelrank.streaming.running_table import RunningTable, sum_per

# These columns are null in daily user-activity facts.
_RATING_DETAIL_COLUMNS = ["item_id", "rating", "rated_sec"]
_FACT_COLUMNS = ["rated_day", "user_id", *_RATING_DETAIL_COLUMNS]


class CurrentRatings(Consumer):
    """Tracks the latest rating per user and movie. A late, older rating never overwrites it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{schemas.RATINGS}, n_received BIGINT"
        self._current = RunningTable(
            spark, f"{folder}/current_ratings", schema, _latest_rating_per_pair
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._current.add(
            _latest_rating_per_pair(batch.withColumn("n_received", lit(1))), batch_id
        )

    def result(self) -> DataFrame:
        """Return the latest rating and the number of rows received for each user-movie pair."""
        return self._current.read()


class DailyActivity(Consumer):
    """Aggregates ratings by UTC event date, counting redelivered rows only once.

    Each row yields two facts: the rating itself and the user's activity on that day. Spark's state
    store keeps one row per fact, with its total deliveries and those that arrived within
    ``late_after`` seconds. Subtracting the current batch's deliveries identifies the new facts, so
    each batch only increments the daily totals and the result is independent of delivery order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, folder)
        self._late_after = late_after
        schema = "rated_day DATE, n_ratings BIGINT, n_users BIGINT, total DOUBLE, n_on_time BIGINT"
        self._days = RunningTable(
            spark, f"{folder}/days", schema, sum_per(["rated_day"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deadline = event_time(col("rated_sec") + self._late_after)
        exploded = (
            filter_valid_ratings(stream)
            .filter("rated_sec IS NOT NULL")
            .withColumn("is_rating", explode(lit([True, False])))
        )
        deliveries = exploded.select(
            utc_date(col("rated_sec")).alias("rated_day"),
            "user_id",
            *[
                when(col("is_rating"), col(name)).alias(name)
                for name in _RATING_DETAIL_COLUMNS
            ],
            when(col("arrived_at") <= deadline, 1).otherwise(0).alias("on_time"),
        )
        running_counts = deliveries.groupBy(_FACT_COLUMNS).agg(
            count("*").alias("n"), F.sum("on_time").alias("on_time")
        )
        return running_counts.union(
            deliveries.select(*_FACT_COLUMNS, lit(-1), -col("on_time"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        facts = batch.groupBy(_FACT_COLUMNS).agg(
            expr("sum(n) = 0 AS is_new"),
            expr("sum(on_time) = 0 AND max(on_time) > 0 AS is_newly_on_time"),
        )
        daily_deltas = facts.groupBy("rated_day").agg(
            expr("count(rating) FILTER (WHERE is_new) AS n_ratings"),
            expr("count_if(is_new AND rating IS NULL) AS n_users"),
            expr("sum(rating) FILTER (WHERE is_new) AS total"),
            expr("count(rating) FILTER (WHERE is_newly_on_time) AS n_on_time"),
        )
        self._days.add(daily_deltas, batch_id)

    def result(self) -> DataFrame:
        """Return the rating count, distinct users, mean rating and late-rating count per day."""
        mean = "total / n_ratings AS avg_rating"
        n_late = "n_ratings - n_on_time AS n_late"
        return self._days.read().selectExpr(
            "rated_day", "n_ratings", "n_users", mean, n_late
        )


class ProfileProgress(Consumer):
    """Tracks the progress of users absent from the history toward rating ``min_movies`` movies.

    Spark's state store identifies the new user-movie pairs in each batch. The batch appends each
    user's new-pair count and earliest ``min_movies`` movies without reading earlier batches' output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        min_movies: int = PROFILE_MOVIES,
    ) -> None:
        super().__init__(spark, folder)
        self._needed = min_movies
        known_users = publish_once(
            spark, f"{folder}/known_users", "start", lambda: raters(history)
        )
        self._known = LookupTable(known_users.withColumn("known", lit(True)), "user_id")
        schema = "user_id BIGINT, item_id BIGINT, arrived_at TIMESTAMP"
        self._firsts = RunningTable(
            spark, f"{folder}/first_movies", schema, self._earliest
        )
        schema = "user_id BIGINT, n_movies BIGINT"
        self._counts = RunningTable(
            spark, f"{folder}/movie_counts", schema, sum_per(["user_id"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit each valid rating, plus a marker row with null ``arrived_at`` for each new pair."""
        ratings = (
            filter_valid_ratings(stream).select(*PAIR_COLUMNS, "arrived_at").dropna()
        )
        new_pairs = deduplicate_locally(ratings.select(PAIR_COLUMNS)).dropDuplicates()
        return ratings.unionByName(new_pairs, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        n_new = count_if(col("arrived_at").isNull()).alias("n_movies")
        pairs = batch.groupBy(PAIR_COLUMNS).agg(
            F.min("arrived_at").alias("arrived_at"), n_new
        )
        pairs = self._known.join(materialize(pairs)).filter("known IS NULL")
        self._firsts.add(self._earliest(pairs), batch_id)
        self._counts.add(
            sum_per(["user_id"])(pairs.select("user_id", "n_movies")), batch_id
        )

    def result(self) -> DataFrame:
        """Return each new user's distinct movie count, first-seen time and profile-ready time."""
        timestamps = (
            self._firsts.read()
            .groupBy("user_id")
            .agg(
                F.min("arrived_at").alias("first_seen_at"),
                when(count("*") == self._needed, F.max("arrived_at")).alias("ready_at"),
            )
        )
        return self._counts.read().join(timestamps, "user_id")

    def _earliest(self, ratings: DataFrame) -> DataFrame:
        first_seen = ratings.groupBy(PAIR_COLUMNS).agg(
            F.min("arrived_at").alias("arrived_at")
        )
        return top_k_per_group(
            first_seen, ["user_id"], ["arrived_at", "item_id"], self._needed
        )


def _latest_rating_per_pair(rows: DataFrame) -> DataFrame:
    pairs = rows.groupBy(PAIR_COLUMNS).agg(
        F.max(recency_key()).alias("winner"), F.sum("n_received").alias("n_received")
    )
    return pairs.select(
        *PAIR_COLUMNS, "winner.rating", "winner.rated_sec", "n_received"
    )
