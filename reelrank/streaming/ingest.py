"""Streaming ingestion of raw rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelrank.operators.ratings import cached
from reelrank.sources.raw_export import (
    STORED,
    parse_ratings,
    quarantined_lines,
    select_valid_rows,
)
from reelrank.sources.tables import append_delivery, read_deliveries
from reelrank.streaming.consumer import Consumer
from reelrank.streaming.running_table import RunningTable, sum_per


class RatingFileLoader(Consumer):
    """Appends valid lines of a text stream to ``ratings`` and invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "outcome STRING, n_lines BIGINT, total DOUBLE"
        self._outcomes = RunningTable(
            spark, f"{folder}/outcomes", schema, sum_per(["outcome"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_ratings(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        stored_rating = when(col("outcome") == STORED, col("rating"))
        with cached(batch):
            append_delivery(
                select_valid_rows(batch), f"{self.folder}/ratings", f"batch-{batch_id}"
            )
            append_delivery(
                quarantined_lines(batch),
                f"{self.folder}/quarantine",
                f"batch-{batch_id}",
            )
            aggregates = count("*").alias("n_lines"), F.sum(stored_rating).alias(
                "total"
            )
            self._outcomes.add(batch.groupBy("outcome").agg(*aggregates), batch_id)

    def result(self) -> DataFrame:
        """Return the line count per outcome and the mean of the stored ratings."""
        return self._outcomes.read().selectExpr(
            "outcome", "n_lines", "total / n_lines AS avg_rating"
        )

    def ratings(self) -> DataFrame:
        """Return all valid ratings ingested so far."""
        schema = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"
        return read_deliveries(self.spark, f"{self.folder}/ratings", schema)

    def quarantine(self) -> DataFrame:
        """Return all lines quarantined so far, each with its rejection reason."""
        return read_deliveries(
            self.spark, f"{self.folder}/quarantine", "line STRING, reason STRING"
        )
