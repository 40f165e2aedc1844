"""Jobs that validate the input tables and report data quality issues."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators import audits
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import resolve_output_folder
from reelrank.sources.tables import publish_table


def audit_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid values and duplicates in historical and new ratings, and write those rows."""
    dataset = Dataset(spark, data_dir)

    def check_rating_tables(check: Callable[[DataFrame], DataFrame]) -> DataFrame:
        history, feed = (
            check(dataset.table(name)).select(lit(name).alias("source"), "*")
            for name in ("ratings", "new_ratings")
        )
        return history.union(feed)

    publish_table(
        check_rating_tables(audits.offending_ratings),
        f"{resolve_output_folder(spark, out_dir)}/offending_ratings",
    )
    return check_rating_tables(audits.rating_audit)


def audit_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids missing from the catalog, and catalog movies without a link, rating or tag."""
    table_names = ("movies", "ratings", "movie_tags", "movie_links", "genome_scores")
    return audits.movie_id_problems(*map(Dataset(spark, data_dir).table, table_names))


def audit_genome_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every movie in the relevance matrix has a valid score for every tag."""
    dataset = Dataset(spark, data_dir)
    return audits.genome_density(
        dataset.table("genome_scores"), dataset.table("genome_tags")
    )
