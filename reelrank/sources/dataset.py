"""Input tables for the service, stored in one folder as ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.defaults import RANK
from reelrank.functions.ratings import is_in_rating_range
from reelrank.model import FactorModel
from reelrank.session import local_table
from reelrank.sources import files, raw_export
from reelrank.sources.csv_files import RATINGS_CSV, CsvLayout
from reelrank.sources.models import load_model
from reelrank.sources.versions import list_versions, version_path

# One user's ratings, as a DataFrame or as ``(user_id, item_id, rating)`` tuples.
Profile = DataFrame | Sequence[tuple[int, int, float]]

# For each declared type, the stored types that the Parquet reader converts to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": ["int"],
    "double": ["float"],
    "timestamp": ["timestamp_ntz"],
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``folder``, using the schemas declared in ``reelrank.schemas``.

    If the folder contains published versions, tables are read from the current version.
    """

    spark: SparkSession
    folder: str
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        """Return the path of a table, which may be a single file or a folder."""
        return f"{self._root}/{name}.parquet"

    def file_path(self, layout: CsvLayout) -> str:
        """Return the path of a CSV file, assuming the folder is a CSV export."""
        return f"{self._root}/{layout.file_name}"

    def table(self, name: str) -> DataFrame:
        """Read a table, including invalid rows. Raise if a column is missing or mistyped."""
        self.check(name)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    @cached_property
    def holds_csv(self) -> bool:
        """Whether the folder is a CSV export."""
        return files.exists(self.spark, self.file_path(RATINGS_CSV))

    @property
    def movies(self) -> DataFrame:
        """The movie catalog."""
        return self.table("movies")

    @property
    def history(self) -> DataFrame:
        """Rows of ``ratings`` with an in-range rating, not deduplicated."""
        return self.table("ratings").filter(is_in_rating_range(col("rating")))

    @property
    def arrivals(self) -> DataFrame:
        """Rows of ``new_ratings`` with an in-range rating, not deduplicated."""
        return self.table("new_ratings").filter(is_in_rating_range(col("rating")))

    @property
    def all_ratings(self) -> DataFrame:
        """The union of historical and new ratings."""
        return self.history.unionByName(self.arrivals.drop("arrived_at"))

    def export_file(
        self, layout: CsvLayout, export_dir: str | None = None, keep_order: bool = False
    ) -> DataFrame:
        """Read a file's lines from ``export_dir``, this folder, or its ``export_lines`` table."""
        if export_dir or self.holds_csv:
            export = Dataset(self.spark, export_dir) if export_dir else self
            return raw_export.read_lines(self.spark, export.file_path(layout))
        unpacked_path = raw_export.unpack_file(
            self.table("export_lines"), layout, keep_order
        )
        return raw_export.read_lines(self.spark, unpacked_path)

    def export_ratings(self, export_dir: str | None = None) -> DataFrame:
        """Return the valid ratings from the small export."""
        parsed = raw_export.parse_ratings(self.export_file(RATINGS_CSV, export_dir))
        return raw_export.select_valid_rows(parsed).select(schemas.TRIPLE_COLUMNS)

    def profile(self, user_id: int, ratings: Profile | None = None) -> DataFrame:
        """Return the user's in-range ratings from ``ratings``, defaulting to ``new_ratings``."""
        if ratings is None:
            ratings = self.table("new_ratings")
        elif not isinstance(ratings, DataFrame):
            if any(rater_id != user_id for rater_id, _, _ in ratings):
                raise ValueError(
                    f"every rating of the profile must be by user {user_id}"
                )
            ratings = ratings_from_rows(self.spark, ratings)
        user_ratings = ratings.filter(
            (col("user_id") == user_id) & is_in_rating_range(col("rating"))
        )
        return user_ratings.select(schemas.TRIPLE_COLUMNS).to(
            StructType.fromDDL(schemas.RATINGS)[:3]
        )

    def stored_model(self, model_dir: str | None = None) -> FactorModel:
        """Load the model from ``model_dir`` if given, otherwise from the two factor tables."""
        if model_dir:
            return load_model(self.spark, model_dir)
        item_factors = self.table("item_factors")
        return FactorModel(
            self.table("user_factors"), item_factors, vector_size(item_factors)
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when the files of any of these tables change."""
        return files.fingerprint(self.spark, [self.path(name) for name in names])

    def check(self, *names: str) -> None:
        """Validate tables, raising one error for all missing tables, columns and wrong types."""
        unchecked = [name for name in names if name not in self._checked]
        errors = [error for name in unchecked for error in self._problems(name)]
        if errors:
            raise ValueError("unusable input: " + "; ".join(errors))
        self._checked.update(names)

    @cached_property
    def _root(self) -> str:
        versions = list_versions(self.spark, self.folder)
        return version_path(self.spark, self.folder) if versions else self.folder

    def _problems(self, name: str) -> list[str]:
        if not files.exists(self.spark, self.path(name)):
            return [f"{self.path(name)} does not exist"]
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        schema = StructType.fromDDL(schemas.TABLES[name])
        return [
            f"{name}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in (
                (f.name, f.dataType.simpleString()) for f in schema
            )
            if actual_types.get(column)
            not in (expected, *_COMPATIBLE_TYPES.get(expected, ()))
        ]


def vector_size(factors: DataFrame) -> int:
    """Return the vector length of a factor table, which is the model's rank."""
    first_row = factors.select(size("features")).first()
    return first_row[0] if first_row else RANK


def ratings_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int, int, float]]
) -> DataFrame:
    """Create a DataFrame from ``(user_id, item_id, rating)`` tuples, such as manual input."""
    triples = [(user_id, item_id, float(rating)) for user_id, item_id, rating in rows]
    return local_table(spark, triples, "user_id BIGINT, item_id BIGINT, rating DOUBLE")
