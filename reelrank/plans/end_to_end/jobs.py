"""End-to-end pipelines from raw inputs to a new user's recommendations, with resumable stages.

Each stage is stored under a version label derived from its inputs and settings. A rerun on the same
``out_dir`` recomputes only the stages that are missing or whose label has changed, so a different
profile, for example, does not trigger retuning. Readers see the stages of the last completed run.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from reelrank.defaults import (
    TOP_N,
    NEW_USER_ID,
    RANKS,
    SPLIT_SEED,
    MIN_RATINGS_THRESHOLDS,
)
from reelrank.model import AlsParams, FactorModel
from reelrank.operators import tuning
from reelrank.operators.ratings import union_ratings
from reelrank.operators.recommend import (
    LIST_COLUMNS,
    recommend_scenarios,
    scenarios_for_user,
)
from reelrank.operators.splits import split_train_test
from reelrank.operators.stats import item_stats, row_counts
from reelrank.operators.training import retrain_with_ratings, train_als
from reelrank.schemas import TRIPLE_COLUMNS
from reelrank.session import run_concurrently
from reelrank.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelrank.sources.dataset import Dataset, Profile, ratings_from_rows
from reelrank.sources.files import fingerprint
from reelrank.sources.ingested import publish_dataset
from reelrank.sources.models import publish_release, save_model_once
from reelrank.sources.scratch import resolve_output_folder
from reelrank.sources.tables import publish_once
from reelrank.sources.versions import find_version, derive_label, set_current_versions

EXAMPLE_PROFILE = ((0, 117, 4.0), (0, 203, 4.5), (0, 342, 1.0), (0, 418, 5.0))


def recommender_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
    profile: Profile | None = None,
    user_id: int = NEW_USER_ID,
    ranks: Sequence[int] = RANKS,
    params: AlsParams = AlsParams(),
    split_seed: int = SPLIT_SEED,
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Tune and evaluate the rank, retrain with a new user, and publish model and recommendations.

    ``profile`` holds the user's ratings, as a DataFrame or ``(user_id, item_id, rating)`` triples.
    By default they are read from ``new_ratings``. ``data_dir`` may also be a directory of CSV
    files, and ``export_dir`` a smaller CSV export to tune on.
    """
    source = Dataset(spark, data_dir)
    stages = _StageStore(
        source, export_dir, resolve_output_folder(spark, out_dir), split_seed
    )
    data = stages.data
    new_ratings = source.profile(user_id, profile)

    _, stats, best_params = run_concurrently(
        spark,
        stages.count_rows,
        stages.count_ratings,
        lambda: stages.choose_rank(ranks, params),
    )
    test_rmse, model = run_concurrently(
        spark,
        lambda: stages.test(best_params),
        lambda: stages.retrain(best_params, new_ratings),
    )

    def build_recommendations() -> DataFrame:
        rated = union_ratings(data.history, new_ratings)
        return scenarios_for_user(
            model, user_id, rated, data.movies, stats, k, thresholds
        ).select(
            "min_ratings",
            *LIST_COLUMNS,
            lit(model.rank).alias("rank"),
            lit(test_rmse).cast("double").alias("test_rmse"),
            lit(model.params["n_trained"]).cast("bigint").alias("n_trained"),
        )

    settings = (
        best_params,
        split_seed,
        _content_hash(new_ratings),
        user_id,
        k,
        sorted(thresholds),
    )
    published = stages.table("recommendations", build_recommendations, *settings)
    set_current_versions(spark, stages.out, stages.labels)
    return published


def csv_export_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    profile: Profile = EXAMPLE_PROFILE,
    user_id: int = NEW_USER_ID,
    params: AlsParams = AlsParams(),
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Build tables, a model and recommendations for all users from a CSV export and a profile.

    Downstream jobs can use ``<out>/tables`` as their dataset and ``<out>/release`` as their model.
    """
    export = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    data = publish_dataset(export, f"{out}/tables", export.profile(user_id, profile))

    def build_recommendations(model: FactorModel) -> DataFrame:
        recs = recommend_scenarios(
            model,
            None,
            data.all_ratings,
            data.movies,
            item_stats(data.history),
            k,
            thresholds,
        )
        return recs.withColumn(
            "n_trained", lit(model.params["n_trained"]).cast("bigint")
        )

    return publish_release(
        train_als(data.all_ratings, params), build_recommendations, f"{out}/release"
    )


class _StageStore:
    """Persists stage outputs under ``out`` and tracks the version ``labels`` used in this run."""

    def __init__(
        self, source: Dataset, export_dir: str | None, out: str, split_seed: int
    ) -> None:
        self.out = out
        self.split_seed = split_seed
        self.labels = {}
        self._source = source
        self._export_dir = export_dir
        self._tables = ["ratings", "movies"]
        if source.holds_csv:
            paths = [source.file_path(layout) for layout in (RATINGS_CSV, MOVIES_CSV)]
        else:
            self._tables += [] if export_dir else ["export_lines"]
            source.check(*self._tables)
            paths = list(map(source.path, self._tables))
        paths += [f"{export_dir}/{RATINGS_CSV.file_name}"] if export_dir else []
        self._inputs = fingerprint(source.spark, paths)
        self.data = self._load_files() if source.holds_csv else source

    def table(
        self, name: str, build: Callable[[], DataFrame], *settings: object
    ) -> DataFrame:
        label = self._label(name, *settings)
        return publish_once(self.data.spark, f"{self.out}/{name}", label, build)

    def count_rows(self) -> DataFrame:
        return self.table(
            "row_counts",
            lambda: row_counts({n: self.data.table(n) for n in self._tables}),
        )

    def count_ratings(self) -> DataFrame:
        return self.table("item_stats", lambda: item_stats(self.data.history))

    def choose_rank(self, ranks: Sequence[int], params: AlsParams) -> AlsParams:
        def run_trials() -> DataFrame:
            tuning_ratings = self._source.export_ratings(self._export_dir)
            return tuning.select_rank(tuning_ratings, ranks, params, self.split_seed)

        trials = self.table(
            "trials", run_trials, sorted(ranks), params, self.split_seed
        )
        return replace(params, rank=tuning.chosen_rank(trials))

    def test(self, params: AlsParams) -> float | None:
        def evaluate() -> DataFrame:
            splits = split_train_test(
                self.data.history.select(TRIPLE_COLUMNS), seed=self.split_seed
            )
            return tuning.evaluate_holdout(*splits, params)

        return self.table("test_error", evaluate, params, self.split_seed).first().rmse

    def retrain(self, params: AlsParams, new_ratings: DataFrame) -> FactorModel:
        return save_model_once(
            self.data.spark,
            f"{self.out}/model",
            self._label("model", params, _content_hash(new_ratings)),
            lambda: retrain_with_ratings(self.data.history, new_ratings, params),
        )

    def _load_files(self) -> Dataset:
        spark = self._source.spark
        path = f"{self.out}/tables"
        label = self._label("tables")
        if existing_version := find_version(spark, path, label):
            return Dataset(spark, existing_version.path)
        return publish_dataset(self._source, path, ratings_from_rows(spark, []), label)

    def _label(self, stage: str, *settings: object) -> str:
        self.labels[stage] = derive_label(self._inputs, *settings)
        return self.labels[stage]


def _content_hash(ratings: DataFrame) -> str:
    return str(
        ratings.agg(F.sum(xxhash64(*TRIPLE_COLUMNS).cast("decimal(38, 0)"))).first()[0]
    )
