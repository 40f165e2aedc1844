"""Train factor models with MLlib's alternating least squares (ALS), supporting ids of any size.

On large tables MLlib needs many blocks and shuffles each factor vector to most of them in every
iteration. In that case MLlib only provides the random initialization, and ``packed_fit`` runs the
same iterations to produce the same model.
"""

import gc
import math
import time
import warnings
from dataclasses import asdict, replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from reelrank.functions.hashing import hash_bucket
from reelrank.model import AlsParams, FactorModel
from reelrank.operators.least_squares import fit_with_aggregates
from reelrank.operators.packed_fit import InitialFactors, fit_packed_als
from reelrank.operators.ratings import union_ratings, raters, rating_pairs
from reelrank.operators.skew import lookup, deduplicate_locally
from reelrank.operators.stats import ratings_per_id, union_user_and_movie_tables
from reelrank.schemas import PAIR_COLUMNS, TRIPLE_COLUMNS
from reelrank.session import MAX_TASKS, map_concurrently, partition_count
from reelrank.sources.scratch import materialize

# MLlib holds a block of ratings in a single task's memory, at 8 bytes per rating.
MAX_BLOCK_RATINGS = 20_000_000

# At or above this size, the savings from packing the ratings outweigh the extra Spark jobs.
_PACKED_RATINGS = 2_000_000

# An id with more ratings than both this and an average block causes a straggler in every iteration.
_HOT_RATINGS = 1_000_000

_MAX_CODE = 2**31 - 1
_CODE_FACTOR = 1_327_217_885
_CODE_BUCKETS = 4099
# Ratings a task can sort without spilling when joining them to their codes or deduplicating them.
_RATINGS_PER_JOIN = 2_000_000
_RATINGS_PER_BLOCK_PAIR = 25_000
# Every iteration shuffles a vector to each opposite-side block in which it has a rating, so these
# counts are exceeded only to fit in memory. Users outnumber movies and cost more to replicate.
_USER_BLOCKS = 8
_MOVIE_BLOCKS = 3
# At or above this size, it is worth forcing a garbage collection to delete a fit's shuffle files.
_LARGE_FIT_RATINGS = 1_000_000
# Limits recomputation after executor loss. Ten iterations of lineage can also overflow the stack.
_CHECKPOINT_INTERVAL = 5


class Trainer:
    """Prepare ratings once for any number of fits, on all rows or on subsets.

    MLlib requires 32-bit ids, so user and movie ids are encoded as integer codes and decoded in the
    fitted model. ``ratings`` has the input columns, plus the codes unless it is large enough to be
    packed. With ``reuse`` it is materialized as a scratch table, which pays off from the second
    fit. Rows that are ``cheap`` to recompute are materialized only if they need the code columns.
    """

    def __init__(
        self, ratings: DataFrame, reuse: bool = True, cheap: bool = False
    ) -> None:
        ids = materialize(_with_codes(ratings_per_id(ratings)))
        id_stats = ids.agg(
            F.sum("n_ratings"),
            F.max("n_ratings"),
            F.max(F.abs("code")),
            count_if(isnull("id")),
        ).first()
        count_sum, self._busiest, self._last_code, self._null_ids = (
            n or 0 for n in id_stats
        )
        self._n_ratings = count_sum // 2
        self._users = ids.filter("side = 'user'").selectExpr(
            "id AS user_id", "code AS user_code"
        )
        self._movies = ids.filter("side = 'movie'").selectExpr(
            "id AS item_id", "code AS item_code"
        )
        self._movie_counts = ids.filter("side = 'movie'").selectExpr(
            "id AS item_id", "n_ratings"
        )
        self._packed = self._n_ratings >= _PACKED_RATINGS
        self._reused = reuse
        ratings = ratings.dropna(subset=PAIR_COLUMNS)
        if self._packed:
            # Packing splits hot movies across blocks, so only a hot user can cause a straggler.
            self._busiest = (
                ids.filter("side = 'user'").agg(F.max("n_ratings")).first()[0]
            )
        else:
            ratings = self._coded(ratings)
        self.ratings = (
            materialize(ratings) if reuse and not (cheap and self._packed) else ratings
        )

    @property
    def fits_at_once(self) -> int:
        """Maximum number of concurrent fits, each of which has its own blocks and shuffle files."""
        return 2 if self._n_ratings > MAX_BLOCK_RATINGS else 4

    def fit(
        self, params: AlsParams = AlsParams(), where: Column | None = None
    ) -> FactorModel:
        """Fit on all rows, or those matching ``where``. Empty input yields an empty model."""
        rows = self.ratings if where is None else self.ratings.filter(where)
        n_ratings = self._n_ratings if where is None else rows.count()
        if not n_ratings:
            users = movies = rows.limit(0).withColumn(
                "features", array().cast("array<float>")
            )
        elif params.solver == "sums":
            users, movies = fit_with_aggregates(rows, params)
        else:
            self._check_for_mllib()
            n_movie_blocks = params.num_blocks or block_count(n_ratings, _MOVIE_BLOCKS)
            params = replace(
                params, num_blocks=params.num_blocks or block_count(n_ratings)
            )
            if self._packed:
                users, movies = self._fit_packed(rows, n_ratings, params)
            else:
                users, movies = self._fit_by_mllib(rows, params, n_movie_blocks)
            if n_ratings >= _LARGE_FIT_RATINGS:
                _free_unused_shuffles(rows.sparkSession)
        return FactorModel(
            users.select("user_id", "features"),
            movies.select("item_id", "features"),
            params.rank,
            {**asdict(params), "n_trained": n_ratings},
        )

    def _coded(self, ratings: DataFrame) -> DataFrame:
        n_partitions = partition_count(
            ratings.sparkSession, self._n_ratings, _RATINGS_PER_JOIN
        )
        return lookup(
            ratings,
            (self._users, "user_id"),
            (self._movies.filter("item_code < 0"), "item_id"),
            how="left",
            tasks=min(n_partitions, MAX_TASKS),
        ).withColumn("item_code", coalesce("item_code", _direct_code(col("item_id"))))

    def _fit_packed(
        self, rows: DataFrame, n_ratings: int, params: AlsParams
    ) -> list[DataFrame]:
        """Compute the same factors as ``_fit_by_mllib``, from the same random initialization."""
        users = self._users
        # A user can only have no ratings if some rows were filtered out.
        if rows is not self.ratings or self._null_ids:
            users = users.join(raters(rows), "user_id", "left_semi")
        # Initialization depends only on the user codes, so one dummy rating per user is enough.
        item_code_expr = f"user_code % {params.num_blocks} AS item_code"
        dummy_ratings = users.selectExpr("user_code", item_code_expr, "1F AS rating")
        init_model = (
            _build_estimator(params, params.num_blocks)
            .setMaxIter(0)
            .fit(_freeze_plan(dummy_ratings))
        )
        init_factors = InitialFactors(
            init_model.userFactors.toDF("user_code", "features"),
            self._users,
            _CODE_BUCKETS,
        )
        return fit_packed_als(
            rows,
            n_ratings,
            self._movie_counts,
            init_factors,
            params,
            _CHECKPOINT_INTERVAL,
            self._reused,
        )

    def _fit_by_mllib(
        self, rows: DataFrame, params: AlsParams, n_movie_blocks: int
    ) -> list[DataFrame]:
        """Return user and movie factors, materialized so the fit's shuffle files can be freed."""
        als_model = _build_estimator(params, n_movie_blocks).fit(
            _freeze_plan(rows.select("user_code", "item_code", "rating"))
        )
        users = als_model.userFactors.join(self._users, col("id") == col("user_code"))
        movies = als_model.itemFactors.join(self._movies, col("id") == col("item_code"))
        factors = users.select("user_id", "features"), movies.select(
            "item_id", "features"
        )
        return map_concurrently(rows.sparkSession, materialize, factors)

    def _check_for_mllib(self) -> None:
        if self._last_code > _MAX_CODE:
            raise ValueError('there are too many ids for MLlib; fit with solver="sums"')
        if self._busiest > max(
            _HOT_RATINGS, self._n_ratings / block_count(self._n_ratings)
        ):
            warnings.warn(
                f"one id has {self._busiest} of {self._n_ratings} ratings, which MLlib keeps in one"
                ' task; solver="sums" would split them',
                stacklevel=3,
            )


def train_als(ratings: DataFrame, params: AlsParams = AlsParams()) -> FactorModel:
    """Fit a model on all rows. Ratings must not be null."""
    return Trainer(ratings.select(TRIPLE_COLUMNS), reuse=False).fit(params)


def retrain_with_ratings(
    base_ratings: DataFrame, new_ratings: DataFrame, params: AlsParams = AlsParams()
) -> FactorModel:
    """Retrain from scratch on the union of the existing and new ratings."""
    return train_als(union_ratings(base_ratings, new_ratings), params)


def to_implicit_ratings(ratings: DataFrame) -> DataFrame:
    """Convert ratings to implicit feedback: distinct user-movie pairs with a rating of 1.

    The pairs are sorted so that they compress well and per-user counts aggregate map-side. Range
    partitioning on the pair also splits very active users. ``ratings`` is scanned three times.
    """
    n_partitions = min(
        partition_count(ratings.sparkSession, ratings.count(), _RATINGS_PER_JOIN),
        MAX_TASKS,
    )
    pairs = (
        deduplicate_locally(rating_pairs(ratings))
        .repartitionByRange(n_partitions, *PAIR_COLUMNS)
        .distinct()
    )
    return pairs.sortWithinPartitions(*PAIR_COLUMNS).withColumn("rating", lit(1.0))


def train_implicit_als(
    interactions: DataFrame, params: AlsParams = AlsParams()
) -> FactorModel:
    """Fit implicit-feedback ALS, whose dot products are preference scores rather than ratings.

    ``rating`` is the positive strength of an interaction; all other pairs count as unobserved.
    """
    return train_als(interactions, replace(params, implicit=True))


def model_to_table(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Join a model's factors to their rating counts as ``(side, id, n_ratings, features)``."""
    factors = union_user_and_movie_tables(model.user_factors, model.item_factors)
    return ratings_per_id(ratings).join(factors, ["side", "id"])


def block_count(n_ratings: int, default_blocks: int = _USER_BLOCKS) -> int:
    """Return one side's block count: the default, fewer for small inputs, more to fit in memory."""
    balanced_blocks = math.ceil(math.sqrt(n_ratings / _RATINGS_PER_BLOCK_PAIR))
    return max(
        2,
        min(balanced_blocks, default_blocks),
        math.ceil(n_ratings / MAX_BLOCK_RATINGS),
    )


def _with_codes(ids: DataFrame) -> DataFrame:
    """Assign nearly dense codes to each side's ids, within hash buckets to avoid a global sort.

    Movies use ``_direct_code`` instead, falling back to a negative code if that is null. Users
    cannot, because their codes determine the random initialization.
    """
    bucket = hash_bucket(_CODE_BUCKETS, "id")
    index = (
        row_number()
        .over(Window.partitionBy("side", bucket).orderBy("id"))
        .cast("bigint")
        - 1
    )
    code = index * _CODE_BUCKETS + bucket
    movie_code = coalesce(_direct_code(col("id")), -1 - code)
    return ids.withColumn(
        "code", when(col("side") == "movie", movie_code).otherwise(code)
    )


def _direct_code(id_col: Column) -> Column:
    """Compute a code without a join for ids that fit in 31 bits; return null for other ids.

    Multiplication modulo a prime is collision-free and spreads patterned ids across the blocks.
    """
    return when(
        id_col.between(0, _MAX_CODE - 1),
        id_col.cast("bigint") * _CODE_FACTOR % _MAX_CODE,
    )


def _freeze_plan(rows: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD, so MLlib does not plan and shuffle its input twice."""
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _free_unused_shuffles(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection; Spark deletes unused shuffle files only after both."""
    # The session keeps a reference to its latest query, so replace the fit's with an empty one.
    spark.range(0).collect()
    gc.collect()
    # The JVM is notified of objects released by Python only once per second.
    time.sleep(1.5)
    spark._jvm.System.gc()


def _build_estimator(params: AlsParams, n_movie_blocks: int) -> ALS:
    return ALS(
        userCol="user_code",
        itemCol="item_code",
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=params.seed,
        implicitPrefs=params.implicit,
        alpha=params.alpha,
        numUserBlocks=params.num_blocks,
        numItemBlocks=n_movie_blocks,
        checkpointInterval=_CHECKPOINT_INTERVAL,
    )
