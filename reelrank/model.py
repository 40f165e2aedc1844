"""Matrix factorization model: user and item factors whose dot products are predicted ratings."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame

from reelrank.defaults import MAX_ITER, MODEL_SEED, RANK, REG_PARAM

SOLVERS = ("mllib", "sums")


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for alternating least squares (ALS) training.

    ``reg_param`` applies per rating: it is multiplied by each user's or movie's row count.
    ``alpha`` weights observed pairs when ``implicit`` is set. ``num_blocks`` affects the random
    initialization, so by default it is derived from the data size rather than the cluster size.

    ``solver`` is never selected automatically, since the two solvers initialize differently and
    produce different models. ``"mllib"`` is faster, but keeps all ratings of an id in one task.
    ``"sums"`` splits hot keys and scales to any number of ids, at two to four times the cost.
    """

    rank: int = RANK
    max_iter: int = MAX_ITER
    reg_param: float = REG_PARAM
    seed: int = MODEL_SEED
    implicit: bool = False
    alpha: float = 1.0
    num_blocks: int | None = None
    solver: str = "mllib"

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0:
            raise ValueError(f"rank, max_iter and reg_param must be positive: {self}")
        if self.solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {self.solver!r}")

    @property
    def label(self) -> str:
        """Short identifier built from the hyperparameters, used to record a trial."""
        return "_".join(map(str, astuple(self)))


@dataclass(frozen=True)
class FactorModel:
    """Latent factors of length ``rank``, as ``(user_id, features)`` and ``(item_id, features)``.

    Trained, refreshed and loaded models all use this structure, so they share the scoring code. An
    id without factors is a cold-start id. ``params`` records how the model was trained.
    """

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    params: Mapping[str, object] = field(default_factory=dict)
