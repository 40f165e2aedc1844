"""An n-gram language model with Good-Turing discounting and backoff, following Katz (1987).

Each n-gram count is discounted. The mass removed from a context's n-grams, its *leftover* mass, is
redistributed to the words never seen after that context, in proportion to their lower-order
probability. Masses are fixed-point integers in units of ``1 / COUNT_SCALE`` counts, so sums do not
depend on summation order, and each backoff weight is an exact ratio that normalizes its context.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelrank.functions.matrices import to_numpy
from reelrank.llm.packed import (
    PACKED_WRITE_OPTIONS,
    PARTIAL_SUMS_SCHEMA,
    PackedTable,
    map_blocks,
    compute_partial_sums,
    unpack_varints,
    map_blocks_with_lookups,
)
from reelrank.llm.texts import lengths_to_offsets
from reelrank.llm.word_corpus import (
    BEGIN,
    WordCorpus,
    get_block_documents,
    extract_block_ngrams,
)
from reelrank.session import partition_count
from reelrank.sources.files import read_text, write_text
from reelrank.sources.scratch import delete_materialized
from reelrank.sources.versions import new_version, version_path

ORDER = 2
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
COUNT_SCALE = 2**16
TOKENS_PER_SHARD = 1_500_000
# Additive smoothing constant for the baseline unigram model.
BASE_PSEUDOCOUNT = 0.1

_SCORES_SCHEMA = """doc_id BIGINT, training BOOLEAN, n_tokens BIGINT, n_known BIGINT,
    base_score DOUBLE, score DOUBLE"""


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model with one n-gram table per order, starting from unigrams.

    Each n-gram stores its count. Below the highest order it also stores its backoff weight as a
    context, as three integers: the total count of its continuations, its leftover mass, and the
    discounted lower-order mass of the words seen after it. ``count_counts`` holds the
    count-of-counts histogram for each order, with all large counts in the last bin.
    """

    vocabulary: DataFrame
    tables: list[PackedTable]
    count_counts: list[list[int]]
    n_tokens: int


def fit(
    corpus: WordCorpus, order: int = ORDER, shard_tokens: int = TOKENS_PER_SHARD
) -> KatzModel:
    """Fit a model on all n-grams of up to ``order`` tokens in the training documents, unpruned."""
    if order < 1:
        raise ValueError(f"the order must be positive, not {order}")
    n_shards = partition_count(
        corpus.blocks.sparkSession, corpus.n_tokens, shard_tokens
    )
    counts = [_count_ngrams(corpus, length, n_shards) for length in range(1, order + 1)]
    count_counts, totals = zip(*map(_compute_count_of_counts, counts))
    order_pairs = pairwise(zip(counts, map(good_turing_losses, count_counts)))
    contexts = [_add_backoff_sums(*lower, *higher) for lower, higher in order_pairs]
    delete_materialized(*[table.shards for table in counts[:-1]])
    return KatzModel(
        corpus.vocabulary, [*contexts, counts[-1]], list(count_counts), totals[0]
    )


def score(
    model: KatzModel, corpus: WordCorpus, shard_tokens: int = TOKENS_PER_SHARD
) -> DataFrame:
    """Return ``(doc_id, training, n_tokens, n_known, base_score, score)`` for every document.

    The corpus must be encoded with the model's vocabulary. ``score`` is the log10 probability of
    the words and the end token, and ``base_score`` is the same under a unigram model with additive
    smoothing. All out-of-vocabulary words map to one token, which gets the leftover unigram mass.
    A text without words is scored on its end token alone, and an empty model scores everything 0.
    """
    order = len(model.tables)
    n_tokens = model.n_tokens
    losses = list(map(good_turing_losses, model.count_counts))
    unigram_leftover = losses[0] @ model.count_counts[0]
    n_types = sum(model.count_counts[0])

    def score_block(
        block: pa.Table, get_values: Callable[[int], np.ndarray]
    ) -> pa.Table:
        documents = get_block_documents(block)
        entries = list(map(get_values, range(order)))
        starts = lengths_to_offsets(to_numpy(documents["n_tokens"]))[:-1]
        word_counts = entries[0][:-1, 0]
        context_indices = np.arange(len(word_counts)) - 1
        context_indices[starts] = -1
        probabilities, _ = _estimate_probabilities(
            entries,
            losses,
            context_indices,
            _compute_context_masses(n_tokens, unigram_leftover),
        )
        base_probs = (word_counts + BASE_PSEUDOCOUNT) / (
            n_tokens + BASE_PSEUDOCOUNT * (n_types + 1)
        )
        per_token = {
            "n_known": (word_counts > 0).astype(np.int64),
            "score": np.log10(probabilities),
            "base_score": np.log10(base_probs),
        }
        for name, values in per_token.items():
            documents = documents.append_column(
                name, pa.array(np.add.reduceat(values, starts))
            )
        return documents

    lookups = [
        (table, partial(_keys, length=table.key_width)) for table in model.tables
    ]
    n_replicas = max(
        1, round(corpus.n_tokens / shard_tokens / model.tables[0].n_shards)
    )
    return map_blocks_with_lookups(
        corpus.blocks, corpus.n_blocks, lookups, score_block, _SCORES_SCHEMA, n_replicas
    )


def good_turing_losses(count_counts: list[int]) -> np.ndarray:
    """Return the mass discounted from an n-gram, indexed by its count.

    The last entry covers all larger counts. No discount is applied where the counts are so
    irregular that the discount ratio would not lie between 0 and 1.
    """
    losses = np.zeros(len(count_counts), np.int64)
    cutoff_mass = (MAX_DISCOUNTED + 1) * count_counts[MAX_DISCOUNTED + 1]
    if cutoff_mass < count_counts[1]:
        cutoff_ratio = cutoff_mass / count_counts[1]
        for r in filter(count_counts.__getitem__, range(1, MAX_DISCOUNTED + 1)):
            turing_ratio = (r + 1) * count_counts[r + 1] / (r * count_counts[r])
            loss = round((1 - turing_ratio) / (1 - cutoff_ratio) * r * COUNT_SCALE)
            losses[r] = loss if 0 < loss < r * COUNT_SCALE else 0
    return losses


def save(model: KatzModel, path: str) -> None:
    """Save the model as a new version under ``path``."""
    spark = model.vocabulary.sparkSession
    with new_version(spark, path) as version_dir:
        model.vocabulary.write.parquet(f"{version_dir}/vocabulary")
        for table in model.tables:
            table.shards.write.options(**PACKED_WRITE_OPTIONS).parquet(
                f"{version_dir}/{table.key_width}-grams"
            )
        layouts = [
            (table.n_shards, table.key_width, table.value_width)
            for table in model.tables
        ]
        metadata = [layouts, model.count_counts, model.n_tokens]
        write_text(spark, f"{version_dir}/figures.json", json.dumps(metadata))


def load(spark: SparkSession, path: str) -> KatzModel:
    """Load the latest model version saved under ``path``."""
    version_dir = version_path(spark, path)
    layouts, count_counts, n_tokens = json.loads(
        read_text(spark, f"{version_dir}/figures.json")
    )
    tables = [
        PackedTable(
            spark.read.parquet(f"{version_dir}/{length}-grams"),
            n_shards,
            length,
            value_width,
        )
        for n_shards, length, value_width in layouts
    ]
    return KatzModel(
        spark.read.parquet(f"{version_dir}/vocabulary"), tables, count_counts, n_tokens
    )


def _keys(block: pa.Table, length: int) -> np.ndarray:
    """Return the lookup keys: the n-gram ending at each token, which is the next token's context.

    An extra all-``BEGIN`` row at the end is the context of each document's first token.
    """
    return np.vstack([extract_block_ngrams(block, length), np.full(length, BEGIN)])


def _estimate_probabilities(
    entries: list[np.ndarray],
    losses: list[np.ndarray],
    context_indices: np.ndarray,
    root_masses: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability given its longest context, and that context's total mass.

    ``entries`` holds the values looked up for ``_keys`` at each order, and ``root_masses`` is the
    result of ``_compute_context_masses`` for the empty context.
    """
    discounted = _discount_counts(entries[-1][:-1, 0], losses[-1])
    if len(entries) == 1:
        mass, leftover = root_masses
        return np.where(discounted > 0, discounted, leftover) / mass, mass
    lower_probs, lower_mass = _estimate_probabilities(
        entries[:-1], losses[:-1], context_indices, root_masses
    )
    _, total, leftover, lower_seen_mass = entries[-2].take(context_indices, axis=0).T
    mass, leftover = _compute_context_masses(total, leftover)
    backoff_weight = leftover / mass * (lower_mass / (lower_mass - lower_seen_mass))
    return (
        np.where(discounted > 0, discounted / mass, backoff_weight * lower_probs),
        mass,
    )


def _discount_counts(counts: np.ndarray, losses: np.ndarray) -> np.ndarray:
    return counts * COUNT_SCALE - losses.take(counts, mode="clip")


def _compute_context_masses(
    total: np.ndarray, leftover: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's total and leftover mass, adding one count to both if leftover is 0."""
    pseudocount = COUNT_SCALE * (leftover == 0)
    return total * COUNT_SCALE + pseudocount, leftover + pseudocount


def _count_ngrams(corpus: WordCorpus, length: int, n_shards: int) -> PackedTable:
    def count_block(block: pa.Table) -> pa.Table:
        documents = get_block_documents(block)
        is_training = np.repeat(
            to_numpy(documents["training"]), to_numpy(documents["n_tokens"])
        )
        ngrams = extract_block_ngrams(block, length).compress(is_training, axis=0)
        return compute_partial_sums(ngrams, None, n_shards)

    partial_sums = map_blocks(corpus.blocks, count_block, PARTIAL_SUMS_SCHEMA)
    return PackedTable.of_sums(partial_sums, n_shards, length, 1)


def _compute_count_of_counts(table: PackedTable) -> tuple[list[int], int]:
    """Return the count-of-counts histogram and the sum of all n-gram counts."""
    width = table.key_width + 1
    n_bins = MAX_DISCOUNTED + 3

    def summarize_shard(shard: pa.Table) -> pa.Table:
        counts = unpack_varints(shard["rows"], width)[:, -1]
        histogram = np.bincount(np.minimum(counts, n_bins - 1), minlength=n_bins)
        return pa.table({"figures": [np.append(histogram, counts.sum())]})

    sums = [coalesce(F.sum(col("figures")[n]), lit(0)) for n in range(n_bins + 1)]
    *histogram, total = (
        map_blocks(table.shards, summarize_shard, "figures ARRAY<BIGINT>")
        .agg(*sums)
        .first()
    )
    return histogram, total


def _add_backoff_sums(
    counts: PackedTable,
    losses: np.ndarray,
    higher_counts: PackedTable,
    higher_losses: np.ndarray,
) -> PackedTable:
    """Add backoff sums to each n-gram, aggregated over the (n+1)-grams that have it as a prefix."""
    length = counts.key_width
    n_shards = counts.n_shards

    def extract_suffix_keys(shard: pa.Table) -> np.ndarray:
        return unpack_varints(shard["rows"], length + 2)[:, 1:-1]

    def sum_by_context(
        shard: pa.Table, get_values: Callable[[int], np.ndarray]
    ) -> pa.Table:
        lower_seen_mass = _discount_counts(get_values(0)[:, 0], losses)
        rows = unpack_varints(shard["rows"], length + 2)
        total = rows[:, -1]
        sums = [
            0 * total,
            total,
            higher_losses.take(total, mode="clip"),
            lower_seen_mass,
        ]
        return compute_partial_sums(rows[:, :length], np.array(sums).T, n_shards)

    def pad_counts(shard: pa.Table) -> pa.Table:
        rows = unpack_varints(shard["rows"], length + 1)
        return compute_partial_sums(
            rows[:, :length], np.pad(rows[:, length:], [(0, 0), (0, 3)]), n_shards
        )

    lookups = [(counts, extract_suffix_keys)]
    partial_sums = map_blocks_with_lookups(
        higher_counts.shards, n_shards, lookups, sum_by_context, PARTIAL_SUMS_SCHEMA
    )
    partial_sums = partial_sums.union(
        map_blocks(counts.shards, pad_counts, PARTIAL_SUMS_SCHEMA)
    )
    return PackedTable.of_sums(partial_sums, n_shards, length, 4)
