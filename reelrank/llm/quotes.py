"""Reconstruct reply threads from quoted text, order them depth-first and strip the quotes."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lag,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelrank.functions.matrices import flatten, concat_ranges, to_numpy
from reelrank.llm.tables import numbered, stored, text_or_empty
from reelrank.llm.texts import lengths_to_offsets
from reelrank.operators.skew import lookup

MESSAGES_PER_PART = 1000
MESSAGES_PER_TASK = 1000

_QUOTE_PREFIX = re.compile(r"(?: {0,3}>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s")
_WORD = re.compile(r"\w+")
# Shorter sentences and lines are too ambiguous to identify a source. Whole paragraphs are exempt.
_MIN_WORDS = 3
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "n_words": pa.int32()}
)
_PARSED_SCHEMA = (
    "STRUCT<text STRING, passages ARRAY<STRUCT<level INT, hash BIGINT, n_words INT>>>"
)

# Maps the lines of a paragraph to the hash and word count of each of its passages.
PassageHasher = Callable[[tuple[str, ...]], set[tuple[int, int]]]


def link_messages(
    messages: DataFrame, max_task_messages: int = MESSAGES_PER_TASK
) -> DataFrame:
    """Return ``(conv_id, position, turn, role, reply_to, by_quote, depth, text)`` per message.

    A passage's source is the first message in the conversation that contains it unquoted. A quote
    level's source is the earlier message that contributes the most words to it, with ties going to
    the latest. A message's parent is the source of its outermost matched quote level. If there is
    none, the parent is inferred from a nested quote in a later message, or else defaults to the
    previous turn. ``position`` is the depth-first preorder index, with siblings in turn order.

    Exact duplicate rows are deduplicated. Messages with a null ``conv_id`` form one conversation,
    null turns sort last, and ties on turn are broken by role and then text hash. Quotes are
    stripped even if their source is not found; a quote-only message is kept with empty text.

    ``max_task_messages`` only affects performance: longer conversations are ordered by many tasks.
    """

    @arrow_udf(_PARSED_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        # A quote is often in the same batch as its source, so caching avoids hashing it again.
        hasher = cache(_hash_passages)
        parsed = [parse_quotes(text, hasher) for text in texts.to_pylist()]
        return pa.array(
            parsed,
            pa.struct({"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}),
        )

    bodies = messages.select(
        monotonically_increasing_id().alias("serial"),
        # Wrap the id in a struct to make joins on it null-safe.
        struct("conv_id").alias("conv"),
        *["turn", "role", xxhash64(text_or_empty()).alias("digest")],
        parse(make_valid_utf8(text_or_empty())).alias("parsed"),
    )
    bodies = stored(bodies.select("*", "parsed.*").drop("parsed"))
    deduped = bodies.groupBy("conv", "turn", "role", "digest").agg(
        F.min("serial").alias("serial"),
        expr("max(array_max(passages.level)) > 0 AS has_quotes"),
    )
    deduped = numbered(deduped, "conv", asc_nulls_last("turn"), "role", "digest")

    thread_stats = deduped.groupBy("conv").agg(
        F.min("number").alias("root"),
        count("*").alias("size"),
        F.max(when(col("has_quotes"), col("number"))).alias("last_quoting"),
    )
    nodes = lookup(deduped, (stored(thread_stats), "conv"))
    tree = nodes.join(_find_quoted_parents(bodies, nodes), "number", "left")
    previous = when(col("number") > col("root"), col("number") - 1)
    tree = stored(tree.withColumn("parent", coalesce("quoted", previous)))

    parent_turns = deduped.selectExpr("number AS parent", "turn AS reply_to")
    positions = _traverse_locally(tree.filter(col("size") <= max_task_messages))
    if not (large_trees := tree.filter(col("size") > max_task_messages)).isEmpty():
        positions = positions.union(_traverse_by_pointer_jumping(large_trees))
    linked = lookup(tree, (parent_turns, "parent"), how="left").join(
        positions, "number"
    )
    return linked.join(bodies.select("serial", "text"), "serial").selectExpr(
        *["conv.conv_id", "position", "turn", "role", "reply_to"],
        *["quoted IS NOT NULL AS by_quote", "depth", "text"],
    )


def conversations(
    linked: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group ``link_messages`` output into ``(conv_id, part, n_messages, n_quote_links, messages)``.

    Conversations longer than ``part_messages`` are split across several rows to limit row size.
    """
    message = struct("position", "turn", "role", "reply_to", "depth", "text")
    return linked.groupBy("conv_id", expr(f"position DIV {part_messages} AS part")).agg(
        count("*").alias("n_messages"),
        count_if("by_quote").alias("n_quote_links"),
        sort_array(collect_list(message)).alias("messages"),
    )


def parse_quotes(
    text: str, hasher: PassageHasher | None = None
) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the text with quotes stripped, and each passage's ``(level, hash, n_words)``.

    Unquoted passages are level 0. Attribution lines ("Ana wrote:") are stripped along with their
    quote, and fenced code is never treated as a quote.
    """
    lines: list[tuple[int, str]] = []
    in_code = has_quotes = False
    for line in text.split("\n"):
        in_code ^= line.lstrip().startswith("```")
        prefix = "" if in_code else _QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        if lines and level > lines[-1][0] and _ATTRIBUTION.search(lines[-1][1]):
            lines.pop()
        lines.append((level, line[len(prefix) :]))
        has_quotes |= level > 0
    passages = {
        (level, *passage)
        for (level, _), paragraph in groupby(
            lines, lambda line: (line[0], not line[1].strip())
        )
        for passage in (hasher or _hash_passages)(
            tuple(line.strip() for _, line in paragraph)
        )
    }
    unquoted = "\n".join(line for level, line in lines if not level)
    return (
        re.sub(r"\n{3,}", "\n\n", unquoted).strip("\r\n") if has_quotes else text
    ), sorted(passages)


def _hash_passages(lines: tuple[str, ...]) -> set[tuple[int, int]]:
    """Hash a paragraph, its lines and sentences as normalized words, so rewrapped quotes match."""
    normalized = [unicodedata.normalize("NFKC", line).casefold() for line in lines]
    sentences = list(map(_WORD.findall, _SENTENCE_END.split(" ".join(normalized))))
    parts = chain(
        sentences, map(_WORD.findall, normalized if len(normalized) > 1 else [])
    )
    passages = [
        list(chain(*sentences)),
        *(words for words in parts if len(words) >= _MIN_WORDS),
    ]
    return {
        (xxh64_intdigest(" ".join(words).encode()) >> 1, len(words))
        for words in passages
        if words
    }


def _find_quoted_parents(bodies: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(number, quoted)`` for each message whose parent can be inferred from quotes."""

    def explode_passages(level_filter: str, message_filter: str) -> DataFrame:
        filtered = bodies.selectExpr(
            "serial", f"filter(passages, p -> p.{level_filter}) AS passages"
        )
        filtered = filtered.join(nodes.filter(message_filter), "serial")
        return filtered.select("conv", "number", inline("passages"))

    quotable = explode_passages("level = 0", "number < last_quoting")
    sources = stored(
        quotable.groupBy("conv", "hash").agg(F.min("number").alias("owner"))
    )
    matches = lookup(
        explode_passages("level > 0", "has_quotes"),
        (sources, ["conv", "hash"]),
        costly=True,
    )
    word_counts = (
        matches.filter("owner < number")
        .groupBy("number", "level", "owner")
        .sum("n_words")
    )
    best_source = F.max(struct("sum(n_words)", "owner"))["owner"].alias("owner")
    level_sources = word_counts.groupBy("number", "level").agg(best_source)
    outermost_first = Window.partitionBy("number").orderBy("level")
    reply = coalesce(lag("owner").over(outermost_first), "number")
    links = level_sources.withColumn("answer", reply).filter("owner < answer")
    # A message's own quote takes precedence over links inferred from later nested quotes.
    parent = min_by("owner", struct("number", "level")).alias("quoted")
    return links.groupBy("answer").agg(parent).withColumnRenamed("answer", "number")


def _traverse_locally(tree: DataFrame) -> DataFrame:
    """Return depth-first ``(number, position, depth)`` for trees that each fit in a single row."""

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents, sizes = flatten(batch["parents"])
            parents = parents + lengths_to_offsets(sizes)[:-1].repeat(sizes)
            positions, depths = _traverse_preorder(parents.tolist())
            numbers = concat_ranges(to_numpy(batch["root"]), sizes)
            yield pa.record_batch(
                {"number": numbers, "position": positions, "depth": depths}
            )

    links = "collect_list(struct(number, coalesce(parent, root) - root AS parent))"
    trees = tree.groupBy("root").agg(expr(f"sort_array({links}).parent AS parents"))
    return stored(
        trees.mapInArrow(
            traverse_partition, "number BIGINT, position BIGINT, depth BIGINT"
        )
    )


def _traverse_preorder(parents: list[int]) -> tuple[list[int], list[int]]:
    """Return the preorder position and depth of each node in a forest.

    Parents must precede their children, and a root is its own parent.
    """
    edges = [(node, parent) for node, parent in enumerate(parents) if node != parent]
    subtree_sizes = [1] * len(parents)
    next_offsets = [1] * len(parents)
    positions = [0] * len(parents)
    depths = [0] * len(parents)
    for node, parent in reversed(edges):
        subtree_sizes[parent] += subtree_sizes[node]
    for node, parent in edges:
        positions[node], depths[node] = (
            positions[parent] + next_offsets[parent],
            depths[parent] + 1,
        )
        next_offsets[parent] += subtree_sizes[node]
    return positions, depths


def _traverse_by_pointer_jumping(tree: DataFrame) -> DataFrame:
    """Like ``_traverse_locally``, but for trees of any size, by pointer jumping on an Euler tour.

    The tour enters message n at step 2n and exits it at step 2n + 1. Every join is one-to-one, so
    no task holds a whole conversation, and a conversation of n messages takes O(log n) iterations.
    """
    replies = tree.filter("parent IS NOT NULL").selectExpr("parent", "number AS id")
    replies = numbered(replies, "parent", "id")
    prev_sibling = replies.selectExpr("parent", "number + 1 AS number", "id AS elder")
    prev_sibling = replies.join(prev_sibling, ["parent", "number"]).selectExpr(
        "id AS number", "elder"
    )
    last_child = replies.groupBy(col("parent").alias("number")).agg(
        F.max("id").alias("youngest")
    )
    steps = (
        tree.join(prev_sibling, "number", "left")
        .join(last_child, "number", "left")
        .selectExpr(
            "size",
            """stack(2, 2 * number, coalesce(2 * elder + 1, 2 * parent), 1L, 0L,
                    2 * number + 1, coalesce(2 * youngest + 1, 2 * number), 0L, 1L)
           AS (step, back, entered, exited)""",
        )
    )
    finished, jump_distance = [], 1
    while True:
        steps = stored(steps)
        finished.append(steps.filter(2 * col("size") <= jump_distance))
        steps = steps.filter(2 * col("size") > jump_distance)
        if steps.isEmpty():
            break
        predecessors = steps.selectExpr(
            "step AS back", "struct(back, entered, exited) AS earlier"
        )
        jumped = steps.join(predecessors, "back").selectExpr(
            "size",
            "step",
            "earlier.back",
            "entered + earlier.entered",
            "exited + earlier.exited",
        )
        steps = steps.filter("back IS NULL").union(jumped)
        jump_distance = 2 * jump_distance
    return (
        reduce(DataFrame.union, finished)
        .filter("step % 2 = 0")
        .selectExpr(
            "step DIV 2 AS number",
            "entered - 1 AS position",
            "entered - exited - 1 AS depth",
        )
    )
