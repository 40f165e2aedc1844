"""Secret detection: a high-recall regex extracts candidates, and a random forest classifies them.

The forest is trained with MLlib and then compiled to a single SQL expression, so a scan is a
projection of built-in functions, with no shuffle and no UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm import secret_words as words
from reelrank.sources.scratch import materialize, new_scratch_path

MAX_FINDINGS = 50_000
THRESHOLD = 0.5
MASK = "[SECRET]"

_NUM_TREES = 40
_TREE_DEPTH = 12
_CONTEXT_CHARS = 60

_CREDENTIAL_NAME_PATTERN = f"(?i:{'|'.join(words.CREDENTIAL_NAMES)})"
_BENIGN_NAME_PATTERN = f"(?i:(?<![a-z])(?:{'|'.join(words.BENIGN_NAMES)})(?![a-z]))"
_ASSIGNMENT_PATTERN = r"""[\w.-]{0,20}["']? {0,3}[=:][ \t]*["']?$"""
_CANDIDATE_PATTERN = "|".join(
    [
        # A private key.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        # The password in a URL.
        r"://[^\s:/@]{1,64}+:[^\s/@]{3,}+(?=@)",
        # A value assigned to a credential-like name.
        rf"""[=:](?<={_CREDENTIAL_NAME_PATTERN}\w{{0,20}}["']? {{0,3}}[=:])[ \t]{{0,3}}+["']?[^\s"',;&]{{6,}}+""",
        # A long run of hex or base64 characters, with optional JWT segments and padding.
        r"""(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}(?:==?+(?!["']?[^\s"',;)}\]]))?""",
    ]
)
# The leading part of a match that is not part of the candidate value.
_PREFIX_PATTERN = r"""^(?:://[^:]*:|[=:][ \t]*["']?)?"""


@dataclass(frozen=True)
class Forest:
    """A trained forest: its mean vote as SQL over a feature array ``f``, and its dictionary."""

    vote: str
    dictionary: Sequence[str]


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = words.DICTIONARY,
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> Forest:
    """Train a forest on ``list_candidates`` rows labelled with an ``is_secret`` column.

    At most ``max_findings`` rows are sampled, by hash. Unlabelled rows are ignored, other nulls
    are treated as empty strings, and both classes must be present.
    """
    input_cols = ["candidate", "before", "after", "path"]
    labelled = (
        findings.filter("is_secret IS NOT NULL")
        .select(*input_cols, "is_secret")
        .fillna("")
    )
    sample = labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(
        max_findings
    )
    examples = materialize(
        sample.select(
            _build_features(struct(*input_cols), dictionary).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
    ).coalesce(1)
    if examples.select("label").distinct().count() < 2:
        raise ValueError("training needs both true and false findings")
    estimator = RandomForestClassifier(
        numTrees=_NUM_TREES, maxDepth=_TREE_DEPTH, seed=seed
    )
    model_path = new_scratch_path(findings.sparkSession, "forest")
    estimator.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    ).save(model_path)
    node_rows = findings.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    votes_sql = " + ".join(
        _tree_to_sql(nodes, tree_id, 0) for tree_id in range(_NUM_TREES)
    )
    return Forest(f"({votes_sql}) / {_NUM_TREES}", dictionary)


def list_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``(doc_id, start, candidate, before, after, path)`` per candidate, for labelling."""
    candidates = _extract_candidates(col("text"), col(path_col))
    return documents.select("doc_id", inline(candidates)).drop("skipped")


def scan(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, n_candidates, n_secrets, secrets)`` per row; null text has no candidates.

    ``secrets`` lists the ``start`` (0-based character offset), ``length``, ``kind`` and ``score``
    of the candidates that score at least ``threshold``, but not their values. ``path_col`` names
    the nullable column that holds each document's source path.
    """

    def build_finding(candidate: Column, score: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            F.length(candidate["candidate"]).alias("length"),
            coalesce(_match_known_format(candidate["candidate"]), lit("generic")).alias(
                "kind"
            ),
            score.alias("score"),
        )

    secrets = F.filter(
        zip_with("found", "scores", build_finding), lambda s: s["score"] >= threshold
    )
    scanned = _score_candidates(documents, forest, path_col).select(
        "row.doc_id", size("found").alias("n_candidates"), secrets.alias("secrets")
    )
    return scanned.select(
        "doc_id", "n_candidates", size("secrets").alias("n_secrets"), "secrets"
    )


def redact(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, leaving everything else unchanged."""

    def mask_candidate(candidate: Column, score: Column) -> Column:
        value = when(score >= threshold, MASK).otherwise(candidate["candidate"])
        return concat(candidate["skipped"], value)

    last = try_element_at("found", lit(-1))
    suffix = substr("row.text", last["start"] + F.length(last["candidate"]) + 1)
    masked = concat(array_join(zip_with("found", "scores", mask_candidate), ""), suffix)
    row = col("row").withField("text", coalesce(masked, "row.text")).alias("row")
    return _score_candidates(documents, forest, path_col).select(row).select("row.*")


def _score_candidates(documents: DataFrame, forest: Forest, path_col: str) -> DataFrame:
    """Return each input ``row`` as a struct, its candidates (``found``) and their ``scores``."""
    candidates = _extract_candidates(col("text"), col(path_col)).alias("found")
    features = transform(
        "found", lambda candidate: _build_features(candidate, forest.dictionary)
    )
    featurized = documents.select(struct("*").alias("row"), candidates).withColumn(
        "features", features
    )
    return featurized.selectExpr(
        "row", "found", f"transform(features, f -> {forest.vote}) AS scores"
    )


def _extract_candidates(text: Column, path: Column) -> Column:
    """Return an array of candidate structs. ``skipped`` is the text since the previous candidate."""

    def build_candidate(match: Column) -> Column:
        prefix = regexp_extract(match["match"], _PREFIX_PATTERN, 0)
        candidate = substr(match["match"], F.length(prefix) + 1)
        return struct(
            (match["end"] - F.length(candidate)).alias("start"),
            candidate.alias("candidate"),
            F.right(
                concat(match["previous"], match["gap"], prefix), lit(_CONTEXT_CHARS)
            ).alias("before"),
            F.left(match["next_gap"], lit(_CONTEXT_CHARS)).alias("after"),
            coalesce(path, lit("")).alias("path"),
            concat(match["gap"], prefix).alias("skipped"),
        )

    def zip_matches_with_gaps(matches: Column, gaps: Column) -> Column:
        n = size(matches)
        lengths = zip_with(
            F.slice(gaps, 1, n), matches, lambda a, b: F.length(a) + F.length(b)
        )
        zipped = arrays_zip(
            matches.alias("match"),
            array_prepend(matches, "").alias("previous"),
            gaps.alias("gap"),
            F.slice(gaps, 2, n).alias("next_gap"),
            _prefix_sums(lengths).alias("end"),
        )
        return transform(F.slice(zipped, 1, n), build_candidate)

    def build_candidates(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            matches
        )
        return _let(gaps, lambda bound_gaps: zip_matches_with_gaps(matches, bound_gaps))

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(_CANDIDATE_PATTERN), 0),
        build_candidates,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark may recompute it around lambdas."""
    return transform(array(value), body)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array takes quadratic time."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    powers = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(powers, values, add_stride)


def _match_known_format(candidate: Column) -> Column:
    formats = words.FORMATS.items()
    return coalesce(
        *[when(candidate.rlike(f"^(?:{prefix})"), kind) for kind, prefix in formats]
    )


def _build_features(finding: Column, dictionary: Sequence[str]) -> Column:
    candidate = finding["candidate"]
    before = finding["before"]
    path = lower(finding["path"])
    length = greatest(F.length(candidate), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def word_coverage(word_list: Sequence[str]) -> Column:
        longest_first = "|".join(
            rf"\Q{word}\E" for word in sorted(word_list, key=len, reverse=True)
        )
        return (
            1
            - F.length(regexp_replace(candidate, f"(?iu){longest_first}", "")) / length
        )

    features = [
        length,
        _match_known_format(candidate).isNotNull(),
        # Character classes, and the transitions between them.
        *map(
            match_rate,
            ["[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]", "[_/.-]", r"[$<>{}()\[\]*]"],
        ),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("(?i)[aeiou](?=[b-z&&[^eiou]])|[b-z&&[^eiou]](?=[aeiou])"),
        match_rate(r"(.)(?=\1)"),
        word_coverage(dictionary),
        word_coverage(words.PLACEHOLDERS),
        path.rlike("|".join(words.CONFIG_PATHS)),
        path.rlike("|".join(words.BENIGN_PATHS)),
        # Context features: the name the candidate is assigned to, and the surrounding words.
        before.rlike(
            rf"{_CREDENTIAL_NAME_PATTERN}{_ASSIGNMENT_PATTERN}|://[^\s:/@]+:$|(?i:bearer|basic) $"
        ),
        before.rlike(rf"{_BENIGN_NAME_PATTERN}\w*\W{{1,5}}$"),
        before.rlike(_ASSIGNMENT_PATTERN),
        before.rlike(rf"{_CREDENTIAL_NAME_PATTERN}\S*(?:\s+\S+)?\W+$"),
        finding["after"].rlike(rf"^\W{{0,5}}{_BENIGN_NAME_PATTERN}"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    condition = (
        f"f[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    left, right = (
        _tree_to_sql(nodes, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    return f"IF({condition}, {left}, {right})"
