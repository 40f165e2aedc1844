"""Word-level language identification that supports code-switching anywhere in a text.

A conditional random field (CRF) scores each word from its affixes, character n-grams and lexicon
membership, and learns transition weights between languages.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract_all,
    struct,
    xxhash64,
)

from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import concat_ranges, to_list_array, to_numpy
from reelrank.llm import crf
from reelrank.llm.tables import row_key, stored
from reelrank.llm.texts import (
    splitmix64_finalize,
    lengths_to_offsets,
    slice_batches,
    split_words,
    to_byte_buffer,
)
from reelrank.operators.skew import lookup

UNDETERMINED = "und"
MAX_PASSAGES = 8_000
MIN_SCORE = 0.5

_PASSAGE_PATTERN = r"(?:\S{1,100}\s*){1,10}"
_PASSAGES_PER_DOCUMENT = 4
_PASSAGES_PER_CHAIN = 3
_LEXICON_MIN_COUNT = 3
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_NUM_HASHED_FEATURES = 2**16
# Divided by the number of languages to get the bytes of text that a task tags per batch.
_WORK_BYTES = 2**22
_RESULT_SCHEMA = """STRUCT<lang_pred STRING, score DOUBLE,
    spans ARRAY<STRUCT<first_word BIGINT, n_words BIGINT, lang STRING>>>"""


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF: a lexicon and a row of ``weights`` per language, plus transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and single-language word ``spans``.

        ``lang_pred`` is the language with the largest expected fraction of the words that contain
        a letter, with ties broken alphabetically, and ``score`` is that fraction. The result is
        ``und`` with score 0 and no spans if the text is null or has no letters, or if the tagger
        has no languages.
        """
        undetermined = expr(f"CAST(('{UNDETERMINED}', 0, array()) AS {_RESULT_SCHEMA})")
        if not self.languages:
            return undetermined

        @arrow_udf(_RESULT_SCHEMA)
        def tag_texts(texts: pa.Array) -> pa.Array:
            max_bytes = _WORK_BYTES // len(self.languages)
            batches = slice_batches(
                [pa.record_batch({"text": texts.fill_null("")})], limit=max_bytes
            )
            return pa.concat_arrays([self._tag(batch["text"]) for batch in batches])

        return tag_texts(make_valid_utf8(text))

    def features(self, forms: pa.Array) -> crf.SparseFeatures:
        """Extract hashed n-gram, prefix and suffix features and lexicon membership per word form."""
        lengths = to_numpy(pc.utf8_length(forms)).astype(np.int64)
        code_points = np.frombuffer(
            to_byte_buffer(forms)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_form_ids = np.arange(len(forms)).repeat(lengths)
        offsets = lengths_to_offsets(lengths)
        form_ids, feature_ids = [], []
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = splitmix64_finalize(ngram_hashes[:-1] + code_points[n - 1 :])
            prefix_starts = offsets[:-1][lengths >= n]
            suffix_starts = offsets[1:][lengths >= n] - n
            ngram_starts = (
                [concat_ranges(prefix_starts, suffix_starts - prefix_starts + 1)]
                if n <= _MAX_NGRAM_LENGTH
                else []
            )
            for feature_type, positions in enumerate(
                [prefix_starts, suffix_starts, *ngram_starts]
            ):
                form_ids.append(char_form_ids[positions])
                feature_ids.append(
                    (ngram_hashes[positions].view(np.int64) + feature_type)
                    & (_NUM_HASHED_FEATURES - 1)
                )
        for lang_index, lexicon in enumerate(self.lexicons):
            form_ids.append(np.flatnonzero(to_numpy(pc.is_in(forms, lexicon))))
            feature_ids.append(
                np.full(len(form_ids[-1]), _NUM_HASHED_FEATURES + lang_index)
            )
        return crf.SparseFeatures(
            np.concatenate(form_ids), np.concatenate(feature_ids), len(forms)
        )

    def _tag(self, texts: pa.Array) -> pa.StructArray:
        forms, form_ids, n_words = _extract_word_forms(texts)
        emissions = self.features(forms).scores(self.weights).take(form_ids, axis=0)
        marginals = crf.compute_marginals(emissions, self.transitions, n_words)

        text_ids = np.arange(len(texts)).repeat(n_words)
        has_letter = to_numpy(pc.match_substring_regex(forms, r"\p{L}"))[form_ids]
        expected_counts = np.column_stack(
            [np.bincount(text_ids, p * has_letter, len(texts)) for p in marginals.T]
        )
        totals = expected_counts.sum(axis=1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        lang_pred = lang_codes.take(
            np.where(totals > 0, expected_counts.argmax(axis=1), len(self.languages))
        )
        score = expected_counts.max(axis=1) / np.where(totals > 0, totals, 1)

        labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(
            np.diff(text_ids * len(lang_codes) + labels, prepend=-1)
        )
        spans = pa.StructArray.from_arrays(
            [
                span_starts - lengths_to_offsets(n_words)[text_ids[span_starts]],
                np.diff(span_starts, append=len(labels)),
                lang_codes.take(labels[span_starts]),
            ],
            ["first_word", "n_words", "lang"],
        )
        is_determined = totals[text_ids[span_starts]] > 0
        n_spans = np.bincount(
            text_ids[span_starts[is_determined]], minlength=len(texts)
        )
        columns = [
            lang_pred,
            score,
            to_list_array(spans.filter(is_determined), n_spans),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def train_tagger(
    labelled: DataFrame, max_passages: int = MAX_PASSAGES, seed: int = 0
) -> LanguageTagger:
    """Train a tagger on ``text`` and ``lang``, ignoring rows with no language or no letters.

    The model is fitted on at most ``max_passages`` passages of up to ten words, sampled evenly
    across languages. Passages are randomly concatenated into chains to simulate code-switching.
    """
    passages = _sample_passages(labelled, max_passages, seed)
    languages = sorted(set(passages["lang"].to_pylist()))
    tagger = LanguageTagger(languages, [], np.empty(0), np.empty(0))
    if not languages:
        return tagger
    forms, form_ids, n_words = _extract_word_forms(passages["text"].combine_chunks())
    labels = to_numpy(pc.index_in(passages["lang"], pa.array(languages))).repeat(
        n_words
    )
    form_counts = [
        np.bincount(form_ids[labels == n], minlength=len(forms))
        for n in range(len(languages))
    ]
    lexicons = [forms.filter(counts >= _LEXICON_MIN_COUNT) for counts in form_counts]
    tagger = replace(tagger, lexicons=lexicons)
    chain_lengths = np.add.reduceat(
        n_words, np.arange(0, len(n_words), _PASSAGES_PER_CHAIN)
    )
    n_features = _NUM_HASHED_FEATURES + len(languages)
    weights, transitions = crf.train(
        tagger.features(forms), form_ids, labels, chain_lengths, n_features
    )
    return replace(tagger, weights=weights.astype(np.float32), transitions=transitions)


def filter_by_language_score(
    documents: DataFrame, tagger: LanguageTagger, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents whose language score is at least ``min_score``, with all their columns.

    A tagger with no languages cannot score texts, so only those without letters are dropped.
    """
    if not tagger.languages or min_score <= 0:
        return documents.filter(col("text").rlike(r"\p{L}"))
    rejected = documents.filter(tagger.tag(col("text"))["score"] < min_score)
    rejected = stored(
        rejected.select(row_key(), lit(True).alias("rejected")).distinct()
    )
    keyed_rows = documents.select(row_key(), struct("*").alias("row"))
    return (
        lookup(keyed_rows, (rejected, "row_key"), how="left")
        .filter("rejected IS NULL")
        .select("row.*")
    )


def _extract_word_forms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct word forms, each word's form index and the word count of each text.

    A form is a word in lowercase with everything but letters and combining marks removed.
    """
    words, n_words = split_words(texts)
    raw_forms = words.dictionary_encode()
    letters_only = pc.replace_substring_regex(
        raw_forms.dictionary, r"[^\p{L}\p{M}]+", ""
    )
    forms = pc.utf8_lower(letters_only).dictionary_encode()
    return forms.dictionary, to_numpy(forms.indices.take(raw_forms.indices)), n_words


def _sample_passages(labelled: DataFrame, max_passages: int, seed: int) -> pa.Table:
    """Sample passages stratified by language, taking the row with the smallest hash per bucket.

    Each language has as many hash buckets as its quota. Documents are sampled the same way first,
    so that only the sampled texts are split into passages.
    """

    def sample_one_per_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
        buckets = df.groupBy("lang", hash_bucket(n_buckets, "draw").alias("bucket"))
        return buckets.agg(min_by(struct(df.columns), "draw").alias("row")).select(
            "row.*"
        )

    quota = max(
        1, max_passages // max(1, labelled.agg(count_distinct("lang")).first()[0])
    )
    sample_hash = xxhash64(lit(seed), "text").alias("draw")
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.select("lang", "text", sample_hash)
    sampled_keys = sample_one_per_bucket(
        valid_docs.drop("text"), -(-quota // _PASSAGES_PER_DOCUMENT)
    )
    sampled_keys = stored(sampled_keys.orderBy("draw", "lang").limit(max_passages))
    passage = explode(
        regexp_extract_all(make_valid_utf8("text"), lit(_PASSAGE_PATTERN), 0)
    )
    texts = valid_docs.join(broadcast(sampled_keys), ["lang", "draw"]).distinct()
    passages = sample_one_per_bucket(
        texts.select("lang", passage.alias("text")).select("*", sample_hash), quota
    )
    return passages.orderBy(xxhash64("lang", "draw")).limit(max_passages).toArrow()
