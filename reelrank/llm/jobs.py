"""Jobs that run each corpus operator on its full input table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from reelrank.defaults import RECALL
from reelrank.llm import (
    byte_bpe,
    katz,
    multi_index,
    packing,
    quotes,
    secret_scan,
    simhash,
)
from reelrank.llm.exact_dedup import exact_duplicates
from reelrank.llm.language_id import MAX_PASSAGES, train_tagger
from reelrank.llm.secret_examples import generate_synthetic_findings
from reelrank.llm.tables import held_out
from reelrank.llm.url_filter import Rule, filter_pages
from reelrank.llm.word_cache import resolve_tokenizer_path
from reelrank.llm.word_corpus import encode_corpus

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document kept among those with identical text."""
    return exact_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = _table(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clusters = simhash.cluster_near_duplicates(documents, shingle_words, max_distance)
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def encode_and_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(resolve_tokenizer_path(ranks, tokenizer_dir))
    )
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), model)
    return byte_bpe.decode(encoded, model).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = packing.CAPACITY,
    tokenizer: str = packing.TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents, pack them into training sequences and return the packed spans."""
    documents = _table(spark, data_dir, "documents")
    windows = packing.tokenize_into_windows(
        documents, resolve_tokenizer_path(tokenizer, tokenizer_dir), capacity
    )
    return packing.pack(windows, capacity).spans(crc32("ids").alias("ids_crc32"))


def scan_secrets(
    spark: SparkSession, data_dir: str, *, reviewed: str | None = None
) -> DataFrame:
    """Locate the credentials in each document.

    ``reviewed`` is the path to a Parquet table of labelled candidates, which are added to the
    built-in training examples.
    """
    findings = generate_synthetic_findings(spark)
    if reviewed:
        findings = findings.union(spark.read.parquet(reviewed).select(findings.columns))
    forest = secret_scan.train_forest(findings)
    return secret_scan.scan(_table(spark, data_dir, "documents"), forest)


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    max_passages: int = MAX_PASSAGES,
) -> DataFrame:
    """Predict the language of each document and of its passages, with one fold held out."""
    documents = _table(spark, data_dir, "documents")
    tags = train_tagger(documents.filter(~held_out(folds)), max_passages).tag(
        col("text")
    )
    tagged = documents.select(
        "doc_id", held_out(folds).alias("held_out"), tags.alias("tags")
    )
    return tagged.select("doc_id", "held_out", "tags.*")


def score_documents(
    spark: SparkSession, data_dir: str, *, folds: int = 10, order: int = katz.ORDER
) -> DataFrame:
    """Score each document under a Katz backoff model of the corpus, with one fold held out."""
    corpus = encode_corpus(
        _table(spark, data_dir, "documents"), training=~held_out(folds)
    )
    model = katz.fit(corpus, order)
    return katz.score(model, corpus).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def find_nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    query_step: int = 20,
    k: int = multi_index.NUM_NEIGHBORS,
    recall: float = RECALL,
) -> DataFrame:
    """Find the nearest neighbors of each embedding whose id is a multiple of ``query_step``."""
    vectors = multi_index.filter_valid_vectors(_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % query_step == 0)
    return multi_index.search(multi_index.build_index(vectors), queries, k, recall)


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[str] = URL_RULES,
    redirects: str | None = None,
) -> DataFrame:
    """Apply URL allow/block rules to each page, and block the aliases of blocked pages.

    ``redirects`` is the path to a Parquet table of ``url`` and ``target``, used in addition to the
    links in the pages.
    """
    redirect_log = spark.read.parquet(redirects) if redirects else None
    return filter_pages(
        _table(spark, data_dir, "pages"), list(map(Rule.parse, rules)), redirect_log
    )


def thread_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each conversation's reply order from quoted text, and strip the quotes."""
    return quotes.conversations(
        quotes.link_messages(_table(spark, data_dir, "conversations"))
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
