"""Pipeline from raw documents to packed training sequences, persisting the output of each stage.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, including any extra ones. Documents with no letters (including null or empty text)
are dropped in the first stage, exact duplicate rows are reduced to one, nulls in other columns
never cause a row to be dropped, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from reelrank.cli import main
from reelrank.llm import packing, secret_scan
from reelrank.llm.exact_dedup import exact_duplicates
from reelrank.llm.language_id import filter_by_language_score, train_tagger
from reelrank.llm.secret_examples import generate_synthetic_findings
from reelrank.llm.simhash import cluster_near_duplicates
from reelrank.llm.tables import filter_kept_documents
from reelrank.llm.word_cache import resolve_tokenizer_path
from reelrank.sources.files import fingerprint
from reelrank.sources.scratch import resolve_output_folder, scratch_scope
from reelrank.sources.tables import publish_once


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one of the labelled languages covers at least half of the words.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes the
    row from training.
    """
    return filter_by_language_score(docs, train_tagger(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null text is treated as empty."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each SimHash near-duplicate cluster.

    All texts with no words, including null texts, fall into a single cluster.
    """
    return filter_kept_documents(docs, cluster_near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows without credentials are unchanged."""
    redacted_df = secret_scan.redact(
        docs, secret_scan.train_forest(generate_synthetic_findings(spark))
    )
    redacted_length = when(col("text").contains(secret_scan.MASK), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each span's position and token id checksum.

    A null or empty text produces one span containing only the end-of-text token.
    """
    windows = packing.tokenize_into_windows(
        docs, resolve_tokenizer_path(packing.TOKENIZER)
    )
    return packing.pack(windows).spans(crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, publishing each result as ``<out_dir>/<stage>``.

    A rerun with the same ``out_dir`` and input documents skips the stages already published.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    source_path = f"{sf_dir}/documents.parquet"
    docs = spark.read.parquet(source_path)
    source_fingerprint = fingerprint(spark, [source_path])
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = publish_once(
                spark,
                f"{output_dir}/{name}",
                source_fingerprint,
                partial(stage, spark, docs, sf_dir),
            )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
