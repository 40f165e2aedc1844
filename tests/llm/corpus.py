"""Small corpora and helpers for the corpus operator tests. All texts here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reelrank.session import local_table

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = """row_key row kept keep_id digest fingerprint component_id ids start length score tile
    salt slice number n word count chunk findings lang_pred spans host rule verdict node""".split()


def generate_text(seed, n_words, vocab_size=400):
    """Generate random words, with frequencies skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Two  Words"),
    (6, "two\twords"),
    (7, "Two\n\x0b\x0cWords"),
    (8, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (8, generate_text(2, 60)),
    (None, generate_text(1, 60)),
    (None, generate_text(3, 30)),
    (None, generate_text(3, 30)),
    (None, None),
    (-(2**63), "ÉCOLE d'été    中文 🙂 it's <|endoftext|> \x00 \x1c 12.5%  "),
    (2**63 - 1, "123 456 ... !!!"),
    (9, generate_text(4, 60_000)),
    (10, "x" * 20_000),
]


def add_conflicting_columns(df):
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that ``df`` lacks."""
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows plus conflicting columns."""
    return add_conflicting_columns(
        local_table(spark, rows, "doc_id BIGINT, text STRING").repartition(3)
    )


def read_table_rows(folder, name, *columns):
    """Read the given columns of a Parquet table in a data folder as a list of tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_words(text):
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_min_id(ids):
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def find_connected_components(nodes, edges):
    """Map each node to the representative of its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    return {node: find_root(node) for node in parent}
