"""Deterministic hashes used instead of random numbers, so task retries give the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

_FRACTION_STEPS = 2**52


def pair_hash(seed: int) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<user_id>:<item_id>``.

    MD5 is slower than Spark's own hashes, but any other engine can reproduce it.
    """
    hash_input = concat_ws(":", lit(seed), "user_id", "item_id")
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket number from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys uniformly to a value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_FRACTION_STEPS)) / _FRACTION_STEPS
