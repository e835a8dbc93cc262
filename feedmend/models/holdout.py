"""Deterministic train/holdout split."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

FOLDS = 5


def is_held_out(*key_cols: str) -> Column:
    """Return true for one in ``FOLDS`` keys. Hashing is reproducible and keeps duplicates in the same split."""
    return pmod(xxhash64(*key_cols), lit(FOLDS)) == 0
