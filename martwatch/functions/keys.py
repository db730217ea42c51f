"""Hash-based key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 62


def hash_key(*columns: Column | str, bits: int = KEY_BITS) -> Column:
    """Hash the columns to a non-negative key that is deterministic across runs and retries, without coordination."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def murmur_key(*columns: Column | str) -> Column:
    """Return the 32-bit key used by legacy warehouses: the absolute Murmur3 hash, ignoring nulls.

    Collisions start to appear at tens of thousands of rows, so use it only for audits and migrations.
    """
    return F.abs(F.hash(*columns).cast("bigint"))
