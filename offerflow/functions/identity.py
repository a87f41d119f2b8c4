"""Fingerprints for comparing offers, which have no source ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(*columns: ColumnOrName) -> list[Column]:
    """Return a 128-bit hash of the columns as the two ``FINGERPRINT_COLUMNS``.

    Jobs that only need equality checks shuffle these 16 bytes instead of the full strings. Among a trillion
    distinct inputs, the probability of any collision is about 1e-15.
    """
    # xxhash64 skips nulls, so without the null flags (null, 'a') and ('a', null) would collide.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
