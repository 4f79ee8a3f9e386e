"""Hash-based sampling and bucketing, deterministic across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)


def uniform(*keys: Column | str, seed: int | str = 0) -> Column:
    """Return a uniform value in [0, 1) determined by the keys and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket id in [0, `num_buckets`)."""
    return pmod(xxhash64(*keys), lit(num_buckets).cast("long"))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket id, for joining to rows salted with `bucket`."""
    return explode(sequence(lit(0).cast("long"), lit(num_buckets) - 1))
