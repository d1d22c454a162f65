"""Fixed-width row hashes, so that comparing wide rows shuffles 16 bytes per row instead of every column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as the two ``FINGERPRINT_COLUMNS``.

    Spark's hash skips nulls, so (null, 'a') would collide with ('a', null). Each value is therefore hashed
    together with a null flag. The struct keeps the generated method small enough to be compiled.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in map(quoted, columns))
    return [
        F.expr(f"xxhash64('{output_col}', struct({hash_inputs})) AS {output_col}")
        for output_col in FINGERPRINT_COLUMNS
    ]
