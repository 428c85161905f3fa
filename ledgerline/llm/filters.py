"""A filter of fixed size for keys, to leave rows out before a shuffle.

Every key sets one bit. The filter takes 2 MB whatever the number of keys, so it can go to
every task; more keys only let more other rows pass, and a join decides those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.llm import bytetext

BITS = 24


def places(keys: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit key."""
    return (bytetext.mix(keys.view(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


@F.arrow_udf(IntegerType())
def _place(keys: pa.Array) -> pa.Array:
    return pa.array(places(keys.to_numpy(zero_copy_only=False)), pa.int32())


def filter_of(keys: DataFrame) -> np.ndarray:
    """The filter over the column ``key``, put together from at most one row per 64 bits."""
    at = keys.where("key is not null").select(_place("key").alias("at"))
    cells = at.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits")).toArrow()
    table = np.zeros(2**BITS // 64, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table.view(np.uint8)


def opened(table: np.ndarray) -> np.ndarray:
    """The filter as one truth value per bit."""
    return np.unpackbits(table, bitorder="little").astype(bool)


def maybe_in(key: Column, table: np.ndarray) -> Column:
    """False only for keys that are not in the filter; NULL is in none."""
    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        at = places(keys.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array((table[at >> 3] >> (at & 7) & 1).astype(bool) & keys.is_valid().to_numpy(zero_copy_only=False))
    return test(key)
