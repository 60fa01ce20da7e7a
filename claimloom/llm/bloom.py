"""A size-bounded Bloom filter for pre-filtering the large side of a join before the shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import Lookup
from claimloom.shipping import ship_library

BITS_PER_KEY = 512
# 32 MB. At this cap, extra keys raise the false positive rate, so more rows reach the join.
MAX_BITS = 2**28
# Each key sets two bits, indexed by the lower and upper halves of its hash.
_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    """A set membership filter that allows false positives but no false negatives."""

    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the 64-bit hashes that might be in the filter."""
        mask = np.ones(len(hashes), bool)
        for shift in _SHIFTS:
            bit_indices = (hashes.view(np.int64) >> shift) & (64 * len(self.cells) - 1)
            mask &= (self.cells[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        return mask


def broadcast_filter(hashes_df: DataFrame) -> Broadcast:
    """Broadcast a `BloomFilter` built from a single column of 64-bit hashes, scanning it twice."""
    num_bits = min(1 << (hashes_df.count() * BITS_PER_KEY + 64).bit_length(), MAX_BITS)
    bit_indices_sql = ", ".join(
        f"shiftright(hashed, {shift}) & {num_bits - 1}" for shift in _SHIFTS
    )
    nonzero_cells = (
        hashes_df.toDF("hashed")
        .selectExpr(f"explode(array({bit_indices_sql})) AS bit")
        .groupBy(F.expr("int(shiftright(bit, 6)) AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(BloomFilter(cells))


def bloom_anti_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Anti-join `df` against `lookup`, optimized for large rows that mostly have no match.

    If the lookup is too large to broadcast, only rows that pass its Bloom filter are shuffled.
    """
    if lookup.is_small:
        return lookup.join(df, "anti")
    ship_library()
    key_hash = F.xxhash64(*lookup.on)
    bloom_filter = broadcast_filter(lookup.rows.select(key_hash))

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.value.may_hold(hashes.to_numpy()))

    is_candidate = F.arrow_udf(might_contain, "boolean")(key_hash)
    false_positives_df = lookup.join(df.filter(is_candidate), "anti", keys_from=df)
    return df.filter(~is_candidate).unionByName(false_positives_df)
