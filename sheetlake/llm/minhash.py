"""Word shingling and circulant MinHash signatures.

Standard MinHash needs one permutation per signature coordinate. C-MinHash uses only two: the first shuffles
the set, and the second is circularly shifted by one position per coordinate to produce the minima (Li and Li,
"C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022). Each element's hash values therefore
form one contiguous slice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    get,
    greatest,
    least,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from sheetlake.llm.arrays import indexes, let
from sheetlake.llm.tasks import ship_library
from sheetlake.llm.words import lower_ascii, extract_words

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length `bands` * `rows`, hashing shingles into 2 ** `universe_bits` slots.

    Two sets with Jaccard similarity s share no band with probability (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 3e-6 at s = 0.8 and below 1e-8 for s >= 0.85.
    """

    bands: int = 32
    rows: int = 5
    universe_bits: int = 22
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature: coordinate k is the minimum of second[(first[x] + k) mod slots] over shingle slots x."""
        first_perm, second_perm_shifts = permutations(self)
        permuted_slots = first_perm[shingles & (len(first_perm) - 1)]
        min_hashes = np.full(self.bands * self.rows, len(first_perm), np.int32)
        for start in range(0, len(permuted_slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                second_perm_shifts[
                    permuted_slots[start : start + _SHINGLE_BATCH_SIZE]
                ].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, shingle_sets: DataFrame) -> DataFrame:
        """Replace the `shingles` column with `n_shingles` and `buckets`, an array of one LSH hash per band."""
        ship_library(shingle_sets.sparkSession)
        schema = StructType(list(shingle_sets.drop("shingles").schema))
        schema.add("n_shingles", LongType()).add("signature", ArrayType(IntegerType()))
        bands = (
            F.slice("signature", band_index * self.rows + 1, self.rows)
            for band_index in range(self.bands)
        )
        buckets = array(
            *(xxhash64(lit(band_index), band) for band_index, band in enumerate(bands))
        )
        return (
            shingle_sets.mapInArrow(self._sign, schema)
            .withColumn("buckets", buckets)
            .drop("signature")
        )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = (
                batch["shingles"].values.to_numpy(),
                batch["shingles"].offsets.to_numpy(),
            )
            signatures = [
                self.signature(values[start:end]) for start, end in pairwise(offsets)
            ]
            with_counts = batch.drop_columns("shingles").append_column(
                "n_shingles", pa.array(np.diff(offsets), pa.int64())
            )
            yield with_counts.append_column(
                "signature", pa.array(signatures, pa.list_(pa.int32()))
            )
            pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def permutations(minhash: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second in which [x, k] is its value at x after k shifts."""
    rng = np.random.RandomState(minhash.seed)
    n_slots = 2**minhash.universe_bits
    signature_length = minhash.bands * minhash.rows
    first_perm = np.arange(n_slots, dtype=np.int32)
    second_perm = np.arange(n_slots + signature_length - 1, dtype=np.int32)
    rng.shuffle(first_perm)
    rng.shuffle(second_perm[:n_slots])
    second_perm[n_slots:] = second_perm[: signature_length - 1]
    return first_perm, sliding_window_view(second_perm, signature_length)


def shingle_hashes(text: Column, size: int) -> Column:
    """Return 64-bit hashes of the distinct `size`-word shingles in the ASCII-lowercased text.

    A text with at least one word but fewer than `size` produces a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(F.size(words) - size + 1, least(F.size(words), lit(1)))
        return transform(
            indexes(n_shingles),
            lambda i: xxhash64(*(get(words, i + offset) for offset in range(size))),
        )

    return array_distinct(let(extract_words(lower_ascii(text)), hash_shingles))
