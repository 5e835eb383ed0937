"""Pack token ids into fixed-length training sequences with minimal padding and truncation.

A document is split into chunks only if it exceeds the sequence length. Chunks are then bin-packed with
best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Each task streams its documents into pools of bounded size and packs one pool at a time. This avoids a
shuffle and preserves any existing corpus order across pools.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from sheetlake.llm.tasks import map_rows
from sheetlake.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH = 2048
POOL_TOKENS = 2**22

_OUTPUT_SCHEMA = """
    shard int, pool int, row_no int, sequence_length int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_numbers array<int>, doc_offsets array<bigint>
"""


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The rows of each (`shard`, `pool`), ordered by `row_no`, form one matrix; see `as_matrix`.

    - `input_ids`: `sequence_length` little-endian uint16 ids, or uint32 if the vocabulary requires it.
      Every document ends with the end-of-text id, which also pads the sequence after `n_tokens`.
    - `position_ids`: encoded similarly, restarting from 0 in each segment and in the padding.
    - `cu_seqlens`: cumulative segment lengths starting at 0, as attention kernels expect.
    - `doc_ids`, `doc_numbers`, `doc_offsets`: each segment's document id, document index within the pool, and
      token offset within the document. Together they allow each document to be reconstructed.

    Every input row is packed, including duplicates and rows with a null id. Null or empty text becomes a single
    end-of-text token, and long text spans as many sequences as needed. Chunks of equal length are placed in
    input order. Invalid UTF-8 is replaced with U+FFFD. Empty input returns no rows; extra columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    pack = partial(
        _pack_shard, vocabulary or Vocabulary.load(), sequence_length, pool_tokens
    )
    return map_rows(
        docs.select(col("doc_id").cast("bigint"), make_valid_utf8("text")),
        pack,
        _OUTPUT_SCHEMA,
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory, one file per shard, and read them back."""
    sequences.write.option("parquet.enable.dictionary", False).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a matrix with one row per sequence, for a training data loader."""
    if not sequences.num_rows:
        return np.empty((0, 0), np.uint16)
    rows = sequences[column].to_pylist()
    length = sequences["sequence_length"][0].as_py()
    return np.frombuffer(b"".join(rows), f"<u{len(rows[0]) // length}").reshape(
        -1, length
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks of 1 to `capacity` tokens into bins and return the chunk indices in each bin."""
    bins: list[list[int]] = []
    open_bins = CapacityTree(capacity)
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        remaining, bin_idx = open_bins.take_tightest(lengths[chunk_idx]) or (
            capacity,
            len(bins),
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(chunk_idx)
        if remaining > lengths[chunk_idx]:
            open_bins.add(remaining - lengths[chunk_idx], bin_idx)
    return bins


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity.

    There is one leaf per capacity value, and each node stores the maximum remaining capacity in its subtree.
    A lookup therefore takes O(log(capacity)) time, regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, remaining: int, bin_idx: int) -> None:
        self._bins[remaining].append(bin_idx)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its remaining capacity and index, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._n_leaves
        bin_idx = self._bins[remaining].pop()
        self._refresh(remaining)
        return remaining, bin_idx

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        self._most_room[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _pack_shard(
    vocabulary: Vocabulary, length: int, pool_tokens: int, docs: Iterable[tuple]
) -> Iterator[tuple]:
    shard = TaskContext.get().partitionId()
    for pool_idx, (doc_ids, tokens) in enumerate(
        _iter_pools(docs, vocabulary, pool_tokens)
    ):
        for row_idx, sequence in enumerate(
            _pack_pool(doc_ids, tokens, length, vocabulary.end_of_text)
        ):
            yield shard, pool_idx, row_idx, length, *sequence


def _iter_pools(
    docs: Iterable[tuple], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[tuple[list, list]]:
    """Yield (doc_ids, tokens) pools of consecutive documents, flushing each once it reaches `pool_tokens`."""
    end_of_text = np.array(
        [vocabulary.end_of_text], _unsigned_dtype(vocabulary.size - 1)
    )
    doc_ids, tokens, n_tokens = [], [], 0
    for doc_id, text in docs:
        doc_ids.append(doc_id)
        tokens.append(
            np.concatenate(
                [vocabulary.encode(text or ""), end_of_text], dtype=end_of_text.dtype
            )
        )
        n_tokens += len(tokens[-1])
        if n_tokens >= pool_tokens:
            yield doc_ids, tokens
            doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield doc_ids, tokens


def _pack_pool(
    doc_ids: list, tokens: list[np.ndarray], length: int, pad_id: int
) -> Iterator[tuple]:
    """Pack one pool. Sequences are ordered by the input position of their first chunk, not by length."""
    chunk_starts = [
        (doc_idx, offset)
        for doc_idx, ids in enumerate(tokens)
        for offset in range(0, len(ids), length)
    ]
    chunks = [
        tokens[doc_idx][offset : offset + length] for doc_idx, offset in chunk_starts
    ]
    padding = np.full(length, pad_id, tokens[0].dtype)
    positions = np.arange(length, dtype=_unsigned_dtype(length - 1))
    for chunk_indices in sorted(
        best_fit_decreasing([len(chunk) for chunk in chunks], length)
    ):
        cu_seqlens = list(
            accumulate((len(chunks[i]) for i in chunk_indices), initial=0)
        )
        segments = [*(chunks[i] for i in chunk_indices), padding[cu_seqlens[-1] :]]
        input_ids = b"".join(segments)
        position_ids = b"".join(positions[: len(segment)] for segment in segments)
        doc_indices, offsets = zip(*(chunk_starts[i] for i in chunk_indices))
        yield cu_seqlens[-1], input_ids, position_ids, cu_seqlens, [
            doc_ids[i] for i in doc_indices
        ], doc_indices, offsets


def _unsigned_dtype(max_value: int) -> str:
    return "<u2" if max_value < 2**16 else "<u4"
