"""Process text as flat NumPy arrays, in blocks small enough to bound task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from heatwire.functions.arrow import Batches, find_group_starts

BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
        return cls(values, offsets)

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        return cls.with_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def from_binary(cls, column: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes in a binary column."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row. ``weights`` must have one element per value."""
        sums = np.zeros(len(self), np.result_type(weights.dtype, np.int64))
        sums[self.lengths > 0] = np.add.reduceat(weights, self.firsts, dtype=sums.dtype)
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.with_lengths(self.values[mask], self.sums(mask))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray.with_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def iter_bounded_spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row spans of at most ``size`` values. An oversized row gets its own span."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def iter_text_blocks(
    batches: Batches, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield batch slices holding about ``size`` bytes of the ``data`` column, each with a view of those bytes."""
    for batch in batches:
        if batch.num_rows:
            for start, end in iter_bounded_spans(
                RaggedArray.from_binary(batch["data"]).offsets, size
            ):
                block = batch.slice(start, end - start)
                yield block, RaggedArray.from_binary(block["data"])


def iter_group_blocks(
    batches: Batches, key_cols: list[str]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray, np.ndarray]]:
    """Yield blocks like ``iter_text_blocks``, along with the row offsets of their groups.

    Rows must be sorted by ``key_cols``. A group is never split across blocks.
    """
    for batch in _rebatch_by_key(batches, key_cols):
        group_offsets = np.append(
            find_group_starts(batch.select(key_cols)), batch.num_rows
        )
        for start, end in iter_bounded_spans(
            RaggedArray.from_binary(batch["data"]).offsets[group_offsets], BLOCK_BYTES
        ):
            block = batch.slice(
                group_offsets[start], group_offsets[end] - group_offsets[start]
            )
            yield block, RaggedArray.from_binary(block["data"]), group_offsets[
                start : end + 1
            ] - group_offsets[start]


def _rebatch_by_key(batches: Batches, key_cols: list[str]) -> Batches:
    pending_group: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending_group, batch])
            last_group_start = find_group_starts(combined.select(key_cols))[-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending_group = [combined.slice(last_group_start)]
    yield from pending_group


def make_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def run_start_mask(texts: RaggedArray, mask: np.ndarray) -> np.ndarray:
    """Flag the start of each run of true values in ``mask``. Runs never cross text boundaries."""
    start_mask = mask.copy()
    start_mask[1:] &= ~mask[:-1]
    start_mask[texts.firsts] = mask[texts.firsts]
    return start_mask


def split_into_chunks(
    texts: RaggedArray, start_mask: np.ndarray
) -> tuple[RaggedArray, pa.Array]:
    """Split texts before each flagged byte. Return each text's chunk ids and the dictionary of distinct chunks."""
    start_mask[texts.firsts] = True
    chunk_offsets = np.append(np.flatnonzero(start_mask), len(texts.values))
    chunks = RaggedArray(texts.values, chunk_offsets).to_binary().dictionary_encode()
    return (
        RaggedArray(
            chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, texts.offsets)
        ),
        chunks.dictionary,
    )


def split_words(texts: RaggedArray) -> tuple[RaggedArray, pa.Array]:
    """Split texts on ASCII whitespace. Return each text's word ids and the dictionary of distinct words."""
    word_mask = ~is_space(texts.values)
    return split_into_chunks(
        texts.where(word_mask), run_start_mask(texts, word_mask)[word_mask]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
