"""Vectorised splitting and hashing of Arrow string arrays. Inputs must not contain nulls."""

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so hashes computed in SQL and in Python tasks agree.
HASH_SEED = 42


class Parts(NamedTuple):
    """Flattened parts of a batch of texts. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the source text for each part."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, part_values: np.ndarray) -> np.ndarray:
        """Sum per-part integers or booleans for each text."""
        return np.diff(prefix_sums(part_values)[self.bounds])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the parts, returning the distinct values and each part's index into them."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.dictionary, encoded.indices.to_numpy()

    def where(self, mask: np.ndarray) -> "Parts":
        return Parts(self.values.filter(mask), prefix_sums(mask)[self.bounds])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def words_of(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace, dropping empty parts."""
    parts = _flatten_lists(pc.ascii_split_whitespace(texts))
    return parts.where(pc.binary_length(parts.values).to_numpy() > 0)


def split_lines(texts: pa.Array) -> Parts:
    """Split texts on LF, dropping blank lines."""
    parts = _flatten_lists(pc.split_pattern(texts, "\n"))
    return parts.where(
        pc.binary_length(pc.ascii_trim_whitespace(parts.values)).to_numpy() > 0
    )


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(texts: pa.Array, offsets: np.ndarray) -> Parts:
    """Split texts into non-empty binary parts before each offset into their ``get_byte_buffer`` data."""
    data, bounds = get_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    values = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return Parts(values, np.searchsorted(splits, bounds))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of Python ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each text as a signed integer, matching Spark."""
    hashes = map(xxh64_intdigest, as_bytes(texts), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(texts)).view(np.int64)


def merge_counts(tables: Sequence[pa.Table]) -> pa.Table:
    """Concatenate the tables, group by the first column and sum the remaining columns."""
    key, *count_columns = columns = tables[0].column_names
    # Skip empty batches: unpickling leaves their buffers unaligned, which triggers an Arrow warning.
    combined = pa.Table.from_batches(
        [batch for table in tables for batch in table.to_batches() if batch],
        tables[0].schema,
    )
    totals = combined.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in count_columns]
    )
    return totals.select(
        [key, *[f"{name}_sum" for name in count_columns]]
    ).rename_columns(columns)


def _flatten_lists(lists: pa.Array) -> Parts:
    return Parts(lists.flatten(), lists.offsets.to_numpy().astype(np.int64))
