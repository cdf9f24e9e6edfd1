"""Count tokens using a two-tier, map-side lookup of pre-token lengths.

A pre-token is a span of text whose boundaries no token can cross, so a text's token count is the sum over its
pre-tokens. The first tier is a broadcast hash table of frequent pre-tokens. Misses fall back to a cache in each
Python worker, and only cache misses reach the tokenizer. Neither texts nor their pre-tokens are shuffled. Both
tiers are keyed by the pre-token's 64-bit hash.
"""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starload.llm.batches import map_column, slices, tree_aggregate
from starload.llm.frames import pack_passthrough, text_of, select_with_passthrough
from starload.llm.hash_table import MISSING, HashCache, HashTable
from starload.llm.text import (
    Parts,
    merge_counts,
    as_bytes,
    get_byte_buffer,
    split_at_offsets,
    hash_texts,
    words_of,
)

# The table uses 20 bytes per entry (5 MB in total); each worker's cache uses 48 MB.
TABLE_ENTRIES = 1 << 18
CACHE_BITS = 22
MAX_ENTRY_LENGTH = 64

_ENCODE_BATCH_SIZE = 4096
_SPLITS_PER_TASK = 16
_PROBE_TEXT = "It's 12 o'clock,  isn't it?\n\n\tCafé au lait <|endoftext|> 東京 x  y . . . of the end "


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    frequent: HashTable | None = None,
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``, preserving duplicates.

    Counts match running the ``tokenizers`` file on the full text without added special tokens, truncation or
    padding. Null text is treated as empty and yields 0. ``frequent`` is a table from ``build_length_table`` for the
    same tokenizer. Reusing one from an earlier run saves a scan and affects only performance, never the counts.
    """
    if frequent is None:
        frequent = build_length_table(docs, tokenizer_path, text_column)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text("utf-8"), frequent)
    )

    def count_batch(texts):
        definition, table = broadcast.value
        encoder = _get_cached_encoder(definition)
        pre_tokens = encoder.split(texts)
        distinct, indices = pre_tokens.distinct()
        hashes = hash_texts(distinct)
        lengths = table.get(hashes)
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = encoder.cached_lengths(distinct.take(misses), hashes[misses])
        return pc.binary_length(texts), pre_tokens.total(lengths[indices])

    counts = map_column(
        docs.select(pack_passthrough(keep), text_of(text_column)),
        count_batch,
        "n_bytes bigint, n_tokens bigint",
    )
    return select_with_passthrough(counts, ["n_bytes", "n_tokens"])


def build_length_table(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    entries: int = TABLE_ENTRIES,
) -> HashTable:
    """Build a lookup table of token counts for up to ``entries`` frequent pre-tokens in the corpus.

    Each task maintains a top-k summary of that size while scanning, and only the summaries are merged.
    """
    encoder = _get_cached_encoder(Path(tokenizer_path).read_text("utf-8"))
    split = encoder.split
    merge = partial(_merge_top_counts, entries)

    def summarise_partition(batches):
        pending = [
            pa.table(
                {
                    "value": pa.array([], pa.large_binary()),
                    "count": pa.array([], pa.int64()),
                }
            )
        ]
        for batch in slices(batches):
            distinct, indices = split(batch["text"]).distinct()
            counts = pa.table(
                {
                    "value": distinct.cast(pa.large_binary()),
                    "count": np.bincount(indices),
                }
            )
            pending.append(
                counts.filter(pc.binary_length(distinct).to_numpy() <= MAX_ENTRY_LENGTH)
            )
            if sum(map(len, pending)) > 2 * entries:
                pending = [merge(*pending)]
        return merge(*pending).filter(pc.field("count") > 1)

    values = tree_aggregate(
        docs.select(text_of(text_column)), summarise_partition, merge, _SPLITS_PER_TASK
    )["value"].combine_chunks()
    return HashTable(hash_texts(values), encoder.lengths(values).astype(np.int16))


def _merge_top_counts(entries: int, *summaries: pa.Table) -> pa.Table:
    totals = merge_counts(summaries)
    return totals.take(np.argsort(-totals["count"].to_numpy(), kind="stable")[:entries])


class _Encoder:
    """Wraps a tokenizer with a compatible pre-token splitter and a token count cache."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = HashCache(CACHE_BITS)
        self.split = self._lossless_split()

    def lengths(self, values: pa.Array) -> np.ndarray:
        token_counts = []
        for start in range(0, len(values), _ENCODE_BATCH_SIZE):
            texts = [
                value.decode(errors="replace")
                for value in as_bytes(values[start : start + _ENCODE_BATCH_SIZE])
            ]
            token_counts.extend(
                map(
                    len,
                    self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                )
            )
        return np.array(token_counts, np.int32)

    def cached_lengths(self, values: pa.Array, hashes: np.ndarray) -> np.ndarray:
        lengths = self._cache.get(hashes)
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = self.lengths(values.take(misses))
        self._cache.put(hashes[misses], lengths[misses])
        return lengths

    def _lossless_split(self) -> Callable[[pa.Array], Parts]:
        def encode(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        for split in (words_of, _split_before_spaces):
            parts = as_bytes(split(pa.array([_PROBE_TEXT])).values)
            if [token for part in parts for token in encode(part.decode())] == encode(
                _PROBE_TEXT
            ):
                return split
        raise ValueError(
            "the tokenizer must either drop white space or begin a new token at a space after a word"
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return the per-process encoder, so a worker's cache is reused across tasks."""
    return _Encoder(definition)


def _split_before_spaces(texts: pa.Array) -> Parts:
    """Split before each space that follows a visible ASCII character, for tokenizers that preserve whitespace."""
    data, _ = get_byte_buffer(texts)
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    return split_at_offsets(
        texts, np.flatnonzero(is_visible[:-1] & (data[1:] == ord(" "))) + 1
    )
