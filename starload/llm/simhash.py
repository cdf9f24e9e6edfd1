"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the similarity search, so any
number of exact duplicates costs the same to search as a single document.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import map_column
from starload.llm.frames import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    column,
    join_lookup,
    text_of,
    select_with_passthrough,
)
from starload.llm.popcount_join import link_similar_fingerprints
from starload.llm.text import hash_texts, words_of
from starload.operators.components import connected_components
from starload.operators.groups import with_group_totals
from starload.session import checkpoint

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` is the shingle size and ``max_distance`` the maximum Hamming distance.

    ``segment_bits`` affects only the search cost: narrower segments give a tighter lower bound.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    id_column: str = "doc_id"
    text: str = "text"


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash(), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts get fingerprint 0 and are matched as usual. Duplicate rows are all returned, in the same
    component. Rows with null ids are matched too, but ``component_id`` is null only if all of the component's ids are.
    """
    df = docs.select(
        pack_passthrough(keep),
        column(config.id_column).alias("id"),
        text_of(config.text),
    )
    df = checkpoint(
        map_column(
            df,
            lambda texts: [compute_fingerprints(texts, config.shingle_words)],
            "fingerprint bigint",
        )
    )
    distinct_fingerprints = checkpoint(
        df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )

    roots = connected_components(
        link_similar_fingerprints(
            distinct_fingerprints, config.max_distance, config.segment_bits
        ),
        "left",
        "right",
    )
    fingerprint_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    fingerprint_roots = checkpoint(
        fingerprint_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_group_totals(
        fingerprint_roots,
        ["root"],
        {"component_id": F.min("id")},
        spread_by=["fingerprint"],
    )
    df = join_lookup(
        df,
        checkpoint(components.select("fingerprint", "component_id")),
        "fingerprint",
        spread_by=PASSTHROUGH_COLUMN,
    )
    return select_with_passthrough(df, ["fingerprint", "component_id"])


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id (nulls last) in each near-duplicate group.

    Exactly one row per group is kept, even with null or duplicate ids. Ties on both id and text are broken arbitrarily.
    """
    row_id = column(config.id_column)
    text = text_of(config.text)
    dedup_key = F.struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        F.xxhash64(text).alias("content"),
    )
    keyed_df = docs.select(
        pack_passthrough(docs.columns), dedup_key.alias("identity"), text
    )
    groups = find_near_duplicate_groups(
        keyed_df, replace(config, id_column="identity", text="text"), keep=["identity"]
    )
    canonical_keys = checkpoint(
        groups.where(F.col("identity") == F.col("component_id"))
        .groupBy("identity")
        .count()
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return keyed_df.select("identity", PASSTHROUGH_COLUMN).join(
            keys, "identity", "left_semi"
        )

    deduped_df = filter_by_keys(canonical_keys.where(F.col("count") == 1))
    duplicate_keys = canonical_keys.where(F.col("count") > 1)
    if not duplicate_keys.isEmpty():
        deduped_df = deduped_df.union(
            filter_by_keys(duplicate_keys).dropDuplicates(["identity"])
        )
    return select_with_passthrough(deduped_df, [])


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased, and the words of a shingle are joined with spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = words_of(pc.ascii_lower(texts))
    doc_indices = words.owners
    separator = pa.scalar(" ", texts.type)
    num_windows = max(len(doc_indices) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *[
            words.values[offset : offset + num_windows]
            for offset in range(shingle_words)
        ],
        separator
    )
    is_same_doc = doc_indices[:num_windows] == doc_indices[shingle_words - 1 :]
    fingerprints = _majority_bits(
        hash_texts(shingles)[is_same_doc],
        doc_indices[:num_windows][is_same_doc],
        len(texts),
    )

    short_doc_indices = np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    )
    short_doc_words = pa.LargeListArray.from_arrays(words.bounds, words.values).take(
        short_doc_indices
    )
    fingerprints[short_doc_indices] = hash_texts(
        pc.binary_join(short_doc_words, separator)
    )
    return fingerprints


def _majority_bits(
    hashes: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Take a bitwise majority vote per document. Counting byte values instead of bits takes 8 passes instead of 64."""
    threshold = np.bincount(doc_indices, minlength=num_docs)[:, None] / 2
    bin_offsets = doc_indices * 256
    majorities = [
        np.bincount(bin_offsets + byte, minlength=num_docs * 256).reshape(num_docs, 256)
        @ _BYTE_TO_BITS
        > threshold
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(majorities), axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )
