"""Map-side SentencePiece encoding and decoding, with no shuffle.

The model file is at most a few megabytes and is broadcast. Each task segments the distinct words of a batch slice once
and assembles the token ids in Arrow; see ``viterbi`` for segmentation. User-defined symbols are treated as ordinary
pieces.
"""

from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import map_column
from starload.llm.frames import (
    pack_passthrough,
    column,
    text_of,
    select_with_passthrough,
)
from starload.llm.piece_model import PieceModel


def encode_documents(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize every row of ``docs``, including duplicates, returning ``ids``, ``n_pieces`` and ``lossless``.

    Texts are encoded in full, without BOS or EOS tokens. Null text is treated as empty and yields no ids. Ties between
    segmentations go to the one with the longer last piece. ``lossless`` is true if the text survives a round trip. It
    is false when normalization is lossy, as it is in every model for U+2581, the SentencePiece whitespace marker.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batch(texts):
        model = _get_cached_model(model_broadcast.value)
        ids = model.encode(texts)
        return (
            ids,
            pc.list_value_length(ids),
            pc.equal(model.decode(ids), texts.cast(pa.large_binary())),
        )

    input_df = docs.select(pack_passthrough(keep), text_of(text))
    encoded_df = map_column(
        input_df, encode_batch, "ids array<int>, n_pieces bigint, lossless boolean"
    )
    return select_with_passthrough(encoded_df, ["ids", "n_pieces", "lossless"])


def decode_documents(
    encoded_df: DataFrame,
    model_path: str,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode the token ids in each row of ``encoded_df`` to ``text``.

    Null or empty arrays decode to an empty string, and control pieces are skipped. Null or out-of-vocabulary ids
    decode as the unknown piece. Byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    input_df = encoded_df.select(
        pack_passthrough(keep),
        F.coalesce(column(ids).cast("array<bigint>"), F.array()).alias("ids"),
    )
    decoded_df = map_column(
        input_df,
        lambda id_lists: [_get_cached_model(model_broadcast.value).decode(id_lists)],
        "text binary",
        name="ids",
    )
    return select_with_passthrough(
        decoded_df.withColumn("text", F.make_valid_utf8(F.col("text").cast("string"))),
        ["text"],
    )


@lru_cache(maxsize=1)
def _get_cached_model(content: bytes) -> PieceModel:
    """Return the model, cached per process so that its automaton is reused across tasks."""
    return PieceModel(content)
