"""Vectorized SentencePiece encoding and decoding over Arrow arrays."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starload.llm.text import (
    Parts,
    as_bytes,
    get_byte_buffer,
    split_at_offsets,
    prefix_sums,
)
from starload.llm.viterbi import Segmenter

SPACE = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """Tokenizer that uses ``sentencepiece`` for the vocabulary and normalization, but not for segmentation."""

    def __init__(self, model_proto: bytes):
        self._file = processor = SentencePieceProcessor(model_proto=model_proto)
        if (model_type := _parse_model_type(model_proto)) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        all_ids = range(len(processor))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in all_ids
            if not any(check(i) for check in reserved_checks)
        }
        self._segmenter = Segmenter(
            {piece: processor.get_score(i) for piece, i in vocab.items()},
            is_bpe=model_type == _BPE,
        )
        self._unknown = processor.unk_id()
        self._id_of_symbol = np.array(
            [vocab.get(symbol, self._unknown) for symbol in self._segmenter.symbols],
            np.int32,
        )
        self._id_of_byte = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array([processor.is_control(i) for i in all_ids])
        self._surfaces = pa.array(
            [self._surface(i, is_first) for i in all_ids for is_first in (False, True)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, segmenting each distinct word only once."""
        normalized = (self._file.normalize(text).decode() for text in as_bytes(texts))
        utf32_texts = pa.array(
            [text.encode("utf-32-le") for text in normalized], pa.large_binary()
        )
        words = split_at_offsets(
            utf32_texts,
            4
            * self._segmenter.word_starts(
                get_byte_buffer(utf32_texts)[0].view(np.uint32)
            ),
        )
        distinct_words, word_indices = words.distinct()
        ids_per_word = self._encode_words(distinct_words).take(word_indices)
        ids = Parts(
            ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[words.bounds]
        )
        if self._id_of_byte[0] == self._unknown:
            ids = self._fuse_unknown(ids)
        return pa.LargeListArray.from_arrays(ids.bounds, ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_control)), ids, self._unknown)
        pieces = Parts(
            pa.array(ids), prefix_sums(pc.list_value_length(id_lists).to_numpy())
        )
        pieces = pieces.where(~self._is_control[ids])
        surface_indices = 2 * pieces.values.to_numpy()
        surface_indices[pieces.bounds[:-1][pieces.counts > 0]] += 1
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                pieces.bounds, self._surfaces.take(surface_indices)
            ),
            b"",
        )

    def _encode_words(self, utf32_words: pa.Array) -> pa.Array:
        """Encode UTF-32 words as token ids, with byte fallback for out-of-vocabulary characters."""
        data, offsets = get_byte_buffer(utf32_words)
        code_points = data.view(np.uint32)
        offsets = offsets // 4
        symbols, starts = self._segmenter.segment(code_points, offsets)
        ids = self._id_of_symbol[symbols]
        unknown_chars = code_points[starts[ids == self._unknown]]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[ids == self._unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, token_counts)
        ids[ids == self._unknown] = self._id_of_byte[
            list(unknown_chars.tobytes().decode("utf-32-le").encode())
        ]
        return pa.LargeListArray.from_arrays(
            prefix_sums(token_counts)[np.searchsorted(starts, offsets)], ids
        )

    def _fuse_unknown(self, ids: Parts) -> Parts:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        is_unknown = ids.values.to_numpy() == self._unknown
        is_continuation = is_unknown & np.roll(is_unknown, 1)
        is_continuation[ids.bounds[:-1][ids.counts > 0]] = False
        return ids.where(~is_continuation)

    def _surface(self, piece_id: int, is_first: bool) -> bytes:
        """Decode one piece. The first piece of a text drops the leading space added by normalization."""
        processor = self._file
        piece = self._file.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if is_first or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE, " ").encode()


def _parse_model_type(model_proto: bytes) -> int:
    trainer_spec = b"".join(
        value
        for field_number, value in _iter_protobuf_fields(model_proto)
        if field_number == _TRAINER_SPEC
    )
    return dict(_iter_protobuf_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Needed because ``sentencepiece`` does not expose the model type."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
