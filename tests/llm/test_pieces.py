import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starload.llm import jobs
from starload.llm.automaton import AhoCorasickAutomaton
from starload.llm.piece_model import PieceModel
from starload.llm.pieces import decode_documents, encode_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_executed_plan,
    prose,
    stored,
)

MODEL_PATH = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)


def make_random_model(model_type: int, seed: int) -> bytes:
    """Serialize a model with random pieces and scores and no byte fallback; "d" occurs only in longer pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    texts = dict.fromkeys(
        [
            *"abc▁",
            *["".join(rng.choices("aabbc▁d", k=rng.randint(2, 4))) for _ in range(150)],
        ]
    )
    pieces = [encode_piece(text, -rng.randint(1, 12)) for text in texts]
    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            *pieces,
            encode_field(2, bytes([0x18, model_type])),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


def test_sample_encoding_matches_reference_and_round_trips(spark, sample_dir):
    expected = {
        doc["doc_id"]: REFERENCE_PROCESSOR.encode(doc["text"])
        for doc in stored(sample_dir)
    }
    rows = jobs.encode_document_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in rows} == expected
    assert all(row["lossless"] and row["n_pieces"] == len(row["ids"]) for row in rows)


def test_edge_case_long_and_duplicate_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        "a" * 100_001,
        " " * 1003,
        prose(2, 3000).replace(" ", ""),
    ]
    docs = documents(spark, texts).withColumn("ids", F.lit("stale"))
    encoded = encode_documents(docs, MODEL_PATH, keep=["doc_id", "ids"])
    assert "Exchange" not in get_executed_plan(encoded)
    assert [row.ids for row in sorted(encoded.collect())] == [
        REFERENCE_PROCESSOR.encode(text or "") for text in texts
    ]
    assert_same_rows(
        decode_documents(encoded, MODEL_PATH),
        [(i, text or "") for i, text in enumerate(texts)],
    )


def test_literal_whitespace_marker_is_flagged_as_lossy(spark):
    encoded = encode_documents(documents(spark, ["a▁b", "a b"]), MODEL_PATH)
    assert_same_rows(encoded.select("doc_id", "lossless"), [(0, False), (1, True)])


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁a")
    lead_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "a a"),
        ([lead_byte_id], "\ufffd"),
    ]
    cases.append(([None, -5, 2**40], REFERENCE_PROCESSOR.decode([0, 0, 0])))
    encoded = make_df(
        spark,
        [(i, ids) for i, (ids, _) in enumerate(cases)],
        "doc_id int, ids array<bigint>",
    )
    assert_same_rows(
        decode_documents(encoded, MODEL_PATH),
        [(i, text) for i, (_, text) in enumerate(cases)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_random_piece_sequences_match_reference_bpe_segmentation():
    rng = random.Random(0)
    pieces = [
        REFERENCE_PROCESSOR.id_to_piece(i).replace("▁", " ")
        for i in range(len(REFERENCE_PROCESSOR))
    ]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([600, 32_000])], k=12))
        for _ in range(3000)
    ]
    assert PieceModel(Path(MODEL_PATH).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(3))
def test_random_models_match_reference_with_tied_scores_and_unknown_characters(
    kind, seed
):
    model_proto = make_random_model(kind, seed)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbbcc  dxé", k=rng.randint(0, 40))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    model = PieceModel(model_proto)
    assert model.encode(pa.array(texts)).to_pylist() == expected
    assert [model.encode(pa.array([text]))[0].as_py() for text in texts] == expected


def test_output_links_cover_all_matches_ending_at_position():
    automaton = AhoCorasickAutomaton(["he", "she", "hers", "e"], no_match=-1)
    states = list(automaton.read(list(map(ord, "ushers"))))
    assert automaton.output[states].tolist() == [-1, -1, -1, 1, -1, 2]
    assert automaton.output_link.tolist() == [3, 0, -1, -1]
    assert (
        automaton.step(
            np.array([0, *states[:-1]]), np.array(list(map(ord, "ushers")))
        ).tolist()
        == states
    )
