import random
import struct
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from heatwire.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from heatwire.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


def serialize_unigram_model(scores):
    """Serialize a synthetic SentencePiece unigram model in the protobuf wire format."""

    def serialize_piece(piece, score, piece_type):
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


@pytest.mark.parametrize(
    "alphabet", ["abé", "abé▁"], ids=["within words", "across words"]
)
def test_unigram_encoding_matches_sentencepiece(alphabet):
    rng = random.Random(0)
    pieces = [
        *"abé▁",
        *(
            rng.choice("▁ab") + "".join(rng.choices(alphabet, k=n % 3 + 1))
            for n in range(60)
        ),
    ]
    serialized = serialize_unigram_model(
        {piece: -rng.uniform(2, 9) for piece in pieces}
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    model = PieceModel(serialized)
    texts = [
        "".join(rng.choices(["a", "b", "é", " ", "?a"], k=rng.randrange(30)))
        for _ in range(300)
    ]
    encoded = model.encode(texts)
    # Compare sorted IDs: paths with the same pieces in a different order tie, and float rounding breaks the tie.
    assert [sorted(encoded[i]) for i in range(len(texts))] == [
        sorted(ids) for ids in reference.encode(texts)
    ]
    assert model.decode(encoded) == reference.decode(reference.encode(texts))


def test_bpe_encoding_matches_sentencepiece(model_file, stored_rows):
    model = PieceModel(Path(model_file).read_bytes())
    reference = SentencePieceProcessor(model_file=model_file)
    rng, pieces = random.Random(0), list(model.scores)
    texts = [
        "".join(rng.choices([*rng.sample(pieces, 6), " ", "\n", "𓀀"], k=12))
        for _ in range(2_000)
    ]
    texts += [symbol * size for symbol in " a-=" for size in range(70)] + [
        row[1] for row in stored_rows
    ]
    assert model.encode(texts).to_list().to_pylist() == reference.encode(texts)


def test_best_path_maximizes_score_when_merges_are_disabled(model_file):
    model = PieceModel(Path(model_file).read_bytes(), follow_merges=False)
    reference = SentencePieceProcessor(model_file=model_file)

    @cache
    def compute_best_score(text):
        prefixes = [
            text[:size]
            for size in range(1, len(text) + 1)
            if text[:size] in model.scores
        ]
        return max(
            (
                model.scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for text in [
        reference.normalize(generate_text(seed, 6) + "   internationalization")
        for seed in range(30)
    ]:
        pieces = reference.id_to_piece(model.best_path(text))
        assert "".join(pieces) == text
        assert sum(map(model.scores.get, pieces)) == pytest.approx(
            compute_best_score(text)
        )


def test_encode_decode_round_trip_is_lossless(spark, model_file, stored_rows):
    rows = [*EDGE_CASE_ROWS, *stored_rows, (9, "𓀀 <s> <0x41>")]
    reference = SentencePieceProcessor(model_file=model_file)
    texts = [(row[0], row[1] or "") for row in rows]
    encoded_df = encode_documents(create_documents_df(spark, rows), model_file)
    encoded_rows = encoded_df.collect()
    assert all(row.round_trips and row.n_pieces == len(row.ids) for row in encoded_rows)
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in encoded_rows],
        [(doc_id, reference.encode(text)) for doc_id, text in texts],
    )
    assert_rows_equal(decode_documents(encoded_df, model_file), texts)


def test_flags_lossy_encoding_and_decodes_invalid_ids_as_placeholders(
    spark, model_file
):
    assert (
        not encode_documents(create_documents_df(spark, [(1, "a▁b")]), model_file)
        .first()
        .round_trips
    )
    ids_df = create_df(
        spark,
        [(1, None), (2, [1, 2]), (3, [3 + 0xFF, -5, None, 10**6])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows_equal(
        decode_documents(ids_df, model_file), [(1, ""), (2, ""), (3, "�" + " ⁇ " * 3)]
    )
