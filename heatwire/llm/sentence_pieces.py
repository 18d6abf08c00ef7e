"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary scans each text once. At each position, its output links
yield the pieces that end there, and each piece relaxes that position's best score (Viterbi). Out-of-vocabulary
characters fall back to UTF-8 byte pieces, or to the unknown piece if the model has no byte fallback.

Unigram scores are log-probabilities and are used directly. BPE models store merge ranks instead,
which are converted to log-probabilities using Zipf's law. Two BPE pieces may be adjacent only if
applying the merges would keep them separate. A path of such pairs is identical to the result of
running BPE on the whole text, so both model types produce their expected ids.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import (
    BLOCK_BYTES,
    RaggedArray,
    iter_bounded_spans,
    iter_text_blocks,
)
from heatwire.llm.corpus import to_keyed_bytes
from heatwire.llm.tokenizing import ChunkCache, broadcast_model_loader

_SPACE = "▁"
# Defined by SentencePiece for unknown characters: their decoded text and their penalty relative to the rarest piece.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
# When following BPE merges, treat a character as unknown only if no valid piece ends at its position.
_FALLBACK_SCORE = -1e9
_PAIR_CACHE_SIZE = 1 << 18


class PieceModel:
    """Tokenizer for a serialized SentencePiece model. The library is used only for parsing and normalization.

    If ``follow_merges`` is false, any two pieces of a BPE model may be adjacent, as in a unigram model.
    """

    def __init__(self, serialized: bytes, follow_merges: bool = True):
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(pieces)
            if processor.is_byte(i)
        }
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._stored_scores = {
            piece: processor.get_score(i) for piece, i in vocab.items()
        }
        has_ranks = all(score.is_integer() for score in self._stored_scores.values())
        self.scores = (
            _zipf_scores(self._stored_scores) if has_ranks else self._stored_scores
        )
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
            if has_ranks and follow_merges
            else None
        )
        self._unknown_score = (
            _FALLBACK_SCORE
            if self._may_follow
            else min(self.scores.values()) - _UNKNOWN_PENALTY
        )
        self._ids = vocab
        self._automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._automaton.add_word(piece, (piece, score))
        self._automaton.make_automaton()
        self._pieces_span_words = any(
            re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in vocab
        )
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._surfaces = RaggedArray.from_lists(
            [self._surface(i, piece) for i, piece in enumerate(pieces)], np.uint8
        )
        self._cache = ChunkCache(
            lambda chunks: [self.best_path(chunk) for chunk in chunks]
        )

    def best_path(self, text: str) -> list[int]:
        """Return the ids of the highest-scoring segmentation of normalized text. Ties favor the longer last piece."""
        best_scores = [0.0]
        best_pieces = [""]
        may_follow = self._may_follow
        for last_index, (piece, score) in self._automaton.iter(text):
            while len(best_scores) <= last_index + 1:
                best_scores.append(best_scores[-1] + self._unknown_score)
                best_pieces.append("")
            start = last_index + 1 - len(piece)
            if best_scores[start] + score > best_scores[-1] and (
                may_follow is None or may_follow(best_pieces[start], piece)
            ):
                best_scores[-1], best_pieces[-1] = best_scores[start] + score, piece
        best_pieces += [""] * (len(text) + 1 - len(best_pieces))
        ids, end = [], len(text)
        while end:
            if piece := best_pieces[end]:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            else:
                ids.append(self._library.unk_id())
            end -= len(piece) or 1
        return ids[::-1]

    def encode(self, texts: list[str]) -> RaggedArray:
        normalized = RaggedArray.from_binary(
            pa.array([self._library.normalize(text) for text in texts], pa.string())
        )
        data = normalized.values
        is_chunk_start = np.zeros(len(normalized.values), bool)
        if not self._pieces_span_words:
            first, second, third = _SPACE.encode()
            is_chunk_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_chunk_start[3:] &= ~is_chunk_start[:-3]
        ids = self._cache.encode(normalized, is_chunk_start)
        return RaggedArray(ids.values.view(np.int32), ids.offsets)

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        data = RaggedArray(
            np.where(in_vocab, ids.values, self._library.unk_id()), ids.offsets
        ).expand(self._surfaces)
        texts = [
            data[row].tobytes().decode(errors="replace") for row in range(len(data))
        ]
        return [text.removeprefix(" ") for text in texts] if self._adds_space else texts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether running BPE on ``left + right`` reproduces the same pieces. ``left`` may be empty."""
        symbols = list(left + right)
        ranks = self._stored_scores
        while merges := [
            (ranks[a + b], -i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]:
            index = -max(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self._library.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._library.is_control(piece_id):
            return b""
        return (
            _UNKNOWN_TEXT
            if self._library.is_unknown(piece_id)
            else piece.replace(_SPACE, " ")
        ).encode()


def encode_documents(
    documents: DataFrame, model_path: str, follow_merges: bool = True
) -> DataFrame:
    """Encode each row with a SentencePiece model, returning ``doc_id``, ``n_pieces``, ``ids`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the original text. This holds unless the model's
    normalizer changes the text or the text contains the whitespace marker U+2581. No shuffle is needed.

    Null or empty texts produce no pieces, and long texts are not truncated. Rows are encoded independently,
    regardless of ids or duplicates. Extra columns are ignored, and empty input produces empty output.
    """
    get_model = broadcast_model_loader(
        documents.sparkSession,
        model_path,
        partial(PieceModel, follow_merges=follow_merges),
    )

    def encode(batches: Batches) -> Batches:
        for block, data in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            texts = [
                data[row].tobytes().decode(errors="replace") for row in range(len(data))
            ]
            ids = get_model().encode(texts)
            round_trips = [
                decoded == text for decoded, text in zip(get_model().decode(ids), texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_pieces": ids.lengths,
                    "ids": ids.to_list(),
                    "round_trips": round_trips,
                }
            )

    input_df = to_keyed_bytes(documents).select("doc_id", "data")
    return input_df.mapInArrow(
        encode, "doc_id long, n_pieces long, ids array<int>, round_trips boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control pieces produce no text, null or out-of-range ids
    decode as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    get_model = broadcast_model_loader(encoded.sparkSession, model_path, PieceModel)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            ids = RaggedArray.with_lengths(
                batch["ids"].flatten().fill_null(-1).to_numpy(), lengths
            )
            for start, end in iter_bounded_spans(ids.offsets, BLOCK_BYTES // 4):
                texts = get_model().decode(ids.take(np.arange(start, end)))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    input_df = encoded.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return input_df.mapInArrow(decode, "doc_id long, text string")


def _zipf_scores(priorities: dict[str, float]) -> dict[str, float]:
    """Return log-probabilities, with each piece's probability inversely proportional to its rank."""
    ranked = sorted(priorities, key=priorities.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }
