"""Tokenize blocks of texts, caching results so that a worker encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from heatwire.llm.blocks import RaggedArray, make_byte_lookup, split_into_chunks

ENCODE_BLOCK_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
_CHUNKS_PER_CALL = 2000
_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = make_byte_lookup(_PUNCTUATION.encode())
_IS_LETTER = make_byte_lookup(string.ascii_letters.encode())
# Tokenizer steps that never depend on context across the boundaries from ``_word_starts``.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def broadcast_model_loader[Model](
    spark: SparkSession, path: str, build_model: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a vocabulary file and return a loader that lazily builds the model once per worker."""
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = build_model(broadcast.value["file"])
        return broadcast.value["model"]

    return get_model


class ChunkCache:
    """Caches the token ids of text chunks. The cache is cleared when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._clear()

    def encode(self, texts: RaggedArray, start_mask: np.ndarray) -> RaggedArray:
        """Split each text before the bytes flagged in ``start_mask`` and return its token ids as uint32."""
        chunk_ids, distinct_chunks = split_into_chunks(texts, start_mask)
        cache_rows = self._rows_of(distinct_chunks)
        token_ids = chunk_ids.expand(self._ids.take(cache_rows))
        if (
            self._chunks.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._max_bytes
        ):
            self._clear()
        return token_ids

    def _rows_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        # Use the cache as the probe side so that the hash table is built on the smaller side.
        match_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_rows = np.full(len(distinct_chunks), -1)
        cache_rows[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(distinct_chunks.take(misses))
        return cache_rows

    def _add(self, chunks: pa.Array) -> None:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        parts = [self._ids]
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            parts.append(
                RaggedArray.from_lists(
                    self._encode(texts[start : start + _CHUNKS_PER_CALL]), np.uint32
                )
            )
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        self._ids = RaggedArray.with_lengths(
            np.concatenate(values), np.concatenate(lengths)
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = RaggedArray.from_lists([], np.uint32)


class TextEncoder:
    """Produces the same token ids as running ``tokenizers`` on whole texts without adding special tokens.

    Texts are pre-split into words only if the tokenizer is known to split at those boundaries itself.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encodes_by_word = _encodes_by_word(json.loads(tokenizer_json))
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, texts: RaggedArray, end_id: int) -> RaggedArray:
        """Return the token ids of each text with ``end_id`` appended."""
        start_mask = (
            _word_starts(texts.values)
            if self.encodes_by_word
            else np.zeros(len(texts.values), bool)
        )
        ids = self._cache.encode(texts, start_mask)
        return RaggedArray.with_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag word starts: spaces adjacent to a visible ASCII character, and punctuation after an ASCII letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    start_mask = np.zeros(len(data), bool)
    start_mask[1:] = (is_space[1:] & is_visible[:-1]) | (
        _IS_PUNCTUATION[data[1:]] & _IS_LETTER[data[:-1]]
    )
    start_mask[:-1] |= is_space[:-1] & is_visible[1:]
    return start_mask


def _encodes_by_word(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    added_tokens = config.get("added_tokens", [])
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"]) & set(" " + _PUNCTUATION) for token in added_tokens
        )
    )
