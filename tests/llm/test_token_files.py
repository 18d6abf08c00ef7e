import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heatwire.llm import queries
from heatwire.llm.blocks import RaggedArray, is_space
from heatwire.llm.token_files import read_token_files, write_token_files
from heatwire.llm.tokenizing import ChunkCache, TextEncoder, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, id_order
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"aZ7.,!'<=é漢🙂Σİ\n\t\x00\x85 ̸́     ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name, change, by_word",
    [
        ("byte_bpe_50k.json", {}, True),
        ("word_bpe_49k.json", {}, True),
        (
            "byte_bpe_50k.json",
            {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
            False,
        ),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, change, by_word):
    tokenizer_json = json.dumps(
        json.loads(Path(get_tokenizer_path(name)).read_text()) | change
    )
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer_json.encode())
    assert encoder.encodes_by_word == by_word
    for _ in range(2):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3_000)
        ]
        encoded = encoder.encode(RaggedArray.from_binary(pa.array(texts)), end_id=2)
        expected = Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
        assert [encoded[row].tolist() for row in range(len(texts))] == [
            [*encoding.ids, 2] for encoding in expected
        ]


@pytest.mark.parametrize("max_bytes, calls", [(10_000, 3), (1, 6)])
def test_chunk_cache_encodes_each_chunk_once_until_full(max_bytes, calls):
    cache_misses = []
    cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks)
        or [[len(chunk)] for chunk in chunks],
        max_bytes,
    )
    texts = RaggedArray.from_binary(pa.array(["a bb bb", "", "a ccc"]))
    for _ in range(2):
        assert cache.encode(texts, is_space(texts.values)).to_list().to_pylist() == [
            [1, 3, 3],
            [],
            [1, 4],
        ]
    assert len(cache_misses) == calls


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_are_written_in_order_to_flat_binary_shards(
    spark, tmp_path, end_id, dtype
):
    output_dir = tmp_path / "token files"
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        create_documents_df(spark, EDGE_CASE_ROWS),
        str(output_dir),
        tokenizer_path,
        end_id,
    )
    (output_dir / "shard-000000-of-a-lost-attempt.tokens").write_bytes(b"never read")
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored],
        expected,
    )
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("base").collect()
    token_ids = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r") for shard in shards]
    )
    assert len(shards) > 1 and token_ids.astype("<u4").tobytes() == b"".join(
        row.ids for row in stored
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), str(output_dir), tokenizer_path, end_id
        )


def test_token_files_query_matches_reference_tokenizer(spark, tables, stored_rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    offset = 0
    for doc_id, text, *_ in sorted(stored_rows):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.token_files(spark, tables), expected)
