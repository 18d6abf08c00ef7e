"""Store a corpus as flat files of token ids that a training loop can memory-map.

Each range partition of documents is written as a shard of three little-endian files:

- ``<name>.tokens``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``<name>.offsets``: the uint64 token offset of each document in that file, followed by the end offset.
- ``<name>.docs``: the int64 ``doc_id`` of each document. Null ids sort last and have no entry.

The Parquet table ``manifest`` lists the shards. Its ``base`` column is a prefix sum: the number of tokens
in all earlier shards. Each task attempt writes under a unique name, and only the attempt that Spark
commits is listed, so the output is safe against executor loss and speculative execution.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import RaggedArray, iter_bounded_spans, iter_text_blocks
from heatwire.llm.corpus import to_keyed_bytes, staging, with_origin_partition
from heatwire.llm.shared_files import create_file, memory_map_file, read_array_slice
from heatwire.llm.tokenizing import (
    ENCODE_BLOCK_BYTES,
    TextEncoder,
    broadcast_model_loader,
)
from heatwire.session import get_shuffle_parallelism
from heatwire.storage import Folder

_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Tokenize all texts with the ``tokenizers`` file at ``tokenizer_path`` and write them in ``doc_id`` order.

    ``end_id`` is appended to every document, so a null or empty text produces only that token. Long texts
    are never truncated. Null ids sort last, ties are broken by text hash, and duplicate rows are kept.
    Extra columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    root = folder.path
    get_encoder = broadcast_model_loader(spark, tokenizer_path, TextEncoder)

    def write_partition(batches: Batches) -> Batches:
        blocks = iter_text_blocks(batches, ENCODE_BLOCK_BYTES)
        if first_block := next(blocks, None):
            yield pa.RecordBatch.from_pylist(
                [
                    _write_shard(
                        root, chain([first_block], blocks), get_encoder(), end_id
                    )
                ]
            )

    sort_keys = [asc_nulls_last("doc_id"), "key_hash"]
    partitioned_df = with_origin_partition(
        to_keyed_bytes(documents)
    ).repartitionByRange(
        n_shards or get_shuffle_parallelism(spark), *sort_keys, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(sort_keys).select("doc_id", "data")
    with staging(spark) as stage:
        manifest = stage(
            sorted_df.mapInArrow(
                write_partition,
                "shard long, name string, dtype string, n_docs long, n_tokens long",
            )
        )
        base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest.withColumn("base", base_offset).write.parquet(folder / "manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the dtype on disk.
    """
    root = Folder(spark, path).path

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{root}/{shard['name']}", shard["dtype"], shard["base"]
                )

    manifest = spark.read.parquet(f"{root}/manifest").repartitionById(
        get_shuffle_parallelism(spark), col("shard").cast("int")
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    root: str,
    blocks: Iterator[tuple[pa.RecordBatch, RaggedArray]],
    encoder: TextEncoder,
    end_id: int,
) -> dict:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    n_docs = n_tokens = 0
    with (
        create_file(f"{root}/{name}.tokens") as tokens_file,
        create_file(f"{root}/{name}.offsets") as offsets_file,
        create_file(f"{root}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for block, texts in blocks:
            token_ids = encoder.encode(texts, end_id)
            tokens_file.write(token_ids.values.astype(dtype))
            offsets_file.write((token_ids.offsets[1:] + n_tokens).astype("<u8"))
            docs_file.write(block["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(token_ids), n_tokens + len(token_ids.values)
    return {
        "shard": shard_id,
        "name": name,
        "dtype": dtype,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_shard(stem: str, dtype: str, base_offset: int) -> Batches:
    with (
        memory_map_file(f"{stem}.tokens") as tokens_file,
        memory_map_file(f"{stem}.offsets") as offsets_file,
        memory_map_file(f"{stem}.docs") as docs_file,
    ):
        offsets = read_array_slice(offsets_file, "<i8")
        doc_ids = read_array_slice(docs_file, "<i8")
        if tokens_file.size() != offsets[-1] * np.dtype(dtype).itemsize:
            raise ValueError(
                f"{stem}.tokens does not have the size that its offsets state"
            )
        for start, end in iter_bounded_spans(offsets, _TOKENS_PER_READ):
            values = read_array_slice(
                tokens_file, dtype, offsets[start], offsets[end]
            ).astype("<u4")
            token_ids = RaggedArray(values, offsets[start : end + 1] - offsets[start])
            non_null_ids = pa.array(doc_ids[start:end])
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [
                            non_null_ids,
                            pa.nulls(end - start - len(non_null_ids), pa.int64()),
                        ]
                    ),
                    "start": base_offset + offsets[start:end],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binary(),
                }
            )
