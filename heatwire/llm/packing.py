"""Pack tokenized documents into fixed-length training sequences, splitting only those that are too long."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from heatwire.functions.arrow import Batches, ddl_to_arrow_struct
from heatwire.functions.search import with_rank
from heatwire.llm.blocks import RaggedArray, concat_ranges, iter_text_blocks
from heatwire.llm.corpus import (
    DOCUMENT_KEY,
    shuffle_hash_join,
    to_keyed_bytes,
    with_origin_partition,
)
from heatwire.llm.packing_plan import Pattern, plan_packing
from heatwire.llm.tokenizing import (
    ENCODE_BLOCK_BYTES,
    TextEncoder,
    broadcast_model_loader,
)
from heatwire.session import get_shuffle_parallelism
from heatwire.storage import materialize

_PIECE_SCHEMA = "doc_id long, key_id long, key_hash long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank array<long>, each array<int>, first_sequence array<long>, first_offset array<int>"


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize texts with the ``tokenizers`` file ``tokenizer`` and pack them into sequences of ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. Returns one row per piece: ``doc_id``, ``piece``, ``start``
    within the document, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` within the sequence, and
    ``ids`` as little-endian 32-bit integers.

    Null or empty text produces a single-token piece. Every row is packed, including duplicate rows and
    rows with null or duplicate ids. Extra columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = with_origin_partition(
        _tokenize_and_split(documents, tokenizer, end_id, capacity)
    )
    pieces = materialize(pieces.withColumn("ids_crc32", crc32("ids")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    assigned = _with_slot(
        _rank_within_length(pieces), _build_slot_table(plan_packing(histogram))
    )
    return assigned.select(
        *("doc_id", "piece", "start", "length", "ids_crc32"),
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
    )


def _tokenize_and_split(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    load_encoder = broadcast_model_loader(
        documents.sparkSession, tokenizer, TextEncoder
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for block, texts in iter_text_blocks(batches, ENCODE_BLOCK_BYTES):
            ids = load_encoder().encode(texts, end_id)
            piece_counts = (ids.lengths + capacity - 1) // capacity
            row_indices, piece_indices = np.repeat(
                np.arange(len(ids)), piece_counts
            ), concat_ranges(np.zeros_like(piece_counts), piece_counts)
            pieces = RaggedArray(
                ids.values,
                np.append(
                    ids.offsets[row_indices] + piece_indices * capacity, len(ids.values)
                ),
            )
            yield pa.record_batch(
                {
                    **{
                        name: block[name].take(row_indices)
                        for name in ("doc_id", *DOCUMENT_KEY)
                    },
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": pieces.lengths,
                    "ids": pieces.to_binary(),
                }
            )

    return to_keyed_bytes(documents).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign each piece a zero-based ``rank`` among pieces of the same length.

    Salting (``lane``) spreads common lengths across tasks to avoid skew. Duplicate rows are
    pre-aggregated to a count per origin partition, so they are not shuffled to a single task either.
    """
    piece_key = [*DOCUMENT_KEY, "piece"]
    salted_key = ["length", "lane"]
    group_key = [*piece_key, "length", "origin"]
    salt = pmod(xxhash64(*piece_key), lit(get_shuffle_parallelism(pieces.sparkSession)))
    group_counts = pieces.groupBy(group_key).count().withColumn("lane", salt)
    salt_counts = group_counts.groupBy(salted_key).agg(F.sum("count").alias("count"))
    salt_offsets = salt_counts.select(
        *salted_key,
        _count_before(Window.partitionBy("length").orderBy("lane")).alias("base"),
    )
    offset_in_salt = _count_before(
        Window.partitionBy(*salted_key).orderBy(*piece_key, "origin")
    )
    group_offsets = group_counts.join(salt_offsets, salted_key).select(
        *group_key, (col("base") + offset_in_salt).alias("base")
    )
    offset_in_group = (
        row_number().over(Window.partitionBy(*group_key).orderBy("start")) - 1
    )
    return shuffle_hash_join(pieces, group_offsets, group_key).withColumn(
        "rank", col("base") + offset_in_group
    )


def _count_before(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")


def _with_slot(ranked: DataFrame, slots: pa.Table) -> DataFrame:
    """Assign each piece to the slot covering its rank, using a binary search over the slots for its length."""
    # Safe to broadcast: a plan has at most a few dozen patterns per length, regardless of the number of documents.
    joined = ranked.join(
        broadcast(ranked.sparkSession.createDataFrame(slots)), "length"
    )
    max_slots = max(map(len, slots["first_rank"]), default=0)
    assigned = with_rank(
        joined,
        "slot",
        col("first_rank"),
        lambda first_rank: first_rank <= col("rank"),
        lit(0),
        max_slots,
    )
    return assigned.withColumns(
        {name: element_at(name, col("slot")) for name in slots.column_names[1:]}
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per length, with its pattern slots as parallel arrays.

    A slot covers the ranks from its ``first_rank`` up to, but excluding, that of the next slot.
    """
    slots = defaultdict(list)
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in pattern:
            slots[length].append(
                (next_rank[length], per_sequence, first_sequence, offset)
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    rows = [(length, *zip(*length_slots)) for length, length_slots in slots.items()]
    return pa.Table.from_struct_array(pa.array(rows, ddl_to_arrow_struct(_SLOT_SCHEMA)))
