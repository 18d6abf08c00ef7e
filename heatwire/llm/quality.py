"""Filter out documents that fail base quality rules or are outliers for their language and source."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.blocks import (
    RaggedArray,
    make_byte_lookup,
    split_words,
    iter_text_blocks,
)
from heatwire.llm.corpus import (
    DOCUMENT_KEY,
    shuffle_hash_join,
    to_utf8_bytes,
    key_columns,
    to_keyed_rows,
    staging,
)
from heatwire.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
)
from heatwire.storage import materialize

# Byte lookup table for each character count. A UTF-8 code point has exactly one non-continuation byte.
_COUNTED_BYTES = {
    "word_chars": make_byte_lookup([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": make_byte_lookup(b"#*$%&|<>"),
    "n_capitals": make_byte_lookup(string.ascii_uppercase.encode()),
    "n_digits": make_byte_lookup(string.digits.encode()),
    "n_marks": make_byte_lookup(b".,;:!?"),
}
_COUNT_COLUMNS = [
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
# Feature expressions, each mapped to the spread considered normal even in a homogeneous source.
# The square root stabilises the variance of a ratio, making it roughly independent of its magnitude.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.06,
    "sqrt(n_marks / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    ``false_alarms`` is the false positive rate for a normally distributed source. A source with fewer
    than ``min_peers`` documents in a language falls back to the estimate for the whole language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6
    min_peers: int = 40


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Words are split on ASCII whitespace. Returns ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``
    (words in a repeated trigram), ``base_failed``, ``kept``, and ``distance``: the Mahalanobis distance
    of the row's ``STATISTICS`` from a robust estimate over the documents in its group that pass the
    base rules. If there are too few of those, ``distance`` is null and only the base rules apply.

    Null or empty text has no words and fails. Long texts are never truncated. A null language or source
    forms its own group. Every row is returned regardless of its id; duplicates get the same result
    and count once in an estimate. Extra columns are ignored, and empty input returns no rows.
    """
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _apply_quality_rules(documents, rules).select(
        "doc_id", *metric_columns, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all input columns."""
    rejected_keys = materialize(
        _apply_quality_rules(documents, rules)
        .where("NOT kept")
        .select(DOCUMENT_KEY)
        .distinct()
    )
    return shuffle_hash_join(
        to_keyed_rows(documents, _group_key("lang", "source")),
        rejected_keys,
        DOCUMENT_KEY,
        "left_anti",
    ).select("document.*")


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | is_repetitive
    features = when(~base_failed, array(*map(expr, STATISTICS)))
    metrics = materialize(
        _compute_quality_metrics(documents).withColumns(
            {"base_failed": base_failed, "vector": features}
        )
    )
    estimator = RobustCovarianceEstimator(
        tuple(STATISTICS.values()), min_rows=rules.min_peers
    )
    with staging(documents.sparkSession) as stage:
        groups = explode(array("by_source", "by_language")).alias("group")
        # Deduplicate so that a heavily duplicated text does not dominate the estimate for its source.
        training_vectors = stage(
            metrics.where("NOT base_failed").select(groups, "vector").distinct()
        )
        estimates = materialize(estimator.estimates(training_vectors, stage))
    for group in ("by_source", "by_language"):
        with_estimates = metrics.join(
            estimates.select(col("group").alias(group), "center", "whitener"),
            group,
            "left",
        )
        metrics = with_estimates.withColumn(
            f"squared_{group}", estimator.squared_distance()
        ).drop("center", "whitener")
    squared_distance = coalesce("squared_by_source", "squared_by_language")
    is_outlier = coalesce(
        squared_distance > chi_square_quantile(1 - rules.false_alarms, len(STATISTICS)),
        lit(False),
    )
    return metrics.withColumns(
        {"kept": ~col("base_failed") & ~is_outlier, "distance": sqrt(squared_distance)}
    )


def _group_key(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _compute_quality_metrics(documents: DataFrame) -> DataFrame:
    keyed = documents.select(
        col("doc_id").cast("long"),
        *key_columns(_group_key("lang", "source")),
        _group_key("lang", "source").alias("by_source"),
        _group_key("lang").alias("by_language"),
        to_utf8_bytes().alias("data"),
    )
    passthrough_fields = dict(keyed.drop("data").dtypes)

    def compute_metrics(batches: Batches) -> Batches:
        for block, texts in iter_text_blocks(batches):
            yield pa.record_batch(
                {name: block[name] for name in passthrough_fields}
                | _compute_text_counts(texts)
            )

    output_fields = passthrough_fields | dict.fromkeys(_COUNT_COLUMNS, "long")
    return keyed.mapInArrow(
        compute_metrics,
        ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()),
    )


def _compute_text_counts(texts: RaggedArray) -> dict[str, np.ndarray]:
    words, vocab = split_words(texts)
    vocab_bytes = RaggedArray.from_binary(vocab)
    counts = {"n_words": words.lengths}
    for name, byte_lookup in _COUNTED_BYTES.items():
        counts[name] = words.sums(
            vocab_bytes.sums(byte_lookup[vocab_bytes.values])[words.values]
        )
    lines = [
        [line for line in texts[row].tobytes().split(b"\n") if line.strip()]
        for row in range(len(texts))
    ]
    counts["n_lines"] = np.array([len(text_lines) for text_lines in lines])
    counts["n_dup_lines"] = counts["n_lines"] - [
        len(set(text_lines)) for text_lines in lines
    ]
    counts["n_repeat_words"] = words.sums(_repeated_ngram_mask(words, len(vocab)))
    return counts


def _repeated_ngram_mask(
    words: RaggedArray, vocab_size: int, width: int = 3
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that repeats within the same text."""
    row_indices = words.owners()
    starts = np.flatnonzero(row_indices[width - 1 :] == row_indices[: 1 - width])
    ngram_ids = row_indices[starts]
    for shift in range(width):
        encoded = pa.array(
            ngram_ids * vocab_size + words.values[starts + shift]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.values), bool)
    mask[starts[:, None] + np.arange(width)] = True
    return mask
