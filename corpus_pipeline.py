"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. The first stage drops null, empty
and short texts, and the third drops duplicate rows. Null ids, languages and sources pass through,
long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatwire.llm.corpus import apply_text_edits, staging
from heatwire.llm.line_dedup import dedup_lines
from heatwire.llm.near_dedup import drop_near_duplicates
from heatwire.llm.quality import drop_low_quality
from heatwire.llm.queries import pack_for_training, read_documents
from heatwire.llm.substring_dedup import remove_repeated_passages
from heatwire.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents left blank."""
    return apply_text_edits(dedup_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes, and drop documents left blank."""
    return apply_text_edits(remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 4096-token sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_shared_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, pack) = STAGES
    with staging(spark) as stage:
        for _, clean in cleaning_stages:
            docs = stage(clean(spark, docs, sf_dir))
        # Packing materializes its chunks, so the result stays valid after the staging tables are removed.
        return pack(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
