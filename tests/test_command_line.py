"""Tests for running jobs from the CLI. URLs are placeholders, and no test connects to them."""

import pytest

from heatwire.cli import JOBS, main, store_at, topic_at
from heatwire.sinks.stores import RedisStore, SearchStore
from heatwire.sources.topics import KafkaTopic
from tests.support import assert_rows_equal


@pytest.mark.parametrize("job", JOBS)
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"usage: heatwire {job}" in capsys.readouterr().out


def test_batch_job_writes_word_counts(spark, tmp_path):
    (tmp_path / "text.txt").write_text("to be or\nnot to be")
    main(
        [
            "store-word-counts",
            f"--text-path={tmp_path / 'text.txt'}",
            f"--table-path={tmp_path / 'counts'}",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")),
        [("to", 2), ("be", 2), ("or", 1), ("not", 1)],
    )


def test_url_scheme_selects_connector(spark):
    assert topic_at(spark, "kafka://one.invalid:1,two.invalid:2/t") == KafkaTopic(
        "one.invalid:1,two.invalid:2", "t"
    )
    assert store_at(spark, "redis://cache.invalid/0") == RedisStore(
        "redis://cache.invalid/0"
    )
    assert store_at(spark, "https://search.invalid") == SearchStore(
        "https://search.invalid"
    )
