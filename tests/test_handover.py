"""Tests that the staging directory between a job's two stages stays bounded as the input grows."""

from heatwire.sinks.files import StagingLog
from heatwire.storage import NumberedFolder
from heatwire.streaming import wall_clock
from tests.support import finish_stream, process_batch


def test_staging_log_retains_batches_for_three_reads_and_never_purges_previous_runs(
    spark, tmp_path
):
    StagingLog(spark, str(tmp_path)).append(spark.range(1), 0)
    log = StagingLog(spark, str(tmp_path))
    staging_dir = NumberedFolder(spark, str(tmp_path), "batch")
    retained_ids = []
    for batch_id in range(1, 6):
        log.append(spark.range(1), batch_id)
        log.note_read()
        retained_ids.append(staging_dir.numbers())
    assert retained_ids[2:] == [[3, 2, 1, 0], [4, 3, 2, 0], [5, 4, 3, 0]]


def test_job_purges_consumed_batches_and_resumes_without_them(spark, feed):
    def start_job():
        return wall_clock.rise_alerts(
            feed.stream(), feed.sink, feed.checkpoint, interval_s=0.2
        )

    with start_job() as job:
        alerts = process_batch(feed, job, "a,1,5")
        last_batch_id = job.queries[-1].lastProgress.batchId
        job.wait_for(lambda progress: progress.batchId >= last_batch_id + 3)
        assert (
            NumberedFolder(spark, f"{feed.checkpoint}/prepared", "batch").numbers()
            == []
        )
    with start_job() as job:
        # The reading of 4 counts as a decrease only if the previous value of 5 was restored from state.
        alerts += process_batch(feed, job, "a,2,4", "b,2,1") + finish_stream(feed, job)
    assert sorted(alert[0] for alert in alerts) == ["a", "b"]
