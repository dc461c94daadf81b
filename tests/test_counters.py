"""Running counters are exact without scanning any table, and change log read cost stays bounded."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from layerwatch.streaming import change_log, monitors, monitors_sql
from layerwatch.streaming.counters import Counters
from layerwatch.streaming.job import StreamJob
from tests.support.comparing import assert_matches_sql, run_sql
from tests.support.live import delete_last_commit


@pytest.fixture
def totals(made_up_dir):
    sql = f"""SELECT sum(sent)::BIGINT AS sent, sum(answered)::BIGINT AS answered,
                     (SELECT count(*) FROM result_posts WHERE query_no = 0) AS posts,
                     (SELECT count(DISTINCT (bench_id, print_id, tile_id)) FROM batch_dispatches) AS tiles
              FROM ({monitors_sql.RUN_PROGRESS_SQL})"""
    return run_sql(sql, made_up_dir).to_pylist()[0]


@pytest.fixture
def feeds(new_feed):
    return [new_feed(table, 3) for table in ("batch_dispatches", "result_posts")]


def run_progress_job(job, feeds):
    monitors.track_progress(job, *(feed.stream() for feed in feeds))
    return job


def test_job_stops_when_observed_counters_reach_targets(
    new_job, feeds, totals, monkeypatch
):
    monkeypatch.setattr(
        StreamJob, "read_batches", lambda *_: pytest.fail("the log was read")
    )
    job = run_progress_job(new_job(), feeds)
    stop_event = Event()
    with pytest.raises(ValueError, match="no counter named answers"):
        job.run(until={"answers": 1})
    for feed in feeds:
        feed.deliver()
    with ThreadPoolExecutor(1) as pool:
        job.after_commit.append(lambda: [feed.deliver() for feed in feeds])
        future = pool.submit(
            job.run,
            stop=stop_event,
            until={"sent": totals["sent"], "posts": totals["posts"]},
        )
        try:
            future.result(timeout=90)
        finally:
            stop_event.set()
    assert new_job().counters() == totals


def test_counters_recover_from_crash_without_double_counting(
    new_job, feeds, totals, monkeypatch
):
    run_progress_job(new_job(), feeds).take(*feeds, share=0.3)
    counters_before_crash = new_job().counters()
    with monkeypatch.context() as patch:
        patch.setattr(Counters, "update", lambda *_: None)
        (job := run_progress_job(new_job(), feeds)).take(*feeds, share=0.5)
        delete_last_commit(job, "changes")
    assert new_job().counters() == counters_before_crash != totals
    run_progress_job(new_job(), feeds).take(*feeds)
    assert new_job().counters() == totals


def test_readers_and_job_skip_batches_covered_by_snapshot(
    new_job, feeds, made_up_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "SNAPSHOT_BATCHES", 1)
    run_progress_job(new_job(), feeds).take(*feeds, share=0.5)
    log_dir = tmp_path / "output/changes"
    for file in [*log_dir.glob("batch=*/*"), *log_dir.glob("_manifests/*")]:
        file.write_bytes(b"spoilt for the test")

    monkeypatch.setattr(change_log, "SNAPSHOT_BATCHES", 8)
    run_progress_job(new_job(), feeds).take(*feeds)
    assert_matches_sql(
        monitors.progress_table(new_job()), monitors_sql.RUN_PROGRESS_SQL, made_up_dir
    )
