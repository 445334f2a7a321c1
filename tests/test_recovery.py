"""Tests that stored results are unaffected by batch boundaries, reruns and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchprint.functions.winnowing import Winnowing
from matchprint.operators.copies.upkeep import (
    ResumableReport,
    StoredCorpus,
    StoredReport,
)
from matchprint.operators.matches.upkeep import StoredMatches, StoredPairCounts
from matchprint.plans import corpus_upkeep, match_upkeep, streams, uploads
from matchprint.plans.catalog import get_job_sql
from matchprint.plans.definitions import CURRENT, build_report_ctes
from matchprint.plans.match_reports import participant_outcomes
from matchprint.sources.stored import StoredTable
from matchprint.sources.tables import read_league, read_table
from matchprint.streaming.copies import StreamingAlerts, StreamingCorpus
from matchprint.streaming.matches import (
    StreamingDailyMatches,
    StreamingHeadToHead,
    StreamingOutcomes,
    StreamingSessions,
    StreamingStreaks,
)
from matchprint.streaming.replay import replay
from tests.comparing import assert_matches_sql, collect_sorted_rows

BACKFILLS = [job for name, job in vars(streams).items() if name.startswith("stream_")]


class Crash(Exception):
    """A simulated failure injected by a test."""


def crash_after_commit(table: StoredTable, version: int) -> None:
    """Patch the table to raise `Crash` immediately after committing the given version."""
    original_write = table._write

    def write_then_crash(*args):
        original_write(*args)
        if table.version == version:
            raise Crash

    table._write = write_then_crash


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


@pytest.mark.parametrize(
    "job",
    [
        participant_outcomes,
        uploads.match_csv_load,
        uploads.upload_outcomes_load,
        uploads.csv_quarantine,
        match_upkeep.win_streaks_refresh,
        corpus_upkeep.fingerprint_index_build,
        corpus_upkeep.fingerprint_index_upsert,
    ],
)
def test_job_is_idempotent(spark, data_dir, tmp_path, job):
    job(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path)).toArrow(), get_job_sql(job), data_dir
    )


def test_repeated_player_merge_leaves_names_unchanged(spark, data_dir, tmp_path):
    first, second = (
        collect_sorted_rows(uploads.player_csv_merge(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert second == [(player, name, "unchanged") for player, name, _ in first] != first


def test_merge_handles_out_of_order_and_duplicate_changes(spark, data_dir, tmp_path):
    league = read_league(spark, data_dir)
    changes = read_table(spark, data_dir, "match_changes")
    matches = StoredMatches(spark, f"{tmp_path}/matches")
    counts = StoredPairCounts(spark, f"{tmp_path}/counts")
    matches.initialize(league.matches)
    for predicate in ("change_id >= 40", "change_id >= 20", "true", "true"):
        matches.merge(changes.where(predicate))
        counts.refresh(league, matches)
    assert matches.table.written_since(matches.table.version - 1).isEmpty()
    assert counts.table.written_since(counts.table.version - 1).isEmpty()
    assert_matches_sql(
        matches.read().toArrow(), match_upkeep.MATCH_UPSERT_SQL, data_dir
    )
    assert_matches_sql(
        counts.records().toArrow(), match_upkeep.HEAD_TO_HEAD_REFRESH_SQL, data_dir
    )


def test_refresh_updates_report_and_writes_only_changed_rows(spark, data_dir, tmp_path):
    changes = corpus_upkeep.plagiarism_report_refresh(spark, data_dir, str(tmp_path))
    report = StoredReport(spark, f"{tmp_path}/report").table
    query = f"WITH {CURRENT}, {build_report_ctes('current')} SELECT * EXCLUDE (shared) FROM current_report"
    assert_matches_sql(
        report.read().drop("inspected", "instance").toArrow(), query, data_dir
    )
    assert (
        report.written_since(1).count() == changes.where("status != 'removed'").count()
    )
    assert corpus_upkeep.plagiarism_report_refresh(
        spark, data_dir, str(tmp_path)
    ).isEmpty()


def test_stored_corpus_rejects_mismatched_winnowing_config(spark, data_dir, tmp_path):
    StoredCorpus(spark, str(tmp_path)).initialize(
        read_table(spark, data_dir, "source_files")
    )
    with pytest.raises(ValueError, match="fingerprinted with"):
        StoredCorpus(spark, str(tmp_path), Winnowing(k=5))


def test_report_rows_are_visible_only_after_folder_completes(spark, data_dir, tmp_path):
    files = read_table(spark, data_dir, "source_files")
    report = ResumableReport(spark, str(tmp_path), instalments=3)
    crash_after_commit(report.rows, version=2)
    with pytest.raises(Crash):
        report.write(files)
    completed_folders = report.finished.read()
    expected_count = completed_folders.agg(
        F.sum(col("files") * (col("files") - 1))
    ).first()[0]
    assert report.read().count() == expected_count < report.rows.read().count()

    ResumableReport(spark, str(tmp_path)).write(files)
    assert report.rows.written_since(2).join(completed_folders, "folder").isEmpty()
    query = corpus_upkeep.PLAGIARISM_REPORT_RESUME_SQL
    assert_matches_sql(report.summary().toArrow(), query, data_dir)


def _build_streaming_job_cases(spark, data_dir, work_dir):
    """Map each backfill to its job factory, a getter for the table to crash on, and its input DataFrames."""
    league = read_league(spark, data_dir)
    files = read_table(spark, data_dir, "source_files")
    return {
        streams.stream_participant_outcomes: (
            lambda: StreamingOutcomes(league.players, work_dir),
            lambda job: job.waiting,
            [league.results, league.matches],
        ),
        streams.stream_head_to_head: (
            lambda: StreamingHeadToHead(league, work_dir),
            lambda job: job.counts.table,
            [league.results],
        ),
        streams.stream_win_streaks: (
            lambda: StreamingStreaks(league, work_dir),
            lambda job: job.matches,
            [league.matches],
        ),
        streams.stream_daily_matches: (
            lambda: StreamingDailyMatches(spark, work_dir),
            lambda job: job.days,
            [league.matches],
        ),
        streams.stream_play_sessions: (
            lambda: StreamingSessions(league, work_dir),
            lambda job: job.sessions,
            [league.results],
        ),
        streams.stream_source_versions: (
            lambda: StreamingCorpus(files, work_dir),
            lambda job: job.corpus.table,
            [read_table(spark, data_dir, "source_changes")],
        ),
        streams.stream_plagiarism_alerts: (
            lambda: StreamingAlerts(spark, work_dir),
            lambda job: job.alerts,
            [files],
        ),
    }


@pytest.mark.parametrize("backfill", BACKFILLS)
def test_stream_recovers_from_mid_batch_crash_without_loss_or_duplicates(
    spark, data_dir, tmp_path, backfill
):
    make_job, get_table, inputs = _build_streaming_job_cases(
        spark, data_dir, str(tmp_path)
    )[backfill]
    job = make_job()
    crash_after_commit(get_table(job), version=2)
    with pytest.raises(StreamingQueryException, match="Crash"):
        replay(job.work_dir, job.follow, *inputs)
    resumed_df = backfill(spark, data_dir, job.work_dir)
    assert_matches_sql(resumed_df.toArrow(), get_job_sql(backfill), data_dir)
