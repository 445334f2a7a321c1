"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from matchprint.plans import copy_reports, copy_search, match_upkeep, streams
from matchprint.plans.catalog import discover_jobs, get_job_sql
from matchprint.plans.corpus_audits import winnowing_parameter_sweep
from matchprint.plans.corpus_upkeep import plagiarism_report_resume
from matchprint.plans.learning import threshold_evaluation
from tests.comparing import assert_matches_sql, parametrize_jobs

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_job_sql(job)]
JOBS_WITHOUT_SQL = [job for job in discover_jobs().values() if not get_job_sql(job)]
JOBS_WITH_STATE_OR_FIXED_ROWS = [
    copy_search.copy_lineage,
    copy_search.copy_rings,
    match_upkeep.match_upsert,
    plagiarism_report_resume,
    streams.stream_daily_matches,
    streams.stream_head_to_head,
    threshold_evaluation,
    winnowing_parameter_sweep,
]


@parametrize_jobs(JOBS_WITH_SQL, "awkward", "small")
def test_job_matches_reference_sql(outcome):
    assert_matches_sql(outcome.table, get_job_sql(outcome.job), outcome.data_dir)


@parametrize_jobs(
    [copy_reports.closest_sources, copy_reports.plagiarism_top_pairs], "cramped_medium"
)
def test_ranking_matches_reference_sql_with_many_large_folders(outcome):
    assert_matches_sql(outcome.table, get_job_sql(outcome.job), outcome.data_dir)


@parametrize_jobs(JOBS_WITH_STATE_OR_FIXED_ROWS, "empty")
def test_job_matches_reference_sql_on_empty_input(outcome):
    assert_matches_sql(outcome.table, get_job_sql(outcome.job), outcome.data_dir)


@parametrize_jobs(JOBS_WITHOUT_SQL, "empty")
def test_empty_input_returns_no_rows(outcome):
    assert outcome.table.num_rows == 0
