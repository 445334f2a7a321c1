"""Tests that stored state is up to date after every micro-batch and that small batches touch little of it."""

from datetime import timedelta

import pytest

from matchprint.operators.matches.league import League
from matchprint.operators.matches.meetings import compute_records_by_account
from matchprint.operators.matches.upkeep import StoredPairCounts
from matchprint.plans import streams
from matchprint.sources.stored import StoredTable, prefilter_by_batch, semi_join_batch
from matchprint.sources.tables import read_league, read_table
from matchprint.streaming.copies import StreamingCorpus
from matchprint.streaming.matches import StreamingHeadToHead, StreamingStreaks
from tests.awkward_tables import GUEST_PLAYER_ID, START
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.test_worked_examples import write_league_tables


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_records_and_streaks_are_current_after_each_batch(spark, data_dirs, tmp_path):
    league = read_league(spark, data_dirs["awkward"])
    head_to_head_job = StreamingHeadToHead(league, f"{tmp_path}/records")
    streaks_job = StreamingStreaks(league, f"{tmp_path}/streaks")
    results = league.results.dropna(subset=["player_id", "match_id", "is_radiant"])
    for batch_id in range(3):
        head_to_head_job.apply(
            results.where(f"pmod(hash(player_id, match_id), 3) = {batch_id}"), batch_id
        )
        cumulative_league = league.with_results(
            results.where(f"pmod(hash(player_id, match_id), 3) <= {batch_id}")
        )
        assert (
            collect_sorted_rows(head_to_head_job.counts.records(1))
            == collect_sorted_rows(compute_records_by_account(cumulative_league, 1))
            != []
        )

        streaks_job.apply(
            league.matches.where(f"pmod(match_id, 3) = {batch_id}"), batch_id
        )
        processed_matches_sql = (
            f"(FROM game_matches WHERE (match_id % 3 + 3) % 3 <= {batch_id})"
        )
        query = streams.STREAM_WIN_STREAKS_SQL.replace(
            "game_matches", processed_matches_sql
        )
        assert_matches_sql(streaks_job.read().toArrow(), query, data_dirs["awkward"])


def test_changes_are_deduplicated_across_batches(spark, data_dirs, tmp_path):
    files, changes = (
        read_table(spark, data_dirs["awkward"], f"source_{name}")
        for name in ("files", "changes")
    )
    job = StreamingCorpus(files, str(tmp_path))
    for batch_id, predicate in enumerate(["change_id >= 30", "change_id < 50"]):
        job.apply(changes.where(predicate), batch_id)
    assert_matches_sql(
        job.read().toArrow(), streams.STREAM_SOURCE_VERSIONS_SQL, data_dirs["awkward"]
    )


def test_late_guest_match_recomputes_only_its_own_week(spark, tmp_path):
    games = [
        (START + timedelta(days=2 * day), [GUEST_PLAYER_ID], [10 + day % 7], day != 20)
        for day in range(60)
    ]
    league = read_league(spark, write_league_tables(tmp_path, games))
    job = StreamingStreaks(league, f"{tmp_path}/state")
    job.apply(league.matches.where("match_id != 20"), 0)
    assert collect_sorted_rows(job.read().where(f"player_id = {GUEST_PLAYER_ID}")) == [
        (GUEST_PLAYER_ID, 1, 59, 59.0, 59)
    ]

    # Filter out the results of other weeks so the job has to rely on their stored summaries.
    job = StreamingStreaks(
        league.with_results(league.results.where("match_id BETWEEN 16 AND 24")),
        job.work_dir,
    )
    job.apply(league.matches.where("match_id = 20"), 1)
    assert collect_sorted_rows(job.streaks.table.written_since(1)) == [
        (GUEST_PLAYER_ID, 2, 39, 29.5, 39),
        (16, 1, 1, 1.0, 0),
    ]
    assert job.streaks.periods.written_since(1).count() == 2


def test_edge_case_matches_write_one_row_per_affected_key(spark, tmp_path):
    matches = spark.sql(
        "VALUES (0, 1L, true), (0, 3L, true), (0, NULL, true), (1, 2L, NULL), (1, 3L, true)"
        " AS t(batch, match_id, radiant_won)"
    ).selectExpr("*", "CAST(NULL AS TIMESTAMP) AS finished_at")
    results = spark.sql(
        "VALUES (1L, 1L, true), (1L, 2L, true), (1L, 3L, true), (1L, 3L, true), (2L, 1L, NULL),"
        " (NULL, 2L, true), (9L, 2L, true), (2L, NULL, true) AS t(player_id, match_id, is_radiant)"
    )
    job = StreamingStreaks(
        League(spark.range(3).toDF("player_id"), matches, results), str(tmp_path)
    )
    for batch_id in range(2):
        job.apply(matches.where(f"batch = {batch_id}").drop("batch"), batch_id)
    assert collect_sorted_rows(job.read()) == [(1, 2, 4, 2.5, 4), (2, 0, 0, None, 0)]
    for table in (job.streaks.periods, job.streaks.table):
        assert spark.read.parquet(f"{table.path}/0*").count() == 3


def test_prefilter_skips_parquet_pages_for_small_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), order=["match_id"])
    table.append(
        spark.range(600_000, numPartitions=1).selectExpr(
            "id * 7919 % 600000 AS match_id"
        )
    )
    for batch_df in (spark.range(5, 600_000, 590_000), spark.range(300_000, 300_100)):
        filtered_df = prefilter_by_batch(
            table.read(), batch_df.toDF("match_id"), "match_id"
        )
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(batch_df)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() <= 60_000


def test_batch_of_edge_case_results_is_read_once(spark, tmp_path):
    matches = spark.sql("VALUES (1L, true), (2L, NULL) AS t(match_id, radiant_won)")
    results = spark.sql(
        "VALUES (0, 1L, 1L, true), (0, 1L, 1L, true), (0, 2L, 1L, false), (0, NULL, 1L, false),"
        " (0, 1L, 2L, true), (2, 2L, 2L, false), (2, 2L, 1L, false), (2, 1L, 1L, false), (2, 9L, 1L, false),"
        " (2, 2L, NULL, false), (2, 0L, 1L, NULL) AS t(batch, player_id, match_id, is_radiant)"
    )
    job = StreamingHeadToHead(
        League(spark.range(3).toDF("player_id"), matches, results), str(tmp_path)
    )
    for batch_id, (batch_size, expected_wins) in enumerate([(5, 2), (0, 2), (6, 4)]):
        batch_df, rows_read = with_read_counter(
            results.where(f"batch = {batch_id}").drop("batch")
        )
        job.apply(batch_df, batch_id)
        assert collect_sorted_rows(job.counts.table.read()) == [
            (1, 2, expected_wins, 0)
        ]
        assert rows_read.value == batch_size


@pytest.mark.parametrize("columns", [["low"], ["low", "high"]])
def test_semi_join_computes_large_batch_key_stats_in_one_pass(cramped, columns):
    pairs = cramped.range(1000, numPartitions=2).selectExpr(
        "nullif(id, 4) AS low", "id + 1 AS high"
    )
    batch_df, rows_read = with_read_counter(pairs.where("high % 2 = 1"))
    matched_df = semi_join_batch(pairs, batch_df, *columns)
    assert rows_read.value == 500
    assert collect_sorted_rows(matched_df) == [
        (low, low + 1) for low in range(0, 1000, 2) if low != 4
    ]


@pytest.mark.parametrize("players", [3, 50])
def test_read_touched_scans_once_and_groups_without_extra_shuffle(
    cramped, tmp_path, players
):
    table = StoredTable(cramped, str(tmp_path), key=["player_id", "period"])
    df = cramped.range(400).selectExpr(
        "id div 4 AS player_id", "id % 4 AS period", "0 AS wins"
    )
    table.replace(df)
    table.upsert(
        df.where("period = 0").replace(0, 1, "wins"), clear=df.where("period < 2")
    )
    table.append(df.where("period = 3"))
    matched_df = table.read_touched(
        cramped.range(players).selectExpr("nullif(id, 1) AS player_id"), "player_id"
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        table.read().where(f"player_id < {players} AND player_id != 1")
    )
    plan = get_final_plan(matched_df.groupBy("player_id").sum("wins"))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan.partition("Window")[0]


def test_stored_records_are_read_in_one_scan(spark, tmp_path):
    counts = StoredPairCounts(spark, str(tmp_path))
    df = spark.range(6, numPartitions=1).selectExpr(
        "id AS low", "id + 1 AS high", "5L AS low_wins", "nullif(id, 4) AS high_wins"
    )
    counts.add(df)
    counts.table.upsert(
        df.where("low < 2").replace(5, 0, "low_wins"), clear=df.where("low IN (1, 2)")
    )
    counts.table.append(df.where("low = 3"))
    counts.table.upsert(df.where("false"))
    reference_table = StoredTable(spark, str(tmp_path), key=["low", "high"])
    assert collect_sorted_rows(counts.table.read()) == collect_sorted_rows(
        reference_table.read()
    )
    assert collect_sorted_rows(counts.table.written_since(1)) == [
        (0, 1, 0, 0),
        (1, 2, 0, 1),
        (3, 4, 5, 3),
    ]
    plan = get_final_plan(counts.records())
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_winners_and_losers_come_from_one_scan(spark, data_dirs):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(
        compute_records_by_account(read_league(session, data_dirs["small"]))
    )
    assert plan.count("is_radiant:boolean") == plan.count("radiant_won:boolean") == 1
