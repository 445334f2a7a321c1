"""Streaming match statistics. Each job exposes `follow`, which returns a stream writer, and `read`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from matchprint.functions.dates import utc_day
from matchprint.operators.matches.league import OUTCOME_COLUMNS, SEAT_COLUMNS, League
from matchprint.operators.matches.meetings import count_new_pairs
from matchprint.operators.matches.upkeep import StoredPairCounts, StoredStreaks
from matchprint.operators.skew import unite
from matchprint.sources.scratch import materialize
from matchprint.sources.stored import StoredTable, semi_join_batch
from matchprint.streaming.batches import create_foreach_batch_writer, is_batch_pending

_MATCH_OUTCOME_COLUMNS = ("match_id", "radiant_won", "finished_at")


class StreamingOutcomes:
    """Join separate streams of player results and matches into participation records.

    Each match arrives once, so a result is joined either immediately or when its match arrives.
    Unlike a stream-stream join, this buffers a result only while it is unmatched.
    """

    def __init__(self, players: DataFrame, work_dir: str) -> None:
        spark = players.sparkSession
        self.players, self.work_dir = players, work_dir
        self.outcomes = StoredTable(spark, f"{work_dir}/outcomes")
        self.waiting = StoredTable(
            spark, f"{work_dir}/waiting_results", key=["match_id"]
        )
        self.matches = StoredTable(spark, f"{work_dir}/matches")

    def follow(self, results: DataFrame, matches: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each outcome once both its result and its match have arrived."""
        result_events = results.dropna(subset=["player_id", "match_id"]).select(
            struct(*SEAT_COLUMNS).alias("seat")
        )
        match_events = matches.select(struct(*_MATCH_OUTCOME_COLUMNS).alias("decision"))
        events = result_events.unionByName(match_events, allowMissingColumns=True)
        return create_foreach_batch_writer(events, self.work_dir, self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of result and match events."""
        new_results = events.where("seat IS NOT NULL").select("seat.*")
        new_matches = events.where("decision IS NOT NULL").select("decision.*")
        results, matches = new_results, new_matches
        if self.matches.exists():
            results = results.unionByName(self.waiting.read())
            matches = matches.unionByName(self.matches.read())

        if is_batch_pending(self.outcomes, batch_id):
            joined = League(self.players, matches, results).participations()
            self.outcomes.append(joined.select(*OUTCOME_COLUMNS), batch_id=batch_id)
        if is_batch_pending(self.waiting, batch_id):
            unmatched = new_results.join(matches, "match_id", "left_anti")
            self.waiting.append(unmatched, clear=new_matches, batch_id=batch_id)
        if is_batch_pending(self.matches, batch_id):
            self.matches.append(new_matches, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return all outcomes written so far."""
        return self.outcomes.read()


class StreamingHeadToHead:
    """Maintain head-to-head records from a stream of results, using the league's players and matches."""

    def __init__(self, league: League, work_dir: str) -> None:
        spark = league.players.sparkSession
        self.league, self.work_dir = league, work_dir
        self.counts = StoredPairCounts(spark, f"{work_dir}/pair_counts")
        self.seats = StoredTable(spark, f"{work_dir}/seats", order=["match_id"])

    def follow(self, results: DataFrame) -> DataStreamWriter:
        """Return a writer that updates pair counts. A match's results may arrive arbitrarily far apart."""
        return create_foreach_batch_writer(
            results.select(*SEAT_COLUMNS).dropna(), self.work_dir, self.apply
        )

    def apply(self, results: DataFrame, batch_id: int) -> None:
        """Add counts for the pairs that new results form with new or stored results of the same match."""
        if is_batch_pending(self.counts.table, batch_id):
            # Materialize the micro-batch so that each action does not re-read it from the source.
            results = materialize(results)
            affected = results.withColumn("is_new", lit(True))
            if self.seats.exists():
                stored = materialize(
                    semi_join_batch(self.seats.read(), results, "match_id")
                )
                affected = affected.unionByName(stored.withColumn("is_new", lit(False)))
            count_deltas = count_new_pairs(
                self.league.with_results(affected), col("is_new")
            )
            self.counts.add(count_deltas, batch_id=batch_id)
        if is_batch_pending(self.seats, batch_id):
            self.seats.append(results, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current head-to-head records."""
        return self.counts.records()


class StreamingStreaks:
    """Maintain win streak statistics from a stream of matches, using the league's players and results."""

    def __init__(self, league: League, work_dir: str) -> None:
        spark = league.players.sparkSession
        self.league, self.work_dir = league, work_dir
        self.streaks = StoredStreaks(spark, f"{work_dir}/streaks")
        self.matches = StoredTable(spark, f"{work_dir}/matches")

    def follow(self, matches: DataFrame) -> DataStreamWriter:
        """Return a writer that updates streaks, placing late-arriving matches in event-time order."""
        return create_foreach_batch_writer(
            matches.select(*_MATCH_OUTCOME_COLUMNS), self.work_dir, self.apply
        )

    def apply(self, matches: DataFrame, batch_id: int) -> None:
        """Store the micro-batch, then update the streaks of the affected players."""
        if is_batch_pending(self.matches, batch_id):
            self.matches.append(matches, batch_id=batch_id)
        if is_batch_pending(self.streaks.table, batch_id):
            current_league = self.league.with_matches(self.matches.read())
            self.streaks.repair(
                current_league, matches, only_added=True, batch_id=batch_id
            )

    def read(self) -> DataFrame:
        """Return the current win streak statistics."""
        return self.streaks.table.read()


class StreamingDailyMatches:
    """Aggregate matches by UTC day, keeping one row of streaming state per day."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.work_dir = work_dir
        self.days = StoredTable(spark, f"{work_dir}/days", key=["day"])

    def follow(self, matches: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the days affected by each batch, however late the data arrives."""
        duration = col("duration_sec")
        daily_stats = (
            matches.dropna(subset="finished_at")
            .groupBy(utc_day("finished_at").alias("day"))
            .agg(
                count("*").alias("games"),
                count("radiant_won").alias("decided_games"),
                count_if("radiant_won").alias("radiant_wins"),
                avg(when(duration > 0, duration)).alias("avg_duration_sec"),
            )
        )
        return create_foreach_batch_writer(
            daily_stats, self.work_dir, self.apply
        ).outputMode("update")

    def apply(self, daily_stats: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals. The write is idempotent and also commits the streaming state."""
        self.days.upsert(daily_stats, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current daily statistics."""
        return self.days.read()


class StreamingSessions:
    """Sessionize a stream of results by player. Inactivity longer than `gap_sec` ends a session.

    Sessions are the only state. New rows are pre-aggregated into time buckets of `gap_sec`, whose
    rows always belong to one session. This bounds each player's window partition by the time range
    covered, however active the account is.
    """

    def __init__(self, league: League, work_dir: str, gap_sec: int = 2 * 3600) -> None:
        self.league = league
        self.work_dir = work_dir
        self.gap_sec = gap_sec
        self.sessions = StoredTable(
            league.players.sparkSession,
            f"{work_dir}/sessions",
            key=["player_id"],
            order=["player_id"],
        )

    def follow(self, results: DataFrame) -> DataStreamWriter:
        """Return a writer that updates sessions. A late-arriving row may extend a session or merge two."""
        return create_foreach_batch_writer(
            results.select(*SEAT_COLUMNS), self.work_dir, self.apply
        )

    def apply(self, results: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch into the stored sessions of the affected players."""
        if not is_batch_pending(self.sessions, batch_id):
            return
        time_bucket = floor(unix_seconds("finished_at") / self.gap_sec).alias("slot")
        intervals = (
            self.league.with_results(results)
            .outcomes()
            .dropna(subset="finished_at")
            .groupBy("player_id", time_bucket)
            .agg(
                F.min("finished_at").alias("started_at"),
                F.max("finished_at").alias("ended_at"),
                count("*").alias("games"),
                count_if("is_winner").alias("wins"),
            )
        )
        intervals = self.league.of_known_players(intervals).drop("slot")
        if self.sessions.exists():
            intervals = materialize(intervals)
            intervals = unite(
                semi_join_batch(self.sessions.read(), intervals, "player_id"), intervals
            )
        self.sessions.upsert(self._merged(intervals), batch_id=batch_id)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        player_window = Window.partitionBy("player_id").orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("started_at") - unix_micros(max_prior_end)
        session_start = when(gap_micros <= self.gap_sec * 1_000_000, None).otherwise(
            col("started_at")
        )
        return (
            intervals.withColumn("opening", session_start)
            .withColumn("started_at", F.max("opening").over(player_window))
            .groupBy("player_id", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("games").alias("games"),
                F.sum("wins").alias("wins"),
            )
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self.sessions.read()
