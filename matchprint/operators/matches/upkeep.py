"""The stored match table and the aggregate tables that are incrementally maintained from it.

Each aggregate table records the match table version that it reflects, and a refresh processes the
matches written since that version. Refreshes are therefore idempotent: rerunning one, even after a
crash, neither misses nor double-counts a change.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, struct, unix_seconds, when

from matchprint.operators.changes import get_effective_changes
from matchprint.operators.matches.league import HISTORY_ORDER, SEAT_COLUMNS, League
from matchprint.operators.matches.meetings import (
    MIN_MEETINGS,
    merge_pair_counts,
    pair_counts,
    build_records_from_counts,
)
from matchprint.operators.matches.streaks import (
    summarize_streaks_by_period,
    compute_win_streak_stats,
)
from matchprint.operators.skew import unite
from matchprint.sources.schemas import COLUMNS_BY_FILE, MATCH_FILE
from matchprint.sources.scratch import materialize
from matchprint.sources.stored import StoredTable, prefilter_by_batch, semi_join_batch

_MATCH_COLUMNS = tuple(COLUMNS_BY_FILE[MATCH_FILE])
_SUMMARY_KEYS = ["player_id", "period"]
_SECONDS_PER_PERIOD = 7 * 24 * 3600
_UNTIMED_PERIOD = -(1 << 62)


def _period() -> Column:
    """Return a match's week index. Matches with a null timestamp sort first, as in player histories."""
    week = floor(
        unix_seconds(col("finished_at").cast("timestamp")) / _SECONDS_PER_PERIOD
    )
    return coalesce(week, lit(_UNTIMED_PERIOD)).alias("period")


class StoredMatches:
    """The match table, tracking the last change that upserted or soft-deleted each match."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, key=["match_id"])

    def initialize(self, matches: DataFrame) -> None:
        """Write the initial matches if the table does not exist."""
        if not self.table.exists():
            self.table.replace(
                matches.selectExpr(
                    *_MATCH_COLUMNS,
                    "CAST(NULL AS BIGINT) AS change_id",
                    "CAST(NULL AS TIMESTAMP) AS changed_at",
                    "false AS is_deleted",
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, keeping the latest per match by `changed_at`, then `change_id`."""
        existing = self.table.read()
        order_cols = ["changed_at", "change_id"]
        self.table.upsert(
            get_effective_changes(
                changes.select(*existing.columns), existing, ["match_id"], order_cols
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted matches with their `last_change_id`."""
        active_matches = self.table.read(version).where(~col("is_deleted"))
        return active_matches.select(
            *_MATCH_COLUMNS, col("change_id").alias("last_change_id")
        )

    def altered_since(self, version: int, columns: list[str]) -> DataFrame:
        """Return (`match_id`, `before`, `after`) for matches whose `columns` changed since `version`.

        `before` or `after` is null if the match was absent or deleted at that point.
        """
        values = when(~col("is_deleted"), struct(*columns))
        after = self.table.written_since(version).select(
            "match_id", values.alias("after")
        )
        before = self.table.read(version).select("match_id", values.alias("before"))
        joined = after.join(before, "match_id", "left")
        return materialize(joined.where(~col("before").eqNullSafe(col("after"))))


class StoredPairCounts:
    """Head-to-head win counts for all opponent pairs, including those below the meeting threshold."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, key=["low", "high"], order=["low", "high"], is_narrow=True
        )

    def add(self, deltas: DataFrame, **properties) -> None:
        """Add signed deltas to the pair counts, rewriting only the pairs that change."""
        if self.table.exists():
            deltas = materialize(deltas.where("low_wins != 0 OR high_wins != 0"))
            existing = self.table.read_touched(deltas, *self.table.key)
            deltas = merge_pair_counts(unite(existing, deltas))
        self.table.upsert(deltas, **properties)

    def refresh(self, league: League, matches: StoredMatches) -> None:
        """Refresh incrementally from `matches`, recounting only those whose winner changed."""
        processed_version = self.table.properties.get("matches_version")
        current_version = matches.table.version
        if processed_version is None:
            self.add(
                pair_counts(league.with_matches(matches.read())),
                matches_version=current_version,
            )
        elif processed_version < current_version:
            changes = matches.altered_since(processed_version, ["radiant_won"])
            results = materialize(
                semi_join_batch(
                    league.results.select(*SEAT_COLUMNS), changes, "match_id"
                )
            )
            before, after = (
                pair_counts(
                    League(league.players, changes.select("match_id", state), results)
                )
                for state in ("before.*", "after.*")
            )
            self.add(
                merge_pair_counts(after, removed=before),
                matches_version=current_version,
            )

    def records(self, min_meetings: int = MIN_MEETINGS) -> DataFrame:
        """Build head-to-head records from the stored counts."""
        return build_records_from_counts(self.table.read(), min_meetings)


class StoredStreaks:
    """Per-player `compute_win_streak_stats` output and the period summaries it is merged from.

    When a match changes, only its period is recomputed, regardless of its players' history lengths.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, f"{path}/figures", key=["player_id"])
        self.periods = StoredTable(
            spark, f"{path}/periods", key=_SUMMARY_KEYS, order=_SUMMARY_KEYS
        )

    def repair(
        self, league: League, changes: DataFrame, only_added: bool = False, **properties
    ) -> None:
        """Recompute streak stats for the players of changed matches.

        `changes` holds the old and new (`match_id`, `finished_at`) of those matches. With `only_added`,
        the changes are insert-only, so every affected row is rewritten and none needs to be deleted.
        """
        changed_results = prefilter_by_batch(league.results, changes, "match_id").join(
            changes, "match_id"
        )
        affected_keys = materialize(
            league.of_known_players(
                changed_results.select("player_id", _period()).distinct()
            )
        )
        matches = league.matches.withColumn("period", _period())
        matches = materialize(
            matches.join(
                affected_keys.select("period").distinct(), "period", "left_semi"
            )
        )
        results = prefilter_by_batch(
            prefilter_by_batch(league.results, matches, "match_id"),
            affected_keys,
            "player_id",
        )
        outcomes = (
            League(league.players, matches, results)
            .outcomes()
            .select(*_SUMMARY_KEYS, *HISTORY_ORDER)
        )
        summaries = summarize_streaks_by_period(
            materialize(outcomes.join(affected_keys, _SUMMARY_KEYS, "left_semi"))
        )
        self.periods.upsert(summaries, clear=None if only_added else affected_keys)

        affected_players = affected_keys.select("player_id").distinct()
        stats = compute_win_streak_stats(
            self.periods.read_touched(affected_players, "player_id")
        )
        self.table.upsert(
            stats, clear=None if only_added else affected_players, **properties
        )

    def refresh(self, league: League, matches: StoredMatches) -> None:
        """Refresh incrementally from `matches`.

        Only inserts, deletes and changes to a match's winner or timestamp affect streaks.
        """
        processed_version = self.table.properties.get("matches_version")
        current_version = matches.table.version
        league = league.with_matches(matches.read())
        if processed_version is None:
            outcomes = (
                league.outcomes()
                .dropna(subset="player_id")
                .withColumn("period", _period())
            )
            self.periods.replace(
                league.of_known_players(summarize_streaks_by_period(outcomes))
            )
            self.table.replace(
                compute_win_streak_stats(self.periods.read()),
                matches_version=current_version,
            )
        elif processed_version < current_version:
            changes = matches.altered_since(
                processed_version, ["radiant_won", "finished_at"]
            )
            match_states = changes.selectExpr(
                "match_id", "inline(array_compact(array(before, after)))"
            )
            self.repair(league, match_states, matches_version=current_version)
