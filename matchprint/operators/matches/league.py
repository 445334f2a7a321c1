"""The players, matches and results tables, and the match outcomes derived from them."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds, broadcast_if_small
from matchprint.session import max_broadcast_rows, run_concurrently, task_count_for_rows

ROLES = (1, 2, 3, 4, 5)
STATISTICS = ("gold", "kill", "death", "assist")
SEAT_COLUMNS = ("player_id", "match_id", "is_radiant")
OUTCOME_COLUMNS = ("player_id", "player_name", "match_id", "finished_at", "is_winner")

# Timestamps are not unique, so break ties by match id and then by outcome (undecided, lost, won).
HISTORY_ORDER = ("finished_at", "match_id", "is_winner")


def _with_outcome(df: DataFrame) -> DataFrame:
    # A filter on `is_radiant = radiant_won` would become a second join key against matches, and Spark
    # would reshuffle rows already partitioned by match into partitions of unbounded size.
    same_side = "(is_radiant AND radiant_won) OR NOT (is_radiant OR radiant_won)"
    return df.selectExpr("*", f"{same_side} AS is_winner")


@dataclass(frozen=True)
class League:
    """The three match analytics tables, with the schemas defined in `sources.schemas`.

    A *participation* is a result row whose player and match both exist. Rows are not deduplicated:
    a duplicate counts as another participation. Ids are unique in `players` and in `matches`.
    """

    players: DataFrame
    matches: DataFrame
    results: DataFrame

    @cached_property
    def seat_count(self) -> int:
        """The number of result rows, used to choose partition counts."""
        return self.results.count()

    @cached_property
    def busy_accounts(self) -> Crowds:
        """The hot `player_id` keys, which have too many result rows for a single task."""
        return Crowds.for_merging(self.results, ["player_id"], self.seat_count)

    def with_matches(self, matches: DataFrame) -> "League":
        """Return a copy of the league with `matches` replaced."""
        return replace(self, matches=matches)

    def with_results(self, results: DataFrame) -> "League":
        """Return a copy of the league with `results` replaced."""
        return replace(self, results=results)

    def outcomes(self) -> DataFrame:
        """Join results to matches and add `is_winner`, which is null if undecided.

        Players are not joined here. Operators do that last, with `of_known_players`, once
        aggregation has reduced each hot key to a few rows.
        """
        return _with_outcome(self.results.join(self.matches, "match_id"))

    def names(self) -> DataFrame:
        """Return the `player_id` and `player_name` of every known player."""
        return self.players.selectExpr("player_id", "name AS player_name")

    def of_known_players(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose `player_id` exists in `players`."""
        return df.join(self.players.select("player_id"), "player_id").select(
            *df.columns
        )

    def of_known_pairs(self, pairs: DataFrame) -> DataFrame:
        """Keep the rows whose `low` and `high` ids both exist in `players`. Hot keys are salted."""
        spark = pairs.sparkSession
        player_count = self.players.count()
        # Without a broadcast, the join sorts the pairs, of which there are a few per result row.
        num_tasks = (
            task_count_for_rows(spark, self.seat_count)
            if player_count > max_broadcast_rows(spark)
            else None
        )
        hot_players = Crowds.for_lookups(self.results, ["player_id"], player_count)
        valid_pairs = pairs
        player_ids = broadcast_if_small(self.players.select("player_id"), player_count)
        for key, salt in (("low", "high"), ("high", "low")):
            joined = hot_players.lookup(
                valid_pairs.withColumnRenamed(key, "player_id"),
                player_ids,
                salt_by=salt,
                tasks=num_tasks,
            )
            valid_pairs = joined.withColumnRenamed("player_id", key)
        return valid_pairs.select(*pairs.columns)

    def of_known_seats(self, df: DataFrame) -> DataFrame:
        """Filter like `of_known_players`, but salt hot players by `match_id` to handle skew."""
        hot_players = Crowds.hot_keys(self.results, ["player_id"])
        return hot_players.lookup(
            df, self.players.select("player_id"), "match_id"
        ).select(*df.columns)

    def seats(self) -> DataFrame:
        """Return one row per known player and match, with the match's columns.

        Participations are counted by side (`radiant`, `dire`) and by outcome (`won`, `lost`).
        """
        side_counts = self.results.groupBy("match_id", "player_id").agg(
            expr("count_if(is_radiant) AS radiant"),
            expr("count_if(NOT is_radiant) AS dire"),
        )
        return self.of_known_seats(
            side_counts.join(self.matches, "match_id")
        ).selectExpr(
            "*",
            "CASE radiant_won WHEN true THEN radiant WHEN false THEN dire ELSE 0 END AS won",
            "CASE radiant_won WHEN true THEN dire WHEN false THEN radiant ELSE 0 END AS lost",
        )

    def participations(self) -> DataFrame:
        """Return the outcomes of known players, with their names. Hot players and matches are salted."""
        skew_checks = (
            partial(Crowds.hot_keys, self.results, [key])
            for key in ("player_id", "match_id")
        )
        hot_players, hot_matches = run_concurrently(
            self.results.sparkSession, *skew_checks
        )
        named_results = hot_players.lookup(
            self.results, self.names(), salt_by="match_id"
        )
        return _with_outcome(
            hot_matches.lookup(named_results, self.matches, salt_by="player_id")
        )

    def histories(self, outcomes: DataFrame | None = None) -> Sequences:
        """Return each player's outcomes in chronological order. Pass `outcomes` to use a subset."""
        df = self.outcomes() if outcomes is None else outcomes
        has_player = col("player_id").isNotNull()
        return Sequences.of(
            df.where(has_player).select("player_id", *HISTORY_ORDER),
            keys=["player_id"],
            order=HISTORY_ORDER,
            crowds=Crowds.hot_keys(self.results.where(has_player), ["player_id"]),
        )
