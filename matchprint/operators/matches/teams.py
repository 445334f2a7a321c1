"""Teammate and lineup analysis. A *team* is the set of known players on one side of a decided match."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    min_by,
    sort_array,
)

from matchprint.operators.graphs import connected_components
from matchprint.operators.matches.league import League
from matchprint.operators.skew import (
    Crowds,
    join_group_totals,
    unite,
    with_group_totals,
)
from matchprint.session import task_count
from matchprint.sources.scratch import materialize

MIN_TEAMS = 5

_TEAM_KEYS = ["match_id", "is_winner"]

# Subsets are enumerated for teams up to this size: at most 91 subsets of three to five players.
_MAX_ENUMERATED_TEAM_SIZE = 7


@dataclass(frozen=True)
class Teams:
    """A league's teams, keyed by `match_id` and `is_winner`.

    `listed` holds normal-sized teams, with their sorted player ids in `team`. Corrupt data can produce
    teams of thousands, too large to enumerate subsets for; `oversized` holds these, one row per player.
    """

    listed: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(cls, league: League) -> "Teams":
        """Build the league's teams, deduplicating rows. Unknown accounts are not filtered out yet."""
        skewed_keys = Crowds.for_pairing(league.results, ["match_id"])
        members = league.outcomes().select(*_TEAM_KEYS, "player_id").dropna()
        team = sort_array(collect_set("player_id")).alias("team")
        teams_df = skewed_keys.ordinary(members).repartition(
            task_count(members.sparkSession), "match_id"
        )
        teams_df = materialize(teams_df.groupBy(*_TEAM_KEYS).agg(team))
        is_enumerable = F.size("team") <= _MAX_ENUMERATED_TEAM_SIZE
        if not skewed_keys and teams_df.where(~is_enumerable).isEmpty():
            return cls(teams_df, None)
        oversized = unite(
            _explode_members(teams_df.where(~is_enumerable)),
            skewed_keys.crowded(members).distinct(),
        )
        return cls(teams_df.where(is_enumerable), materialize(oversized))

    def members(self) -> DataFrame:
        """Return one row per team and player."""
        members = _explode_members(self.listed)
        return members if self.oversized is None else unite(members, self.oversized)

    def frequent_sets(self, sizes: Sequence[int], min_teams: int) -> DataFrame:
        """Return (`player_ids`, `teams`, `wins`) for the frequent player sets of the given sizes.

        A set is frequent if it occurs in at least `min_teams` teams. Sets that occur in a normal-sized
        team are also counted in the oversized teams; any others must be frequent in those alone.
        """
        counts = _count_subsets(self.listed, sizes)
        if self.oversized is not None:
            counts = materialize(counts)
            mined_itemsets = _mine_frequent_itemsets(self.oversized, sizes, min_teams)
            counts = (
                unite(counts, _count_itemset_support(counts, self.oversized))
                .unionByName(mined_itemsets.join(counts, "player_ids", "left_anti"))
                .groupBy("player_ids")
                .agg(F.sum("teams").alias("teams"), F.sum("wins").alias("wins"))
            )
        return counts.where(col("teams") >= min_teams)


def _explode_members(teams_df: DataFrame) -> DataFrame:
    return teams_df.select(*_TEAM_KEYS, explode("team").alias("player_id"))


def _record_aggregates() -> list[Column]:
    return [count("*").alias("teams"), count_if("is_winner").alias("wins")]


def _count_subsets(teams_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count team subsets of the given sizes, grouping on scalar columns as they aggregate fastest."""
    slot_cols = [f"seat_{slot}" for slot in range(max(sizes))]
    subset_indices = [
        {"team_size": team_size} | dict(zip(slot_cols, indices))
        for team_size in range(1, _MAX_ENUMERATED_TEAM_SIZE + 1)
        for size in sizes
        for indices in combinations(range(team_size), size)
    ]
    schema = pa.schema(dict.fromkeys(["team_size", *slot_cols], pa.int32()))
    subset_indices = teams_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(subset_indices, schema)
    )
    subsets = teams_df.join(
        broadcast(subset_indices), F.size("team") == col("team_size")
    )
    counts = subsets.groupBy(
        *(get("team", name).alias(name) for name in slot_cols)
    ).agg(*_record_aggregates())
    return counts.select(
        array_compact(array(*slot_cols)).alias("player_ids"), "teams", "wins"
    )


def _count_itemset_support(itemsets: DataFrame, members: DataFrame) -> DataFrame:
    """Count the teams in `members` containing each itemset, checking only its rarest player's teams."""
    exploded_player_id = explode("player_ids").alias("player_id")
    rarest_players = (
        itemsets.select("player_ids", exploded_player_id)
        .join(members.groupBy("player_id").count(), "player_id")
        .groupBy("player_ids")
        .agg(min_by("player_id", "count").alias("player_id"), count("*").alias("found"))
        .where("found = size(player_ids)")
    )
    candidates = rarest_players.join(members, "player_id").select(
        "player_ids", *_TEAM_KEYS, exploded_player_id
    )
    overlap_counts = (
        candidates.join(members, [*_TEAM_KEYS, "player_id"])
        .groupBy("player_ids", *_TEAM_KEYS)
        .count()
    )
    return (
        overlap_counts.where("count = size(player_ids)")
        .groupBy("player_ids")
        .agg(*_record_aggregates())
    )


def _mine_frequent_itemsets(
    members: DataFrame, sizes: Sequence[int], min_teams: int
) -> DataFrame:
    """Mine frequent itemsets with Apriori, joining only frequent sets that share all but the last id."""
    candidates = members.select(*_TEAM_KEYS, array("player_id").alias("player_ids"))
    all_frequent = None
    for size in range(1, max(sizes) + 1):
        frequent = (
            candidates.groupBy("player_ids")
            .agg(*_record_aggregates())
            .where(col("teams") >= min_teams)
        )
        frequent = materialize(frequent)
        all_frequent = (
            frequent if all_frequent is None else all_frequent.unionByName(frequent)
        )
        if size == max(sizes) or frequent.isEmpty():
            break
        prefixes = materialize(
            candidates.join(frequent, "player_ids", "left_semi").select(
                *_TEAM_KEYS,
                F.slice("player_ids", 1, size - 1).alias("stem"),
                element_at("player_ids", size).alias("first"),
            )
        )
        pairs = Crowds.for_pairing(prefixes, [*_TEAM_KEYS, "stem"]).join(
            prefixes, prefixes.withColumnRenamed("first", "second"), "first", "second"
        )
        candidates = pairs.where(col("first") < col("second")).select(
            *_TEAM_KEYS, concat("stem", array("first", "second")).alias("player_ids")
        )
    return all_frequent.where(F.size("player_ids").isin(*sizes))


def find_frequent_lineups(
    league: League, sizes: Sequence[int] = (3, 4, 5), min_teams: int = MIN_TEAMS
) -> DataFrame:
    """Return player sets that share at least `min_teams` teams, with their wins and win rate."""
    lineups = materialize(Teams.of(league).frequent_sets(sizes, min_teams))
    members = lineups.select("player_ids", explode("player_ids").alias("player_id"))
    unknown_members = members.join(league.players, "player_id", "left_anti")
    return lineups.join(unknown_members, "player_ids", "left_anti").select(
        "player_ids",
        F.size("player_ids").alias("n_players"),
        "teams",
        "wins",
        (col("wins") / col("teams")).alias("win_rate"),
    )


def find_frequent_teammates(league: League, min_teams: int = MIN_TEAMS) -> DataFrame:
    """Return frequent pairs (`player_a` < `player_b`) with joint and individual `teams` and `wins`."""
    teams = Teams.of(league)
    player_totals = materialize(
        league.of_known_players(
            teams.members().groupBy("player_id").agg(*_record_aggregates())
        )
    )
    pairs = teams.frequent_sets([2], min_teams).selectExpr(
        "player_ids[0] AS player_a", "player_ids[1] AS player_b", "teams", "wins"
    )
    for side, other_side in ("ab", "ba"):
        side_totals = player_totals.toDF(
            f"player_{side}", f"teams_{side}", f"wins_{side}"
        )
        pairs = join_group_totals(
            pairs,
            side_totals,
            [f"player_{side}"],
            f"teams_{side}",
            f"player_{other_side}",
        )
    return pairs


def compute_teammate_synergy(league: League, min_teams: int = MIN_TEAMS) -> DataFrame:
    """Return the joint win rate of frequent teammates and the mean of their individual win rates."""
    return find_frequent_teammates(league, min_teams).selectExpr(
        "player_a",
        "player_b",
        "teams",
        "wins",
        "wins / teams AS win_rate",
        "(wins_a / teams_a + wins_b / teams_b) / 2 AS expected_rate",
    )


def find_teammate_groups(
    league: League, min_teams: int = MIN_TEAMS, min_share: float = 0.25
) -> DataFrame:
    """Find connected components of teammates who share at least `min_share` of each player's teams."""
    edges = find_frequent_teammates(league, min_teams).where(
        col("teams") >= greatest("teams_a", "teams_b") * min_share
    )
    components = materialize(
        connected_components(
            edges.selectExpr("player_a AS source", "player_b AS target")
        )
    )
    groups = with_group_totals(
        components,
        ["component"],
        "node",
        circle_id=F.min("node"),
        circle_size=count("*"),
    )
    return groups.selectExpr("node AS player_id", "circle_id", "circle_size")
