"""Head-to-head records. A *meeting* pairs a winning and a losing participation in the same match."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from matchprint.operators.graphs import find_directed_triangles
from matchprint.operators.matches.league import ROLES, League
from matchprint.operators.skew import Crowds, reduce_by_key, unite, with_group_totals
from matchprint.session import run_concurrently, task_count_for_rows

MIN_MEETINGS = 5

# A standard match has ten result rows and produces 25 meetings.
_MEETINGS_PER_SEAT = 2.5

# HyperLogLog sketches with 2^13 registers: a standard error of 1.15%, and exact for small sets.
_SKETCH_BITS = 13


def _estimate_meeting_tasks(df: DataFrame, seat_count: int) -> int:
    return task_count_for_rows(df.sparkSession, int(seat_count * _MEETINGS_PER_SEAT))


def meetings(
    league: League,
    within: Sequence[str] = ("match_id",),
    carry: Sequence[str] = (),
    totals: dict[str, Column] | None = None,
    crowds: Crowds | None = None,
    seat_count: int | None = None,
) -> DataFrame:
    """Join winners to losers on `within`, returning those keys, `winner`, `loser` and a `meetings` count.

    Each side is a struct of the account `id`, the `carry` columns, `seats` and the sums in `totals`.
    Unknown accounts are kept, and an account on both sides is paired with itself. Normal matches are
    small and joined directly. Skewed matches are pre-aggregated by account and joined in blocks.
    Rows are repartitioned by match, with the partition count chosen to bound the meetings per task.
    Pass `crowds` and `seat_count` if they can be computed from a cheaper table than the results.
    """
    totals = {"seats": lit(1).cast("long")} | (totals or {})
    if crowds is None:
        crowds = Crowds.for_pairing(league.results, within)
    results = league.results.dropna(subset="player_id").withColumns(totals)
    results = results.selectExpr(*within, "player_id AS id", "is_radiant", *totals)
    num_tasks = _estimate_meeting_tasks(
        results, league.seat_count if seat_count is None else seat_count
    )
    results = crowds.compress(results, list(totals)).repartition(num_tasks, "match_id")
    results = league.with_results(results).outcomes()
    participant = struct("id", *carry, *totals)
    # Filters of the same form let both sides reuse one scan and one shuffle of the results and matches.
    winners = results.where("is_winner IS TRUE").select(
        *within, participant.alias("winner")
    )
    losers = results.where("is_winner IS FALSE").select(
        *within, participant.alias("loser")
    )
    meetings_df = crowds.join(winners, losers, "winner.id", "loser.id")
    return meetings_df.selectExpr("*", "winner.seats * loser.seats AS meetings")


def exclude_self_meetings(meetings_df: DataFrame) -> DataFrame:
    """Filter out meetings whose winner and loser are the same account."""
    return meetings_df.where("winner.id != loser.id")


def with_pair_keys(meetings_df: DataFrame) -> DataFrame:
    """Add the canonical pair key (`low`, `high`) and the `low_won` flag."""
    return meetings_df.selectExpr(
        "*",
        "least(winner.id, loser.id) AS low",
        "greatest(winner.id, loser.id) AS high",
        "winner.id <= loser.id AS low_won",
    )


def _sum_by_pair(
    meetings_df: DataFrame,
    seat_count: int,
    hot_players: Crowds,
    *keys: str,
    **terms: Column,
) -> DataFrame:
    """Sum `low_wins`, `high_wins` and `terms` per pair, with a bounded number of meetings per task.

    Only a pair of `hot_players` can exceed that bound, so those pairs use salted aggregation.
    """
    wins = {
        "low_wins": expr("if(low_won, meetings, 0)"),
        "high_wins": expr("if(low_won, 0, meetings)"),
    }
    pairs = with_pair_keys(meetings_df).withColumns(wins | terms)
    salt = None
    if hot_players:
        for id_col in ("low", "high"):
            salted = hot_players.with_block(
                pairs.withColumn("player_id", col(id_col)), "match_id"
            )
            pairs = salted.withColumnRenamed("block", f"{id_col}_block")
        salt = least("low_block", "high_block")
    reducers = dict.fromkeys(wins | terms, F.sum)
    return reduce_by_key(
        pairs,
        ["low", "high", *keys],
        _estimate_meeting_tasks(meetings_df, seat_count),
        reducers,
        salt,
    )


def _sum_by_opponents(
    league: League, meetings_df: DataFrame, *keys: str, **terms: Column
) -> DataFrame:
    """Apply `_sum_by_pair` to distinct, known players. Salting is only needed with two or more hot players."""
    hot_players = (
        league.busy_accounts
        if league.busy_accounts.count > 1
        else Crowds(["player_id"])
    )
    pair_totals = _sum_by_pair(
        exclude_self_meetings(meetings_df),
        league.seat_count,
        hot_players,
        *keys,
        **terms,
    )
    return league.of_known_pairs(pair_totals)


def pair_counts(league: League, meetings_df: DataFrame | None = None) -> DataFrame:
    """Return (`low`, `high`, `low_wins`, `high_wins`) for each pair of distinct players who have met.

    Pass `meetings_df` to count only a subset of the league's meetings.
    """
    return _sum_by_opponents(
        league, meetings(league) if meetings_df is None else meetings_df
    )


def count_new_pairs(league: League, is_new: Column) -> DataFrame:
    """Return pair counts for the meetings in which at least one of the two results matches `is_new`."""
    meetings_df = meetings(league, totals={"old_seats": (~is_new).cast("long")})
    new_meetings = meetings_df.withColumn(
        "meetings", expr("meetings - winner.old_seats * loser.old_seats")
    )
    return pair_counts(league, new_meetings.where("meetings > 0"))


def merge_pair_counts(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Sum the counts in `added` per pair and subtract those in `removed`."""
    if removed is not None:
        negated = {name: -col(name) for name in ("low_wins", "high_wins")}
        added = unite(added, removed.withColumns(negated))
    return added.groupBy("low", "high").agg(
        F.sum("low_wins").alias("low_wins"), F.sum("high_wins").alias("high_wins")
    )


def _unpivot_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "stack(2, low, high, low_wins + high_wins, low_wins, high, low, low_wins + high_wins, high_wins)"
        " AS (player_id, opponent_id, total_matches, winning_matches)",
        *counts.drop("low", "high", "low_wins", "high_wins").columns,
    )


def _with_win_rate(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "win_rate", try_divide("winning_matches", "total_matches")
    )


def build_records_from_counts(
    counts: DataFrame, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Unpivot pair counts into one record per player and opponent, preserving any extra columns."""
    eligible_pairs = counts.where(expr("low_wins + high_wins") >= max(min_meetings, 1))
    return _with_win_rate(_unpivot_pair_counts(eligible_pairs))


def compute_records_by_account(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Compute meetings, wins and win rate per account and opponent, for pairs with at least `min_meetings`."""
    return build_records_from_counts(pair_counts(league), min_meetings)


def compute_records_by_name(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Compute head-to-head records grouped by player name, treating null as a single name.

    A name can be paired with itself. Each such meeting counts twice, as a win and as a loss.
    Accounts sharing a name map to their smallest id, so names are only joined back after filtering pairs.
    """
    accounts = league.players.select("player_id", struct("name").alias("name"))
    canonical_ids, hot_players, hot_matches = run_concurrently(
        accounts.sparkSession,
        lambda: with_group_totals(
            accounts, ["name"], "player_id", alias=F.min("player_id")
        ).drop("name"),
        lambda: Crowds.hot_keys(league.results, ["player_id"]),
        lambda: Crowds.for_pairing(league.results, ["match_id"]),
    )
    results = hot_players.lookup(league.results, canonical_ids, "match_id")
    merged_league = league.with_results(
        results.selectExpr("alias AS player_id", "match_id", "is_radiant")
    )
    meetings_df = meetings(
        merged_league, crowds=hot_matches, seat_count=league.seat_count
    )
    hot_names = Crowds.for_merging(
        merged_league.results, ["player_id"], league.seat_count
    )
    counts = (
        _sum_by_pair(meetings_df, league.seat_count, hot_names)
        .selectExpr("*", "if(low = high, 1, 2) AS sides")
        .withColumn("total", expr("low_wins + if(low = high, low_wins, high_wins)"))
        .where(col("total") >= min_meetings)
    )
    for id_col in ("low", "high"):
        named_counts = counts.join(
            league.names().withColumnRenamed("player_id", id_col), id_col
        )
        counts = named_counts.drop(id_col).withColumnRenamed("player_name", id_col)
    template = "struct({} AS player_name, {} AS nemesis_name, total AS total_matches, {} AS winning_matches)"
    records = [
        expr(template.format(side, other, f"{side}_wins"))
        for side, other in permutations(["low", "high"])
    ]
    return _with_win_rate(counts.select(inline(F.slice(array(*records), 1, "sides"))))


def compute_records_by_role(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Compute head-to-head records and the mean gold lead for opponents who played the same role."""
    role_league = league.with_results(league.results.where(col("pos").isin(*ROLES)))
    gold = col("gold").cast("long")
    totals = {
        "gold": coalesce(gold, lit(0)),
        "gold_seats": gold.isNotNull().cast("long"),
    }
    meetings_df = meetings(role_league, within=["match_id", "pos"], totals=totals)

    winner, loser = col("winner"), col("loser")
    winner_lead = (
        winner["gold"] * loser["gold_seats"] - loser["gold"] * winner["gold_seats"]
    )
    lead_terms = {
        "lead_sum": when(col("low_won"), winner_lead).otherwise(-winner_lead),
        "lead_count": winner["gold_seats"] * loser["gold_seats"],
    }
    counts = _sum_by_opponents(role_league, meetings_df, "pos", **lead_terms)
    counts = counts.withColumn("low_lead", try_divide("lead_sum", "lead_count"))
    is_low = col("player_id") < col("opponent_id")
    return build_records_from_counts(counts, min_meetings).select(
        "player_id",
        "opponent_id",
        "pos",
        "total_matches",
        "winning_matches",
        when(is_low, col("low_lead"))
        .otherwise(0 - col("low_lead"))
        .alias("avg_gold_lead"),
    )


def find_toughest_opponents(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Find each player's worst matchup with at least `min_meetings`: lowest win rate, most meetings, smallest id."""
    sort_key = struct(
        "win_rate",
        (-col("total_matches")).alias("fewer_meetings"),
        col("opponent_id").alias("nemesis_id"),
        "total_matches",
        "winning_matches",
    )
    hot_players = league.busy_accounts
    num_tasks = task_count_for_rows(league.results.sparkSession, league.seat_count)
    records = hot_players.with_block(
        compute_records_by_account(league, min_meetings), "opponent_id"
    )
    records = records.withColumns({"worst": sort_key, "regular_opponents": lit(1)})
    reducers = {"worst": F.min, "regular_opponents": F.sum}
    worst_records = reduce_by_key(
        records,
        ["player_id"],
        num_tasks,
        reducers,
        col("block") if hot_players else None,
    )
    names = league.players.selectExpr("player_id AS nemesis_id", "name AS nemesis_name")
    return worst_records.join(
        names, col("worst.nemesis_id") == col("nemesis_id")
    ).select(
        "player_id",
        "nemesis_id",
        "nemesis_name",
        "worst.total_matches",
        "worst.winning_matches",
        "worst.win_rate",
        "regular_opponents",
    )


def find_dominance_cycles(records: DataFrame) -> DataFrame:
    """Find 3-cycles in which each player has a winning record against the next, smallest id first."""
    winning_records = records.where(col("winning_matches") * 2 > col("total_matches"))
    cycles = find_directed_triangles(
        winning_records.selectExpr(
            "player_id AS source", "opponent_id AS target", "win_rate AS weight"
        )
    )
    start_index = array_position("nodes", array_min("nodes")).cast("int") - 1
    player_cols = [
        get("nodes", (start_index + offset) % 3).alias(f"player_{suffix}")
        for offset, suffix in enumerate("abc")
    ]
    return cycles.select(*player_cols, array_min("weights").alias("weakest_win_rate"))


def count_outcomes_per_match(league: League, *carry: str) -> DataFrame:
    """Count `won` and `lost` participations per player and match, dropping rows with neither."""
    return (
        league.seats()
        .where("won + lost > 0")
        .select("match_id", "player_id", *carry, "won", "lost")
    )


def estimate_opponents(league: League) -> DataFrame:
    """Return each player's exact meeting count and approximate distinct opponent count.

    This avoids a pairwise join by building one HyperLogLog sketch per match side. A player's
    estimate comes from the union of the opposing sides' sketches.
    """
    won, lost = col("won"), col("lost")
    outcomes = count_outcomes_per_match(league)
    match_sketches = outcomes.groupBy("match_id").agg(
        F.sum(won).alias("winning_seats"),
        F.sum(lost).alias("losing_seats"),
        hll_sketch_agg(when(won > 0, col("player_id")), _SKETCH_BITS).alias("winners"),
        hll_sketch_agg(when(lost > 0, col("player_id")), _SKETCH_BITS).alias("losers"),
    )
    opponent_sketch = (
        when(lost == 0, col("losers"))
        .when(won == 0, col("winners"))
        .otherwise(hll_union("winners", "losers"))
    )
    meeting_count = won * (col("losing_seats") - lost) + lost * (
        col("winning_seats") - won
    )
    player_totals = (
        Crowds.hot_keys(league.results, ["match_id"])
        .lookup(outcomes, match_sketches, "player_id")
        .groupBy("player_id")
        .agg(
            F.sum(meeting_count).alias("meetings"),
            hll_sketch_estimate(hll_union_agg(opponent_sketch)).alias("faced"),
            bool_or((won > 0) & (lost > 0)).cast("int").alias("faced_self"),
        )
    )
    opponent_count = least(
        greatest(col("faced") - col("faced_self"), lit(1)), "meetings"
    )
    return player_totals.where("meetings > 0").select(
        "player_id", "meetings", opponent_count.alias("opponents")
    )
