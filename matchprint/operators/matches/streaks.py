"""Win and loss streaks.

A streak is a maximal sequence of consecutive wins or consecutive losses in a player's history. An
undecided participation ends a streak; a gap in time does not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchprint.operators.matches.league import HISTORY_ORDER, League
from matchprint.operators.matches.meetings import (
    MIN_MEETINGS,
    with_pair_keys,
    exclude_self_meetings,
    meetings,
)
from matchprint.operators.runs import number_runs, summarize_runs
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds


def _with_win_streak_starts(histories: Sequences) -> tuple[Sequences, Column]:
    """Return the histories with the previous outcome, and a predicate for each streak's first win."""
    is_streak_start = col("is_winner").eqNullSafe(True) & ~col("previous").eqNullSafe(
        True
    )
    return histories.lag("previous", "is_winner"), is_streak_start


def number_streak_groups(
    league: League, histories: Sequences | None = None
) -> DataFrame:
    """Return each participation with `streak_group`, its streak number in the player's history."""
    numbered = number_runs(histories or league.histories(), "is_winner", "streak_group")
    return (
        numbered.lookup(league.names())
        .rows()
        .select(
            "player_id",
            "player_name",
            "match_id",
            col("finished_at").alias("match_finished_at"),
            "is_winner",
            "streak_group",
        )
    )


def winning_runs(league: League) -> DataFrame:
    """Return each win streak with its number, length, and first and last match timestamps."""
    histories, is_streak_start = _with_win_streak_starts(league.histories())
    # Null timestamps sort first, so a streak that contains one has a null start time.
    started_at = when(count("finished_at") == count("*"), F.min("finished_at"))
    numbered = histories.running_sum("streak_no", is_streak_start.cast("int")).lookup(
        league.names()
    )
    return numbered.reduce(
        lambda df: df.where("is_winner")
        .groupBy("player_id", "streak_no", "player_name")
        .agg(
            count("*").alias("winstreak_len"),
            started_at.alias("started_at"),
            F.max("finished_at").alias("ended_at"),
        )
    )


def count_wins_and_streaks(histories: Sequences) -> DataFrame:
    """Count the `wins` and win `streaks` of each history that has at least one win."""
    histories, is_streak_start = _with_win_streak_starts(histories)
    return histories.reduce(
        lambda df: df.where("is_winner")
        .groupBy(*histories.keys)
        .agg(count("*").alias("wins"), count_if(is_streak_start).alias("streaks"))
    )


def compute_mean_win_streak_by_name(
    league: League, histories: Sequences | None = None
) -> DataFrame:
    """Return the mean win streak length per name with a win, pooling players who share a name."""
    totals = count_wins_and_streaks(histories or league.histories())
    mean_length = (F.sum("wins") / F.sum("streaks")).alias("avg_winstreak_len")
    return (
        totals.join(league.names(), "player_id").groupBy("player_name").agg(mean_length)
    )


def summarize_streaks_by_period(outcomes: DataFrame) -> DataFrame:
    """Aggregate win streaks by player and `period`, a contiguous range of the player's history.

    `head` and `tail` count the period's leading and trailing wins. They are sufficient to merge
    streaks across adjacent periods.
    """
    group_keys = ["player_id", "period"]
    # The wins between two consecutive non-wins form one streak, which may have length zero.
    histories = Sequences.of(
        outcomes.select(*group_keys, *HISTORY_ORDER), group_keys, HISTORY_ORDER
    )
    histories = histories.running_sum("setbacks", expr("if(is_winner, 0, 1)"))
    length = count_if("is_winner").alias("length")
    streaks = histories.reduce(
        lambda df: df.groupBy(*group_keys, "setbacks").agg(length)
    )
    return streaks.groupBy(*group_keys).agg(
        expr("sum(length) AS wins"),
        expr("count_if(length > 0) AS streaks"),
        expr("max(length) AS longest"),
        expr("max(if(setbacks = 0, length, 0)) AS head"),
        expr("max_by(length, setbacks) AS tail"),
        expr("max(setbacks) = 0 AS is_unbroken"),
    )


def compute_win_streak_stats(summaries: DataFrame) -> DataFrame:
    """Return each player's win streak count and longest, mean and current streak length.

    `summaries` is the output of `summarize_streaks_by_period`.
    """

    def merge_period(acc: Column, period: Column) -> Column:
        spanning_length = acc["tail"] + period["head"]
        continued_streaks = least(acc["tail"], period["head"], lit(1))
        return struct(
            (acc["streaks"] + period["streaks"] - continued_streaks).alias("streaks"),
            greatest(acc["longest"], period["longest"], spanning_length).alias(
                "longest"
            ),
            when(period["is_unbroken"], spanning_length)
            .otherwise(period["tail"])
            .alias("tail"),
        )

    periods = collect_list(
        struct("period", "streaks", "longest", "head", "tail", "is_unbroken")
    )
    initial_stats = expr("struct(0L AS streaks, 0L AS longest, 0L AS tail)")
    merged_stats = aggregate(sort_array(periods), initial_stats, merge_period).alias(
        "whole"
    )
    totals = summaries.groupBy("player_id").agg(
        F.sum("wins").alias("wins"), merged_stats
    )
    return totals.selectExpr(
        "player_id",
        "whole.streaks",
        "whole.longest AS longest_streak",
        "try_divide(wins, whole.streaks) AS avg_winstreak_len",
        "whole.tail AS current_streak",
    )


def find_longest_streaks(league: League) -> DataFrame:
    """Return each player's longest win streak, longest loss streak and current streak.

    `record_match_id` is the first match of the longest win streak.
    """
    streaks = summarize_runs(
        league.histories(),
        "is_winner",
        count("*").alias("length"),
        F.max(when(~col("previous").eqNullSafe(True), col("match_id"))).alias(
            "opening_match"
        ),
    )
    ranking_key = when(col("is_winner"), struct("length", -col("run_no")))
    signed_length = expr(
        "CASE is_winner WHEN true THEN length WHEN false THEN -length ELSE 0 END"
    )
    player_stats = streaks.groupBy("player_id").agg(
        greatest(F.max(signed_length), lit(0)).alias("longest_win_streak"),
        greatest(F.max(-signed_length), lit(0)).alias("longest_loss_streak"),
        max_by("opening_match", ranking_key).alias("record_match_id"),
        max_by(signed_length, "run_no").alias("current_streak"),
    )
    return league.of_known_players(player_stats)


def with_prior_streak(league: League) -> DataFrame:
    """Return decided participations with the length of the immediately preceding streak.

    `prior_streak` is positive for wins and negative for losses.
    """
    game_no = col("game_no")
    is_winner = col("is_winner")
    participations = (
        league.histories()
        .row_number("game_no")
        .max_before("last_not_won", when(is_winner, 0).otherwise(game_no))
        .max_before("last_not_lost", when(~is_winner, 0).otherwise(game_no))
        .lookup(league.names())
        .rows()
    )
    prior_streak = coalesce(col("last_not_lost") - col("last_not_won"), lit(0))
    return participations.where(is_winner.isNotNull()).select(
        "player_id", "match_id", "is_winner", prior_streak.alias("prior_streak")
    )


def compute_win_rate_by_prior_streak(league: League) -> DataFrame:
    """Return the game count, win count and win rate for each prior streak length."""
    return (
        with_prior_streak(league)
        .groupBy("prior_streak")
        .agg(count("*").alias("games"), count_if("is_winner").alias("wins"))
        .withColumn("win_rate", col("wins") / col("games"))
    )


def find_streak_breakers(league: League, min_length: int = 3) -> DataFrame:
    """For each winner, summarize the opponent win streaks of at least `min_length` that they ended."""
    broken_streaks = with_prior_streak(league).where(
        ~col("is_winner") & (col("prior_streak") >= min_length)
    )
    broken_streaks = broken_streaks.selectExpr(
        "match_id", "player_id AS victim_id", "prior_streak"
    )
    winners = league.seats().where("won > 0").select("match_id", "player_id")
    skewed_keys = Crowds.for_pairing(league.results, ["match_id"])
    return (
        skewed_keys.join(winners, broken_streaks, "player_id", "victim_id")
        .where(col("player_id") != col("victim_id"))
        .groupBy("player_id")
        .agg(
            count("*").alias("streaks_broken"),
            F.max("prior_streak").alias("longest_broken"),
            count_distinct("victim_id").alias("victims"),
        )
    )


def _compute_pair_win_streaks(league: League) -> DataFrame:
    """Return (`low`, `high`, `low_won`, `setbacks`, `length`) for each win streak within a player pair.

    If both players won in the same match, each player's losses are ordered before their wins. A streak
    is therefore keyed by `setbacks`: the opponent's cumulative wins through the end of the match.
    """
    pair_keys = ["low", "high"]
    order_cols = ["finished_at", "match_id"]
    meetings_df = with_pair_keys(
        exclude_self_meetings(meetings(league, carry=["finished_at"]))
    )
    meetings_df = meetings_df.select(
        *pair_keys, "winner.finished_at", "match_id", "low_won", "meetings"
    )
    # A pair can be a hot key only if both of its players are, which is much cheaper to rule out.
    hot_players = Crowds.hot_keys(
        league.results.selectExpr("player_id AS low").dropna(), ["low"]
    )
    hot_pairs = (
        Crowds.hot_keys(hot_players.crowded(meetings_df), pair_keys)
        if hot_players.count > 1
        else Crowds(pair_keys)
    )
    opponent_wins = expr("if(low_won, high_wins, low_wins) AS setbacks")
    length = F.sum("meetings").alias("length")
    return (
        Sequences.of(meetings_df, pair_keys, order_cols, hot_pairs)
        .sum_to_date("low_wins", expr("if(low_won, meetings, 0)"), len(order_cols))
        .sum_to_date("high_wins", expr("if(low_won, 0, meetings)"), len(order_cols))
        .reduce(lambda df: df.groupBy(*pair_keys, "low_won", opponent_wins).agg(length))
    )


def compute_head_to_head_streaks(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Return the longest win streak and current streak for each ordered pair of frequent opponents."""

    def aggregate_streaks(is_own_streak: Column) -> Column:
        length, opponent_wins = (
            when(is_own_streak, col(name)) for name in ("length", "setbacks")
        )
        aggregates = {
            "wins": F.sum(length),
            "longest": F.max(length),
            "latest": max_by(length, opponent_wins),
            "setbacks": F.max(opponent_wins),
        }
        return struct(
            *(zeroifnull(value).alias(name) for name, value in aggregates.items())
        )

    def build_player_stats(player_col: str, opponent_col: str) -> Column:
        streak_stats = col(f"{player_col}_runs")
        trailing_losses = col(f"{opponent_col}_runs.wins") - streak_stats["setbacks"]
        return struct(
            col(player_col).alias("player_id"),
            col(opponent_col).alias("opponent_id"),
            "total_matches",
            streak_stats["longest"].alias("longest_win_streak"),
            when(trailing_losses > 0, -trailing_losses)
            .otherwise(streak_stats["latest"])
            .alias("current_streak"),
        )

    low_won = col("low_won")
    pair_stats = (
        _compute_pair_win_streaks(league)
        .groupBy("low", "high")
        .agg(
            aggregate_streaks(low_won).alias("low_runs"),
            aggregate_streaks(~low_won).alias("high_runs"),
        )
        .withColumn("total_matches", expr("low_runs.wins + high_runs.wins"))
        .where(col("total_matches") >= min_meetings)
    )
    both_directions = array(
        build_player_stats("low", "high"), build_player_stats("high", "low")
    )
    return league.of_known_pairs(pair_stats).select(inline(both_directions))


def compute_rolling_win_rate(league: League, window_size: int = 10) -> DataFrame:
    """Return the win rate over the last `window_size` games and the cumulative wins after each game.

    Undecided games and games without a timestamp are excluded.
    """
    win_flag = col("is_winner").cast("int")
    participations = (
        league.histories(league.outcomes().dropna(subset=["is_winner", "finished_at"]))
        .row_number("game_no")
        .running_sum("wins", win_flag)
        .lag("earlier_wins", "wins", window_size)
        .sum_to_date("wins_to_date", win_flag)
        .lookup(league.names())
        .rows()
    )
    win_rate = (col("wins") - coalesce("earlier_wins", lit(0))) / least(
        "game_no", lit(window_size)
    )
    return participations.select(
        "player_id",
        "game_no",
        "match_id",
        "finished_at",
        "is_winner",
        win_rate.alias("form"),
        "wins_to_date",
    )
