"""Data quality checks for errors in match data that the reports would silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from matchprint.operators.matches.league import ROLES, League
from matchprint.operators.skew import Crowds
from matchprint.sources.scratch import materialize

SIDE_SIZE = len(ROLES)

_MATCH_DEDUP_COLUMNS = (
    "duration_sec",
    "radiant_kills",
    "dire_kills",
    "radiant_won",
    "finished_at",
)
_SIDES = {"radiant": True, "dire": False}


def _summarize_lineups(results: DataFrame) -> DataFrame:
    """Aggregate each match into counts and role bitmasks, whose size is independent of its row count."""
    has_role = col("pos").isin(*ROLES)
    sum_exprs = {"seats": lit(1), "seats_with_role": when(has_role, 1)}
    mask_exprs = {}
    for side, is_radiant in _SIDES.items():
        on_side = col("is_radiant") == is_radiant
        sum_exprs[f"{side}_seats"] = when(on_side, 1)
        sum_exprs[f"{side}_kill_sum"] = when(on_side, col("kill"))
        mask_exprs[f"{side}_roles"] = when(
            on_side & has_role, F.expr("shiftleft(1, pos)")
        )

    per_player = results.groupBy("match_id", "player_id").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        *(bit_or(expr).alias(name) for name, expr in mask_exprs.items()),
    )
    return per_player.groupBy("match_id").agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        *(bit_or(name).alias(name) for name in mask_exprs),
        bool_or(col("player_id").isNotNull() & (col("seats") > 1)).alias("has_repeat"),
    )


def find_rule_violations(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Return (`match_id`, `rule`) for each 5v5 validation rule that a match violates."""

    def on_either_side(condition: str) -> Column:
        return F.expr(" OR ".join(condition.format(side=side) for side in _SIDES))

    rules = {
        "no_winner": col("radiant_won").isNull(),
        "no_time": col("finished_at").isNull(),
        "bad_duration": coalesce("duration_sec", lit(0)) <= 0,
        "team_size": ~col("seats").eqNullSafe(2 * SIDE_SIZE)
        | on_either_side(f"{{side}}_seats IS DISTINCT FROM {SIDE_SIZE}"),
        "repeated_player": col("has_repeat"),
        "bad_position": ~col("seats_with_role").eqNullSafe(col("seats"))
        | on_either_side("bit_count({side}_roles) < {side}_seats"),
        "kill_mismatch": on_either_side("{side}_kills != {side}_kill_sum"),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    match_summaries = matches.join(_summarize_lineups(results), "match_id", "left")
    return match_summaries.select("match_id", explode(violations).alias("rule")).dropna(
        subset="rule"
    )


def find_orphan_results(league: League) -> DataFrame:
    """Return the (player, match) pairs in results where either foreign key is null or unmatched."""
    pairs = league.results.select("player_id", "match_id")
    for entity, table in (("player", league.players), ("match", league.matches)):
        join_key = f"{entity}_id"
        status = when(col(join_key).isNull(), "missing").when(col("found"), "ok")
        known_ids = table.select(join_key, lit(True).alias("found"))
        salt = struct("player_id", "match_id")
        pairs = Crowds.hot_keys(league.results, [join_key]).lookup(
            pairs, known_ids, salt, "left"
        )
        pairs = pairs.withColumn(f"{entity}_status", status.otherwise("unknown")).drop(
            "found"
        )
    return (
        pairs.where("player_status != 'ok' OR match_status != 'ok'")
        .groupBy("player_id", "match_id", "player_status", "match_status")
        .agg(count("*").alias("n_rows"))
    )


def find_duplicate_matches(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Return matches with the same deduplication key and lineup as a match with a smaller id.

    Lineups are built only for the few matches with a duplicate key. They are compared by the XOR of
    their members' SHA-256 digests, truncated to 240 bits, which has a fixed size for any lineup.
    """
    match_keys = matches.select(
        "match_id", struct(*_MATCH_DEDUP_COLUMNS).alias("sheet")
    )
    duplicate_keys = match_keys.groupBy("sheet").count().where(col("count") > 1)
    candidates = materialize(match_keys.join(duplicate_keys, "sheet", "left_semi"))

    participants = results.select("match_id", "player_id", "is_radiant").dropna()
    participants = (
        participants.join(candidates, "match_id")
        .repartition("match_id", "player_id")
        .distinct()
    )
    participants = participants.withColumn(
        "digest", sha2(concat_ws(":", "player_id", "is_radiant"), 256)
    )
    digest_chunks = [
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)
    ]
    lineups = participants.groupBy("match_id", "sheet").agg(
        struct(*map(bit_xor, digest_chunks)).alias("lineup")
    )

    groups = lineups.groupBy("sheet", "lineup").agg(
        F.min("match_id").alias("original_match_id"), count("*").alias("entries")
    )
    return (
        lineups.join(groups, ["sheet", "lineup"])
        .where(col("match_id") != col("original_match_id"))
        .select("match_id", "original_match_id", "entries")
    )
