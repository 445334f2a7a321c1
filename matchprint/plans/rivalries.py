"""Jobs that analyse opponent and teammate relationships."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches import clubs, meetings, teams
from matchprint.plans.definitions import MEETINGS, PARTICIPATIONS, RECORDS, TEAMS
from matchprint.sources.tables import read_league


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head records for pairs that met at least five times.

    Records are grouped by account so that players with the same name are not merged.
    """
    return meetings.compute_records_by_account(read_league(spark, data_dir))


HEAD_TO_HEAD_SQL = f"WITH {PARTICIPATIONS}, {RECORDS} SELECT * FROM records"


def player_nemesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent opponent against whom each player has the lowest win rate."""
    return meetings.find_toughest_opponents(read_league(spark, data_dir))


PLAYER_NEMESIS_SQL = f"""
WITH {PARTICIPATIONS}, {RECORDS}
SELECT r.player_id, opponent_id AS nemesis_id, name AS nemesis_name, total_matches,
       winning_matches, win_rate, count(*) OVER (PARTITION BY r.player_id) AS regular_opponents
FROM records r JOIN players p ON p.player_id = opponent_id
QUALIFY row_number() OVER (
    PARTITION BY r.player_id ORDER BY win_rate, total_matches DESC, opponent_id) = 1
"""


def position_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head records and mean gold lead for frequent opponents in the same role."""
    return meetings.compute_records_by_role(read_league(spark, data_dir))


POSITION_MATCHUPS_SQL = f"""
WITH {PARTICIPATIONS}, {MEETINGS}
SELECT player_id, opponent_id, pos, count(*) AS total_matches,
       sum(is_winner::INT)::BIGINT AS winning_matches,
       avg(gold::BIGINT - opponent_gold) AS avg_gold_lead
FROM meetings WHERE pos = opponent_pos AND pos BETWEEN 1 AND 5
GROUP BY ALL HAVING count(*) >= 5
"""


def dominance_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-transitive triples in the head-to-head records: A beats B, B beats C and C beats A."""
    return meetings.find_dominance_cycles(head_to_head(spark, data_dir))


DOMINANCE_CYCLES_SQL = f"""
WITH {PARTICIPATIONS}, {RECORDS},
beats AS (SELECT * FROM records WHERE win_rate > 0.5)
SELECT a.player_id AS player_a, b.player_id AS player_b, c.player_id AS player_c,
       least(a.win_rate, b.win_rate, c.win_rate) AS weakest_win_rate
FROM beats a
JOIN beats b ON b.player_id = a.opponent_id
JOIN beats c ON c.player_id = b.opponent_id AND c.opponent_id = a.player_id
WHERE a.player_id < least(b.player_id, c.player_id)
"""


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's matchup count and approximate distinct opponent count."""
    return meetings.estimate_opponents(read_league(spark, data_dir))


def teammate_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare frequent teammates' win rate together with the mean of their individual win rates."""
    return teams.compute_teammate_synergy(read_league(spark, data_dir))


TEAMMATE_SYNERGY_SQL = f"""
WITH {PARTICIPATIONS}, {TEAMS}
SELECT t.*, t.wins / t.teams AS win_rate, (a.win_rate + b.win_rate) / 2 AS expected_rate
FROM teammates t
JOIN own_teams a ON a.player_id = player_a
JOIN own_teams b ON b.player_id = player_b
"""


def frequent_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three to five players that appear in at least five teams, with their win rates."""
    return teams.find_frequent_lineups(read_league(spark, data_dir))


FREQUENT_LINEUPS_SQL = f"""
WITH RECURSIVE {PARTICIPATIONS}, {TEAMS},
subsets AS (
    SELECT match_id, is_winner, [player_id] AS player_ids FROM members
    UNION ALL
    SELECT match_id, is_winner, list_append(player_ids, player_id)
    FROM subsets JOIN members USING (match_id, is_winner)
    WHERE player_id > player_ids[-1] AND len(player_ids) < 5)
SELECT player_ids, len(player_ids)::INT AS n_players, count(*) AS teams,
       sum(is_winner::INT)::BIGINT AS wins, wins / teams AS win_rate
FROM subsets WHERE len(player_ids) >= 3 GROUP BY player_ids HAVING count(*) >= 5
"""


def player_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of close, frequent teammates."""
    return teams.find_teammate_groups(read_league(spark, data_dir))


PLAYER_CIRCLES_SQL = f"""
WITH RECURSIVE {PARTICIPATIONS}, {TEAMS},
links AS MATERIALIZED (
    SELECT unnest([player_a, player_b]) AS source, unnest([player_b, player_a]) AS target
    FROM teammates t
    JOIN own_teams a ON a.player_id = player_a
    JOIN own_teams b ON b.player_id = player_b
    WHERE 4 * t.teams >= greatest(a.teams, b.teams)),
reached AS (
    SELECT source AS player_id, source FROM links
    UNION
    SELECT player_id, target FROM reached JOIN links USING (source))
SELECT player_id, min(source) AS circle_id, count(DISTINCT source) AS circle_size
FROM reached GROUP BY ALL
"""


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who play together, excluding shared accounts from the detection."""
    return clubs.detect_communities(read_league(spark, data_dir))
