"""Test jobs against hand-computed results on small tables. All names, code and CSV text are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from matchprint.plans import (
    copy_reports,
    copy_search,
    corpus_audits,
    standings,
    streaks,
    uploads,
)
from tests.awkward_tables import BOM, START, write_tables
from tests.comparing import collect_sorted_rows


def random_letters(seed, length):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=length))


def write_league_tables(data_dir, matches):
    """Write league tables for matches given as (finish time, radiant players, dire players, whether radiant won)."""
    player_results = [
        (player_id, 0, 0, 0, 0, match_id, is_radiant, 1)
        for match_id, (_, radiant, dire, _) in enumerate(matches)
        for is_radiant, team in ((True, radiant), (False, dire))
        for player_id in team
    ]
    tables = {
        "players": [
            (player_id, "name") for player_id in {row[0] for row in player_results}
        ],
        "game_matches": [
            (match_id, 1, 0, 0, radiant_won, finished_at)
            for match_id, (finished_at, _, _, radiant_won) in enumerate(matches)
        ],
        "player_results": player_results,
    }
    return write_tables(data_dir, tables)


@pytest.fixture
def rivalry(tmp_path):
    """Write league tables where player 1 goes W W W L W in January and W W W ? L L in February against player 2.

    "?" is an undecided match. Player 3 is listed twice on player 2's team for the first L.
    """
    radiant_won_by_outcome = {"W": True, "L": False, "?": None}
    matches = [
        (
            datetime(2025, month, day, tzinfo=UTC),
            [1],
            [2] + [3, 3] * ((month, day) == (1, 4)),
            radiant_won_by_outcome[outcome],
        )
        for month, outcomes in ((1, "WWWLW"), (2, "WWW?LL"))
        for day, outcome in enumerate(outcomes, 1)
    ]
    return write_league_tables(tmp_path, matches[::-1])


def test_rivalry_streaks_ignore_undecided_matches(spark, rivalry):
    assert collect_sorted_rows(streaks.rivalry_streaks(spark, rivalry)) == [
        (1, 2, 10, 4, -2),
        (2, 1, 10, 2, 2),
    ]


def test_only_a_loss_breaks_a_streak_and_each_winner_is_credited_once(spark, rivalry):
    assert collect_sorted_rows(streaks.streak_breakers(spark, rivalry)) == [
        (2, 1, 3, 1),
        (3, 1, 3, 1),
    ]


def test_leaderboard_requires_five_matches_and_includes_previous_rank(spark, rivalry):
    assert collect_sorted_rows(standings.monthly_leaderboard(spark, rivalry)) == [
        (date(2025, 1, 1), 1, 1, 5, 4, 0.8, None),
        (date(2025, 1, 1), 2, 2, 5, 1, 0.2, None),
        (date(2025, 2, 1), 1, 1, 5, 3, 0.6, 1),
        (date(2025, 2, 1), 2, 2, 5, 2, 0.4, 2),
    ]


def test_winners_are_split_three_to_two_in_the_next_match(spark, tmp_path):
    odd_ids = [1, 3, 5, 7, 9]
    even_ids = [2, 4, 6, 8, 10]
    matches = [
        (START, odd_ids, even_ids, True),
        (START + timedelta(1), odd_ids, even_ids, None),
        (START, [11], [12], True),
    ]
    # A player's rating is 6000 // 11 = 545 after one win and 5000 // 11 = 454 after one loss.
    expected_teams = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]
    result_df = standings.balanced_sides(spark, write_league_tables(tmp_path, matches))
    assert collect_sorted_rows(result_df) == [
        (0, 0, 0, *expected_teams),
        (1, 5 * 91, 91, *expected_teams),
    ]


def test_lineage_parent_is_earlier_file_with_largest_overlap(spark, tmp_path):
    base = random_letters(1, 1000)
    suffix = random_letters(2, 100)
    files = [
        ("z", base, 0),
        ("same_time", base, 0),
        ("b", base + suffix, 1),
        ("c", base + suffix, 2),
    ]
    files += [("alone", random_letters(3, 500), 3)]
    rows = [
        (path, content, START + timedelta(day_offset))
        for path, content, day_offset in files
    ]
    assert collect_sorted_rows(
        copy_search.copy_lineage(spark, write_tables(tmp_path, {"source_files": rows}))
    ) == [
        ("alone", None, "alone", 0),
        ("b", "same_time", "same_time", 1),
        ("c", "b", "same_time", 2),
        ("same_time", None, "same_time", 0),
        ("z", None, "z", 0),
    ]


def test_matched_lines_use_raw_file_line_numbers(spark, tmp_path):
    first_snippet = random_letters(4, 300)
    second_snippet = random_letters(5, 300)
    copied_content = (
        f"// note\n{first_snippet} /* two\nlines */\n\n{second_snippet}XYZ\nQ"
    )
    files = [
        ("t/copy", copied_content, START),
        (
            "t/source",
            f"{first_snippet} {second_snippet}{random_letters(6, 900)}",
            START,
        ),
    ]
    result_df = copy_reports.matched_source_lines(
        spark, write_tables(tmp_path, {"source_files": files})
    )
    assert collect_sorted_rows(result_df) == [
        ("t/copy", "t/source", 2, 300, 300),
        ("t/copy", "t/source", 5, 303, 300),
    ]


def test_audit_reports_known_hash_collision(spark, tmp_path):
    colliding_grams = ["327b0aa4f5", "f9a88e5706"]
    files = [
        (str(index), text, START)
        for index, text in enumerate(
            [*colliding_grams, colliding_grams[0], "0123456789"]
        )
    ]
    result_df = corpus_audits.hash_collision_audit(
        spark, write_tables(tmp_path, {"source_files": files})
    )
    assert collect_sorted_rows(result_df) == [(-1565414297, colliding_grams, 3, 3)]


def test_stage_views_for_repeated_character_and_comment_only_files(spark, tmp_path):
    files = [("a.cs", "a" * 25, START), ("b.cs", "// nothing", START)]
    result_df = copy_reports.fingerprint_stage_views(
        spark, write_tables(tmp_path, {"source_files": files})
    )
    expected_counts = [
        ("characters", 25, 1),
        ("fingerprints", 7, 1),
        ("grams", 25, 10),
        ("kept_grams", 16, 1),
    ]
    expected_counts += [("window_minima", 16, 1)]
    assert collect_sorted_rows(result_df) == [
        ("a.cs", *row) for row in expected_counts
    ] + [("b.cs", row[0], 0, 0) for row in expected_counts]
    exploded_df = spark.sql(
        "SELECT path, position, ch FROM corpus, LATERAL spread_source(content)"
    )
    assert collect_sorted_rows(exploded_df) == collect_sorted_rows(
        spark.table("characters").drop("folder")
    )


def test_stage_counts_match_views_for_edge_case_files(spark, tmp_path):
    # Synthetic file contents.
    texts = [
        None,
        "",
        " \n",
        "я🧩",
        "Aa\x00e\u0301é",
        "123456789",
        "1234567890",
        "ab 🧩" * 3000,
        "я🧩",
    ]
    files = [(f"t/{index}.cs", text, START) for index, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, {"source_files": files + files[3:5]})
    actual_rows = collect_sorted_rows(
        copy_reports.fingerprint_stage_views(spark, data_dir)
    )
    column_by_stage = {"characters": "ch", "grams": "k_gram", "kept_grams": "k_gram"}
    column_by_stage |= {"window_minima": "min_hash", "fingerprints": "gram_hash"}
    expected_counts = {
        (path, stage): (0, 0) for path, _, _ in files for stage in column_by_stage
    }
    for stage, column in column_by_stage.items():
        counts_df = spark.sql(
            f"SELECT path, count(*), count(DISTINCT {column}) FROM {stage} GROUP BY path"
        )
        expected_counts |= {
            (path, stage): (row_count, distinct_count)
            for path, row_count, distinct_count in counts_df.collect()
        }
    assert actual_rows == sorted(
        key + counts for key, counts in expected_counts.items()
    )
    exploded_df = spark.sql(
        "SELECT path, folder, position, ch FROM corpus, LATERAL spread_source(content)"
    )
    assert collect_sorted_rows(exploded_df) == collect_sorted_rows(
        spark.table("characters")
    )


def test_quarantine_reports_first_error_and_line_numbers_include_skipped_lines(
    spark, tmp_path
):
    files = {
        "a/player.csv": f"{BOM}\r\nplayer_id,name\r\n1,ann\nplayer_id,name\n\nx,y,z\n 2,bo\n,\n",
        "b/player.csv": "name,player_id\nann,1,extra",
        "b/notes.csv": "anything\nat,all",
    }
    tables = {
        "csv_uploads": [(path, content, START) for path, content in files.items()]
    }
    assert collect_sorted_rows(
        uploads.csv_quarantine(spark, write_tables(tmp_path, tables))
    ) == [
        ("a/player.csv", 6, "x,y,z", "field_count"),
        ("a/player.csv", 7, " 2,bo", "bad_value"),
        ("b/player.csv", 2, "ann,1,extra", "bad_header"),
    ]


def test_upload_reports_resolve_columns_by_header(spark, tmp_path):
    results_csv = "".join(
        f"{match_id},true,1\n{match_id},FALSE,2,extra\n" for match_id in range(5)
    )
    files = {
        "player.csv": "NAME,club,Player_Id,name\nann,x,1,other\nbo,,2",
        "match.csv": "radiant_won,match_id,finished_at\ntrue,0\ntrue,1,bad\nfalse,2\ntrue,3\nfalse,4",
        "player_result.csv": f"match_id,is_radiant,player_id\n{results_csv}",
    }
    rows = [(f"whole/{name}", content, START) for name, content in files.items()]
    rows += [
        (f"lacking/{name}", content.replace("finished_at", "at"), START)
        for name, content in files.items()
    ]
    assert collect_sorted_rows(
        uploads.upload_match_reports(
            spark, write_tables(tmp_path, {"csv_uploads": rows})
        )
    ) == [
        ("whole", "avg_winstreak_len", "ann", None, None, None, 1.5),
        ("whole", "avg_winstreak_len", "bo", None, None, None, 1.0),
        ("whole", "nemesis", "ann", "bo", 5, 3, 0.6),
        ("whole", "nemesis", "bo", "ann", 5, 2, 0.4),
    ]
