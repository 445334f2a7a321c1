"""End-to-end tests of the standard reports using file input, the CLI and SQL.

All players and source code are synthetic test data.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchprint.cli import main
from matchprint.operators.copies.reports import build_copy_report
from matchprint.operators.matches.reports import build_match_reports
from matchprint.plans.catalog import discover_jobs
from matchprint.plans.match_lookups import matches_by_length
from matchprint.plans.match_reports import participant_outcomes
from tests.comparing import collect_sorted_rows


@pytest.fixture
def match_folder(tmp_path):
    """Write five matches between Ann and Bo. Ordered by UTC, not local time, Ann's results are W W L W L."""
    end_times = [
        "12:00:00.000+03:00",
        "10:00:00.000Z",
        "06:00:00.000-05:00",
        "11:00:00.001Z",
        "13:00:00.000Z",
    ]
    radiant_won = ["true", "true", "false", "true", "false"]
    files = {
        "player.csv": ["player_id,name", "1,ann", "2,bo"],
        "match.csv": [
            "match_id,duration_sec,radiant_kills,dire_kills,radiant_won,finished_at",
            *(
                f"{9 - i},60,1,2,{radiant_won[i]},2025-01-01T{end_times[i]}"
                for i in range(5)
            ),
        ],
        "player_result.csv": [
            "player_id,gold,kill,death,assist,match_id,is_radiant,pos",
            *(
                f"{player_id},1,1,1,1,{9 - i},{player_id == 1},1"
                for i in range(5)
                for player_id in (1, 2)
            ),
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    return str(tmp_path)


@pytest.fixture
def source_folder(tmp_path):
    shared_code = "for (int i = 0; i < count; i++) { total += prices[i] * amounts[i]; }"
    extra_code = (
        " while (queue.TryDequeue(out var job)) job.Run(DateTime.Now, attempts++);"
    )
    root = tmp_path / "sources"
    root.mkdir()
    for name, content in {
        "Part.cs": f"{shared_code}// mine",
        "Whole.cs": shared_code + extra_code,
        "Empty.cs": "",
    }.items():
        (root / name).write_text(content)
    return str(root)


def test_match_reports_are_sorted_and_register_intermediate_views(spark, match_folder):
    head_to_head_df, streaks_df = build_match_reports(spark, match_folder)
    assert head_to_head_df.collect() == [
        ("ann", "bo", 5, 3, 0.6),
        ("bo", "ann", 5, 2, 0.4),
    ]
    assert streaks_df.collect() == [("ann", 1.5), ("bo", 1.0)]
    streak_lengths_df = spark.sql("SELECT player_name, winstreak_len FROM winning_runs")
    assert collect_sorted_rows(streak_lengths_df) == [
        ("ann", 1),
        ("ann", 2),
        ("bo", 1),
        ("bo", 1),
    ]
    assert (
        spark.sql("SELECT * FROM match JOIN participations USING (match_id)").count()
        == 10
    )


def test_match_reports_accept_reordered_and_extra_csv_columns(spark, match_folder):
    for file in Path(match_folder).glob("*.csv"):
        header, *lines = (
            ",".join(["note", *line.split(",")[::-1]])
            for line in file.read_text().split("\n")
        )
        file.write_text("\n".join([header.upper(), *lines]))
    head_to_head_df, streaks_df = build_match_reports(spark, match_folder)
    assert head_to_head_df.first() == (
        "ann",
        "bo",
        5,
        3,
        0.6,
    ) and streaks_df.first() == ("ann", 1.5)


def test_outcomes_table_is_visible_across_sessions_and_overwritten_on_rerun(
    spark, data_dirs, tmp_path
):
    spark.sql("CREATE DATABASE IF NOT EXISTS league")

    def create_session():
        session = spark.newSession()
        session.catalog.setCurrentDatabase("league")
        return session

    for dataset in ("small", "awkward"):
        written_df = participant_outcomes(
            create_session(), data_dirs[dataset], f"{tmp_path}/it's here"
        )
        assert (
            collect_sorted_rows(create_session().table("participant_outcomes"))
            == collect_sorted_rows(written_df)
            != []
        )


def test_copy_report_is_sorted_with_null_scores_last(spark, source_folder):
    report = build_copy_report(spark, source_folder).collect()
    scores = [row.plagiarism_measure for row in report]
    assert [(row.inspected, row.instance) for row in report[:2]] == [
        ("Part", "Whole"),
        ("Whole", "Part"),
    ]
    assert scores[0] == 1 and 0.2 < scores[1] < 0.7 and scores[2:] == [0, 0, None, None]
    solutions_df = spark.sql(
        "SELECT DISTINCT solution FROM corpus JOIN fingerprints USING (path)"
    )
    assert collect_sorted_rows(solutions_df) == [("Part",), ("Whole",)]


def test_matches_by_length_sorts_descending_with_nulls_last(spark, data_dirs):
    durations = [
        row.duration_sec
        for row in matches_by_length(spark, data_dirs["awkward"]).collect()
    ]
    non_null_durations = sorted(
        (value for value in durations if value is not None), reverse=True
    )
    assert durations == non_null_durations + [None] * durations.count(None)


def test_cli_subcommands(
    spark, match_folder, source_folder, data_dirs, tmp_path, capsys
):
    main(["matches", match_folder])
    assert "avg_winstreak_len" in capsys.readouterr().out
    main(
        [
            "copies",
            source_folder,
            "--top",
            "1",
            "--hash-bits",
            "64",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out/copy_report")[
        "inspected_path"
    ].to_pylist() == ["Part.cs"]
    main(["run", "side_advantage", data_dirs["small"]])
    assert "radiant_win_rate" in capsys.readouterr().out
    main(
        [
            "run",
            "fingerprint_index_build",
            data_dirs["small"],
            "--work-dir",
            f"{tmp_path}/state",
        ]
    )
    assert (tmp_path / "state/hash_index/manifests").is_dir()
    main(["run", "position_classifier", data_dirs["small"]])
    assert "accuracy" in capsys.readouterr().out
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
