"""Tests for physical query plans and similarity search scalability."""

import random
import re

import pytest
from pyspark.sql.functions import lit, sequence, spark_partition_id

from matchprint.functions.run_counts import count_runs
from matchprint.operators.copies.groups import CopyGroups
from matchprint.operators.copies.search import (
    find_candidates,
    find_candidate_clusters,
    build_term_index,
    search,
)
from matchprint.plans import copy_reports, rivalries, streaks, text_stages
from tests.comparing import collect_sorted_rows

SIGNATURE_SCHEMA = "id long, folder string, required long, tokens array<long>"


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(job):
        job(spark, data_dirs["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_head_to_head_prunes_columns_and_uses_equi_joins(plan_of):
    plan = plan_of(rivalries.head_to_head)
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "player_id:bigint",
        "match_id:bigint,radiant_won:boolean",
        "player_id:bigint,match_id:bigint,is_radiant:boolean",
    }


def test_streak_records_uses_single_shuffle(plan_of):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(streaks.streak_records))) == 1


def test_text_is_normalized_and_winnowed_once(plan_of):
    plan = plan_of(text_stages.fingerprints)
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan))
        == plan.count("IsWhite_Space")
        == 1
    )


def test_kgrams_are_extracted_once_for_all_stage_counts(plan_of):
    plan = plan_of(copy_reports.fingerprint_stage_views)
    assert plan.count("regexp_extract_all(text#") == 1
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 3


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_count_runs_forward_fills_null_keys(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = session.sql(
        "VALUES ('a', 1), (NULL, 1), (NULL, NULL), (NULL, 2), ('', NULL), ('b', 1), ('b', 1), (NULL, 3)"
        " AS t(path, value)"
    )
    counts_df = count_runs(df.coalesce(1), "path", value=lambda batch: batch["value"])
    assert set(collect_sorted_rows(counts_df.drop("column"))) == {
        ("a", 3, 2),
        ("", 0, 0),
        ("b", 3, 2),
    }


def test_containment_matrix_uses_single_shuffle(plan_of):
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(copy_reports.containment_matrix)))
        == 1
    )


def test_closest_sources_applies_window_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(copy_reports.closest_sources)
    )


def test_boilerplate_in_every_document_yields_no_candidates(spark):
    boilerplate = list(range(-70, 0))
    rows = [
        (i, "", 80, boilerplate + list(range(100 * i, 100 * i + 30)))
        for i in range(300)
    ]
    rows.append((300, "", 80, rows[0][3]))
    candidates_df = find_candidates(
        *build_term_index(spark.createDataFrame(rows, SIGNATURE_SCHEMA))
    )
    assert collect_sorted_rows(candidates_df.where("inspected_id != instance_id")) == [
        (0, 300),
        (300, 0),
    ]


def test_hot_term_postings_are_spread_across_partitions(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    documents_df = cramped.range(2000).selectExpr(
        "id", "2L AS required", "array(-1L, id div 2) AS tokens"
    )
    hot_postings_df = build_term_index(documents_df).postings.where("term = -1")
    partition_sizes = [
        size
        for _, size in hot_postings_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 700


def test_near_duplicates_are_searched_as_a_cluster(cramped):
    near_duplicates = [
        (i, "", 80, [*range(95), *range(1000 + 5 * i, 1005 + 5 * i)]) for i in range(60)
    ]
    unrelated_rows = [
        (i, "", 80, [0, *range(100 * i, 100 * i + 99)]) for i in range(60, 90)
    ]
    documents_df = cramped.createDataFrame(
        near_duplicates + unrelated_rows, SIGNATURE_SCHEMA
    )
    members_df, candidates_df = find_candidate_clusters(*build_term_index(documents_df))
    assert (
        collect_sorted_rows(members_df.select("id"))
        == collect_sorted_rows(candidates_df.select("id"))
        == [(i,) for i in range(60)]
    )
    assert collect_sorted_rows(search(documents_df).groupBy("shared").count()) == [
        (95, 60 * 59)
    ]


def test_exact_duplicates_collapse_into_one_group(spark):
    duplicates_df = spark.range(5000).withColumn(
        "tokens", sequence(lit(1).cast("long"), lit(50))
    )
    assert collect_sorted_rows(
        CopyGroups.of(duplicates_df).groups.select("copies")
    ) == [(5000,)]


@pytest.mark.parametrize("with_index", [False, True])
def test_search_matches_brute_force_at_any_overlap_threshold(cramped, with_index):
    rng = random.Random(8)
    rows = []
    for doc_id in range(120):
        tokens = {int(rng.paretovariate(0.6)) for _ in range(rng.randrange(1, 60))}
        rows.append(
            (doc_id, rng.choice("ab"), rng.randint(1, len(tokens)), list(tokens))
        )
    documents_df = cramped.createDataFrame(rows, SIGNATURE_SCHEMA)
    result_df = search(documents_df, documents_df if with_index else None, ["folder"])
    assert collect_sorted_rows(
        result_df.selectExpr("inspected.id AS a", "instance.id AS b", "shared")
    ) == [
        (id_a, id_b, overlap)
        for id_a, folder_a, min_overlap, tokens_a in rows
        for id_b, folder_b, _, tokens_b in rows
        if folder_a == folder_b and (with_index or id_a != id_b)
        if (overlap := len(set(tokens_a) & set(tokens_b))) >= min_overlap
    ]
