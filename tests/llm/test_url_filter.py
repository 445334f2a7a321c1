"""Tests for URL rule matching with Bloom filter prefiltering. All URLs are synthetic."""

from matchprint.llm.url_filter import (
    build_bloom_filter,
    apply_url_rules,
    apply_bloom_filter,
)
from tests.comparing import collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(100_000),
        "id",
        build_bloom_filter(spark.range(3200), "id", 100),
        100,
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(3200)) and len(matched_ids) < 3200 + 300


def test_applies_longest_matching_rule_with_saturated_bloom_filter(tight):
    rules = [("test", "/", "allow"), ("A.test", "/x", "block")]
    rules += [("b.a.test", None, "allow"), (None, "/", "block")]
    rules += [
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        ("test", "/a/long/path", "block"),
    ]
    rules += [(f"unused{n}.test", "/", "block") for n in range(2000)] + [
        ("a.test", "/y", None)
    ]
    expected = [
        (None, "", "", None, "review"),
        ("a.test/x", "", "", None, "review"),
        ("http://A.TEST/xy?q#f", "a.test", "/xy", "a.test/x", "block"),
        ("http://A.TEST/xy?q#f", "a.test", "/xy", "a.test/x", "block"),
        ("http://a.test/X", "a.test", "/X", "test/", "allow"),
        (
            "http://a.test/y" + "y" * 99_999,
            "a.test",
            "/y" + "y" * 99_999,
            "test/",
            "allow",
        ),
        ("http://a.test?u=http://a.test/x", "a.test", "", None, "review"),
        (
            "http://b.a.test/a/long/path",
            "b.a.test",
            "/a/long/path",
            "test/a/long/path",
            "block",
        ),
        ("http://c.b.a.test/x", "c.b.a.test", "/x", "b.a.test", "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("http://Éa.test/x", "Éa.test", "/x", "test/", "allow"),
    ]
    pages_df = tight.createDataFrame(
        [(row[0], "old", 1) for row in expected],
        "url string, host string, rule_host int",
    )
    result_df = apply_url_rules(
        pages_df,
        tight.createDataFrame(rules, RULE_SCHEMA),
        default="review",
        max_blocks=1,
    )
    assert (
        collect_sorted_rows(result_df.where("rule_host = 1").drop("rule_host"))
        == expected
    )


def test_handles_empty_inputs_and_plan_has_no_python_operators(spark):
    pages_df = spark.sql("SELECT 'http://a.test/' AS url")
    rules_df = spark.sql("SELECT 'test' AS host, '' AS path, 'block' AS verdict")
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    result_df = apply_url_rules(pages_df, rules_df.limit(0))
    assert result_df.first().verdict == "allow"
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "ExistingRDD"))


def _create_skewed_sites(session):
    """Apply URL rules to skewed pages, split equally between one blocked URL, null URLs and unique sites."""
    url_expr = "CASE id % 3 WHEN 0 THEN 'http://s0.test/a' WHEN 1 THEN concat('http://w.s', id, '.test/a', id) END"
    rule_exprs = (
        "concat('s', id, '.test') AS host",
        "'/a' AS path",
        "'block' AS verdict",
    )
    pages_df = session.range(3000, numPartitions=4).selectExpr(
        "id", f"{url_expr} AS url", "1 AS stem"
    )
    return apply_url_rules(pages_df, session.range(0, 3000, 10).selectExpr(*rule_exprs))


def _assert_site_verdicts(rows):
    blocked_ids = {n for n in range(3000) if n % 3 == 0 or n % 30 == 10}
    assert sorted(row.id for row in rows) == list(range(3000)) and {
        row.stem for row in rows
    } == {1}
    assert {row.id for row in rows if row.verdict == "block"} == blocked_ids


def test_pages_are_not_shuffled_when_verdicts_fit_broadcast_threshold(spark, capsys):
    result_df = _create_skewed_sites(spark)
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    _assert_site_verdicts(result_df.collect())


def test_hot_and_unmatched_urls_are_not_shuffled_above_broadcast_threshold(tight):
    rows = (
        _create_skewed_sites(tight)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    _assert_site_verdicts(rows)
    shuffled_rows = [row for row in rows if row.task != row.id // 750]
    assert 0 < len(shuffled_rows) < 150 and all(
        row.id % 3 == 1 for row in shuffled_rows
    )
