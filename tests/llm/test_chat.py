"""Tests for formatting and parsing conversations. All turns are synthetic."""

import hashlib
import random
import time
from collections import Counter

from pyspark.sql.functions import col, lit, spark_partition_id, when

from matchprint.llm import chat
from matchprint.llm.jobs import conversation_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_control_strings_are_escaped_and_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|image|>",
        "<\\/s>",
        "\n",
        "🙂",
        "$1",
        "a",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)
    ] + ["<\\x " * 200_000]
    roles = ["user", "assistant", "</s>tool<|content|>"]
    rows = [(n // 6, n, roles[n % 3], text) for n, text in enumerate(texts)]
    formatted = chat.format_conversations(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    parsed = formatted.select(
        "*",
        chat.parse_turns("formatted"),
        chat.extract_loss_text("formatted", "loss_spans"),
    )
    for conv_id, text, _, attachments, _, turns, loss_text in parsed.collect():
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected_turns and not attachments
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert sum(map(text.count, chat.CONTROL_STRINGS)) == 1 + 3 * len(expected_turns)


def test_multimodal_parts_become_placeholders_in_order(spark):
    question = [
        {"type": "image", "uri": "heron.png", "width": 57, "height": 28},
        {"type": "text", "text": "<|audio|>?"},
        {"type": "audio", "uri": "call.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "é<"},
        {"type": "text", "text": "/s>"},
        {"type": "document", "uri": "a.pdf", "pages": 2},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", [{"type": "image"}, None]),
    ]
    schema = f"conv_id long, turn long, role string, content array<{chat.PART_TYPE}>"
    turns = spark.createDataFrame(
        [*rows, (1, 3, "user", None), (1, 4, "user", [])], schema
    )
    actual = chat.format_conversations(turns, col("content")).first()
    assert actual.formatted == (
        "<s><|role|>user<|content|><|image|>\n<\\|audio|>?\n<|audio|></s>"
        "<|role|>assistant<|content|>é<\n/s>\n<|document|></s>"
        "<|role|>user<|content|><|image|>\n</s>" + "<|role|>user<|content|></s>" * 2
    )
    expected = [
        ("image", "heron.png", 3),
        ("audio", "call.wav", 38),
        ("document", "a.pdf", 512),
        ("image", None, 256),
    ]
    assert [
        attachment[1:] for attachment in actual.attachments
    ] == expected and actual.attachment_tokens == 809
    assert all(
        actual.formatted.startswith(f"<|{a.kind}|>", a.start)
        for a in actual.attachments
    )
    assert [
        actual.formatted[start:][:length] for start, length in actual.loss_spans
    ] == ["é<", "/s>"]


def test_digests_handle_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [(None, 2, "assistant", "hi")] * 2
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr("*", "1 AS parts")
    digests = conversation_digests(turns)
    transcript = b"\n\nuser\na\nuser\nb\nassistant\nhi\nassistant\nhi\nuser\nlast\n"
    checksums = [hashlib.sha256(text).hexdigest() for text in (transcript, b"hihi")]
    assert digests.first()[:5] == (None, 6, checksums[0], 4, checksums[1])
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert conversation_digests(turns.limit(0)).count() == 0


def test_long_conversation_is_parsed_in_linear_time(spark):
    text = "\ufeffé🙂\ufffe" + "word " * 20
    num_turns = 100_000
    role = when(col("id") % 2 == 1, "assistant").otherwise("user")
    turns = spark.range(num_turns).select(lit(1), "id", role, lit(text))
    start_time = time.perf_counter()
    (actual,) = conversation_digests(
        turns.toDF("conv_id", "turn", "role", "text")
    ).collect()
    assert time.perf_counter() - start_time < 60
    assert actual.n_turns == num_turns
    assert (
        actual.loss_sha256
        == hashlib.sha256((text * (num_turns // 2)).encode()).hexdigest()
    )


def test_sections_distribute_large_conversation_across_partitions_and_preserve_turns(
    cramped,
):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(1, n, ("user", "assistant")[n % 2], f"</s>{n}") for n in range(-2, 4000)]
    turns = cramped.createDataFrame(
        [*rows, (1, None, "user", "last")], TURN_SCHEMA
    ).selectExpr("*", "7 AS section")
    examples = chat.format_conversations(turns, section_turns=20).select(
        "section",
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_loss_text("formatted", "loss_spans").alias("trained"),
        spark_partition_id().alias("task"),
    )
    actual = sorted(
        examples.collect(), key=lambda row: (row.section is None, row.section)
    )
    assert [row.section for row in actual] == [*range(-1, 200), None]
    assert [turn.text for row in actual for turn in row.turns] == [
        *(row[3] for row in rows),
        "last",
    ]
    assert "".join(row.trained for row in actual) == "".join(
        row[3] for row in rows[1::2]
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4
