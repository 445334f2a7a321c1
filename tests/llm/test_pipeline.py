"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import corpus_pipeline
from matchprint.sources.scratch import materialize_as_table
from tests.llm.samples import DOCUMENT_SCHEMA, replace_random_words, prose

ITEM = prose("item", 15)
PASSAGE = prose("passage", 60)


def _write_data_with_benchmark(spark, data_dir):
    spark.sql(f"SELECT 1L AS item_id, '{ITEM}' AS text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: prose(n, 150 + n) for n in range(40)} | {
        40: prose("long", 20_000),
        None: prose("no id", 99),
    }
    texts |= {
        100: None,
        101: "",
        102: prose(102, 90).replace(" ", "### "),
        103: "again and " * 40,
    }
    texts |= {200: texts[1], 201: replace_random_words(texts[2], 0, 2)}
    texts |= {
        300: f"{prose(300, 90)} {PASSAGE}",
        301: f"{PASSAGE}\n{prose(301, 90)}",
        302: PASSAGE,
    }
    texts |= {400: f"{prose(400, 90)} {ITEM}"}
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS n_words", "3 AS carried"
    )
    data_dir, expected_dtypes, expected_ids = (
        _write_data_with_benchmark(spark, tmp_path),
        documents_df.dtypes,
        set(texts),
    )

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102, 103}, {200, 201}, {302}, {400}]
    ):
        documents_df = materialize_as_table(stage(spark, documents_df, data_dir))
        expected_ids -= dropped_ids
        assert (
            documents_df.dtypes == expected_dtypes
            and {row.doc_id for row in documents_df.collect()} == expected_ids
        )

    texts[301] = prose(301, 90)
    expected = [
        (doc_id, texts[doc_id], "en", None, len(texts[doc_id]), 1, 2, 3)
        for doc_id in expected_ids
    ]
    assert sorted(map(tuple, documents_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.packing(spark, documents_df, data_dir).collect()
    } == expected_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, _write_data_with_benchmark(spark, tmp_path)).count()
        == 0
    )
