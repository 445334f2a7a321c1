"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns, including
any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from matchprint.llm.decontamination import drop_contaminated
from matchprint.llm.frames import select_with_passthrough
from matchprint.llm.jaccard import drop_near_duplicates
from matchprint.llm.jobs import get_default_tokenizer
from matchprint.llm.packing import pack_pieces, tokenize_into_pieces
from matchprint.llm.quality import drop_low_quality
from matchprint.llm.substrings import remove_repeats
from matchprint.sources.scratch import materialize_as_table
from matchprint.sources.tables import read_table, read_texts


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    Duplicate rows are kept or dropped together. A null id, language or source does not exclude a row.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity on five-word shingles.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are never linked.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 20-word windows that already occurred earlier, and drop documents that lose every word.

    `n_chars` is recomputed for shortened texts. All other rows, including null and empty texts, are
    unchanged. Rows with a null id sort last, and duplicate rows do not count as repeats of each other.
    """
    texts_df = select_with_passthrough(docs, [], doc_id=col("doc_id"), text=col("text"))
    deduped_df = remove_repeats(texts_df).where("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("carried.n_chars")
    )
    updated_row = (
        col("carried").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares a ten-word window with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack the pieces into 2,048-token sequences. A null text yields only the EOS id."""
    return pack_pieces(tokenize_into_pieces(docs, get_default_tokenizer())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
