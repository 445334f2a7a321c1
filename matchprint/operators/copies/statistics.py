"""Corpus statistics for evaluating fingerprinting quality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from matchprint.functions.paths import parent_folder, solution_name
from matchprint.functions.winnowing import STANDARD, Winnowing, fingerprint_count
from matchprint.operators.copies.corpus import (
    explode_fingerprints,
    explode_kgrams,
    to_source_documents,
    repartition_by_content_size,
)
from matchprint.operators.copies.reports import BOILERPLATE_THRESHOLD
from matchprint.operators.skew import Crowds, broadcast_if_small
from matchprint.session import max_broadcast_rows, max_group_rows, task_count_for_rows
from matchprint.sources.scratch import materialize

# This selects HyperLogLog sketches with 2^13 registers.
_STANDARD_ERROR = 0.0125

# Expected sample count of a k-gram at the frequency threshold. A k-gram becomes a candidate at a
# third of this count, so the false negative probability is below one in 10^14.
_EXPECTED_DRAWS = 100


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Return solution names shared by multiple files in the same folder."""
    solution_files = files.select(
        parent_folder("path").alias("folder"),
        solution_name("path").alias("solution"),
        "path",
        sha2("content", 256).alias("digest"),
    )
    name_stats = solution_files.groupBy("folder", "solution").agg(
        count("*").alias("files"),
        sort_array(collect_list("path")).alias("paths"),
        count_distinct("digest").alias("distinct_contents"),
    )
    return name_stats.where("files > 1")


def _get_hash_occurrences(files: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return one row per fingerprint, with `is_first` set on one row per file and hash."""
    fingerprints = explode_fingerprints(
        to_source_documents(files).drop("path"), scheme, with_grams=True
    )
    return fingerprints.withColumn("is_first", col("repeat_no") == 0)


def _filter_by_hashes(occurrences: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter by joining to a small set of hashes, so that only matching k-grams are shuffled."""
    hashes = materialize(hashes)
    return occurrences.join(broadcast_if_small(hashes, hashes.count()), "gram_hash")


def find_frequent_hashes(
    files: DataFrame,
    threshold: int = BOILERPLATE_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Return fingerprint hashes that occur in more than `threshold` files."""
    spark = files.sparkSession
    files = repartition_by_content_size(files, scheme.density)
    file_hashes = to_source_documents(files).select(inline(scheme.hash_counts("text")))
    file_counts = file_hashes.groupBy("gram_hash").agg(count("*").alias("files"))
    hashes = materialize(file_counts.where(col("files") > threshold))
    occurrences = _get_hash_occurrences(files, scheme)
    hash_count, posting_count = hashes.agg(count("*"), F.sum("files")).first()
    if hash_count <= max_broadcast_rows(spark):
        occurrences = occurrences.join(broadcast(hashes), "gram_hash")
    else:
        hot_keys = Crowds.among(hashes, ["gram_hash"], "files", max_group_rows(spark))
        salt = struct("folder", "position")
        num_tasks = task_count_for_rows(spark, posting_count)
        occurrences = hot_keys.lookup(
            occurrences, hashes.hint("shuffle_hash"), salt, tasks=num_tasks
        )
    return (
        occurrences.groupBy("gram_hash", "files", "folder", "k_gram")
        .count()
        .groupBy("gram_hash", "files")
        .agg(
            count_distinct("folder").alias("folders"),
            F.sum("count").alias("occurrences"),
            F.min("k_gram").alias("example_gram"),
        )
    )


def find_hash_collisions(files: DataFrame, scheme: Winnowing = STANDARD) -> DataFrame:
    """Return fingerprint hashes produced by more than one distinct k-gram."""
    gram_counts = materialize(
        _get_hash_occurrences(
            repartition_by_content_size(files, scheme.density), scheme
        )
        .groupBy("gram_hash", "k_gram")
        .agg(count_if("is_first").alias("files"), count("*").alias("occurrences"))
    )
    colliding_hashes = (
        gram_counts.groupBy("gram_hash").count().where("count > 1").select("gram_hash")
    )
    return (
        _filter_by_hashes(gram_counts, colliding_hashes)
        .groupBy("gram_hash")
        .agg(
            sort_array(collect_list("k_gram")).alias("grams"),
            F.sum("files").alias("files"),
            F.sum("occurrences").alias("occurrences"),
        )
    )


def _compute_index_sizes(
    texts: DataFrame, k: int, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute index size metrics for one k-gram length and all window sizes in a single pass."""
    file_hashes = texts.select(
        inline(Winnowing(k, min(window_sizes)).counts_by_window("text", window_sizes))
    )
    hash_stats = file_hashes.groupBy("gram_hash").agg(
        *(F.sum(f"w{w}").alias(f"prints_{w}") for w in window_sizes),
        *(count_if(col(f"w{w}") > 0).alias(f"files_{w}") for w in window_sizes),
    )
    metrics = [
        struct(
            lit(w).alias("w"),
            zeroifnull(F.sum(f"prints_{w}")).alias("n_fingerprints"),
            count_if(col(f"files_{w}") > 0).alias("distinct_hashes"),
            count_if(col(f"files_{w}") > 1).alias("shared_hashes"),
        )
        for w in window_sizes
    ]
    return hash_stats.agg(array(*metrics).alias("figures")).select(inline("figures"))


def compare_schemes(
    files: DataFrame, gram_lengths: Sequence[int], window_sizes: Sequence[int]
) -> DataFrame:
    """Return the index size and selectivity for each combination of k-gram length and window size."""
    files = repartition_by_content_size(files, Winnowing(w=min(window_sizes)).density)
    texts = materialize(to_source_documents(files).select("text"))
    gram_counts = texts.agg(
        *(F.sum(Winnowing(k).gram_count("text")) for k in gram_lengths)
    ).first()
    stats_dfs = (
        _compute_index_sizes(texts, k, window_sizes).selectExpr(
            f"{k} AS k",
            "w",
            f"{n_grams or 0}L AS n_grams",
            "n_fingerprints",
            f"try_divide(n_fingerprints, {n_grams or 0}) AS density",
            "distinct_hashes",
            "shared_hashes",
        )
        for k, n_grams in zip(gram_lengths, gram_counts)
    )
    return reduce(DataFrame.unionByName, stats_dfs)


def estimate_distinct_grams(files: DataFrame, k: int = STANDARD.k) -> DataFrame:
    """Return total and approximate distinct k-gram counts per folder; a null folder is the corpus rollup."""
    grams = explode_kgrams(to_source_documents(files).drop("path"), k).where("is_kept")
    estimate = least(approx_count_distinct("k_gram", _STANDARD_ERROR), count("*"))
    return grams.rollup("folder").agg(
        count("*").alias("n_grams"), estimate.alias("distinct_grams")
    )


def find_frequent_grams(
    files: DataFrame, one_in: int = 10_000, k: int = STANDARD.k
) -> DataFrame:
    """Return k-grams with a relative frequency of at least 1 / `one_in`, with their exact counts.

    Counting every k-gram would shuffle many times the corpus size. Instead, a hash-based sample of
    all positions, with a fixed expected size, selects candidates; a second pass counts only those.
    """
    texts = materialize(to_source_documents(files).drop("folder"))
    total_grams = texts.agg(F.sum(Winnowing(k=k).gram_count("text"))).first()[0] or 0
    stride = max(1, total_grams // (one_in * _EXPECTED_DRAWS))

    grams = explode_kgrams(
        texts.select(xxhash64("path").alias("seed"), "text"), k
    ).where("is_kept")
    sampled_grams = grams.where(pmod(xxhash64("seed", "position"), lit(stride)) == 0)
    sample_counts = sampled_grams.groupBy("k_gram").count()
    candidates = materialize(
        sample_counts.where(col("count") * (3 * stride * one_in) >= total_grams)
    )
    counts = grams.join(
        broadcast_if_small(candidates, candidates.count()), "k_gram", "left_semi"
    )
    counts = counts.groupBy("k_gram").agg(count("*").alias("occurrences"))
    return counts.where(col("occurrences") >= -(-total_grams // one_in))


def build_index_rows(files: DataFrame, scheme: Winnowing = STANDARD) -> DataFrame:
    """Build one inverted index row per hash and file, with the counts needed to score a lookup."""
    file_hashes = to_source_documents(files).select(
        "path", scheme.hash_counts("text").alias("hashes")
    )
    file_hashes = materialize(
        file_hashes.withColumn("file_fingerprints", fingerprint_count("hashes"))
    )
    postings = file_hashes.select("path", "file_fingerprints", inline("hashes"))
    file_counts = postings.groupBy("gram_hash").agg(count("*").alias("hash_files"))
    shared_hashes = materialize(file_counts.where("hash_files > 1"))
    return (
        postings.join(
            broadcast_if_small(shared_hashes, shared_hashes.count()),
            "gram_hash",
            "left",
        )
        .fillna(1, ["hash_files"])
        .select(
            "gram_hash",
            "path",
            "occurrences",
            "first_position",
            "file_fingerprints",
            "hash_files",
        )
    )
