"""Copy detection reports over source files, given as rows of (path, content, modified_at)."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from matchprint.functions.overlaps import count_shared_tokens
from matchprint.functions.paths import parent_folder, solution_name
from matchprint.functions.run_counts import count_runs
from matchprint.functions.shares import min_count_for_ratio
from matchprint.functions.text import (
    mask_identifiers,
    normalize_source,
    register_sql_functions,
)
from matchprint.functions.winnowing import (
    STANDARD,
    Winnowing,
    hash_counts_to_tokens,
    hash_to_tokens,
)
from matchprint.operators.copies.containment import (
    NEAR_COPY_THRESHOLD,
    PARTIAL_COPY_THRESHOLD,
    containment_join,
    containment_self_join,
)
from matchprint.operators.copies.corpus import (
    explode_fingerprints,
    explode_kgrams,
    materialize_with_ids,
    signatures,
    to_source_documents,
)
from matchprint.operators.copies.overlap import Scopes, compare_all_pairs
from matchprint.operators.copies.pairs import (
    PAIR_PATHS,
    containment,
    labels_differ,
    pair_paths,
    plagiarism_measure,
    meets_threshold,
    with_pair_columns,
)
from matchprint.operators.copies.ranking import (
    find_top_matches,
    find_top_pairs,
    limit_duplicates,
)
from matchprint.operators.copies.search import fits_broadcast
from matchprint.operators.skew import (
    Crowds,
    broadcast_if_small,
    force_shuffle_join,
    unite,
    with_group_totals,
)
from matchprint.session import run_concurrently
from matchprint.sources.file_tree import read_tree
from matchprint.sources.scratch import materialize
from matchprint.sources.views import publish

BOILERPLATE_THRESHOLD = 10

# A k-gram starts at every position, so the first characters of the k-grams cover the whole text.
_CHARACTER = "left(k_gram, 1)"

# Columns read from each view for counting. In per-character views, only a file's first row has its path.
_COUNTED_COLUMNS = {
    "grams": ("if(position = 0, path, NULL) AS path", "k_gram", "is_kept"),
    "window_minima": ("if(window_position = 0, path, NULL) AS path", "min_hash"),
    "fingerprints": ("path", "gram_hash"),
}

# Maps each fingerprinting stage to its source view and a function that extracts its values.
STAGE_VALUES = {
    "characters": (
        "grams",
        lambda batch: pc.utf8_slice_codeunits(batch["k_gram"], 0, 1),
    ),
    "grams": ("grams", lambda batch: batch["k_gram"]),
    "kept_grams": (
        "grams",
        lambda batch: pc.if_else(batch["is_kept"], batch["k_gram"], None),
    ),
    "window_minima": ("window_minima", lambda batch: batch["min_hash"]),
    "fingerprints": ("fingerprints", lambda batch: batch["gram_hash"]),
}


def load_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `root`, add folder and solution name, and register the `corpus` view."""
    corpus = read_tree(spark, root).select(
        "path",
        parent_folder("path").alias("folder"),
        solution_name("path").alias("solution"),
        "content",
        octet_length("content").cast("long").alias("n_bytes"),
    )
    return publish("corpus", corpus)


def register_stage_views(files: DataFrame, scheme: Winnowing = STANDARD) -> None:
    """Register each fingerprinting stage as a lazily evaluated SQL view."""
    _register_document_stage_views(to_source_documents(files), scheme)


def _register_document_stage_views(documents: DataFrame, scheme: Winnowing) -> None:
    register_sql_functions(documents.sparkSession)
    publish("normalized_texts", documents)
    grams = publish("grams", explode_kgrams(documents, scheme.k))
    publish(
        "characters",
        grams.selectExpr("path", "folder", "position", f"{_CHARACTER} AS ch"),
    )
    publish("kept_grams", grams.where("is_kept").drop("is_kept"))
    publish(
        "window_minima",
        documents.select("path", "folder", inline(scheme.window_minima("text"))),
    )
    publish("fingerprints", explode_fingerprints(documents, scheme))


def count_stage_rows(
    spark: SparkSession, root: str, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Register the stage views for `root`, then count rows and distinct values per file and stage."""
    corpus = publish("corpus", materialize(load_corpus(spark, root)))
    _register_document_stage_views(materialize(to_source_documents(corpus)), scheme)
    counts = corpus.select("path", explode(lit(list(STAGE_VALUES))).alias("stage"))
    extractors_by_view = {}
    for stage, (view, extractor) in STAGE_VALUES.items():
        extractors_by_view.setdefault(view, {})[stage] = extractor
    for view, extractors in extractors_by_view.items():
        # Each view explodes one row per file without a shuffle, so a file's rows stay contiguous.
        totals = count_runs(
            spark.table(view).selectExpr(*_COUNTED_COLUMNS[view]), "path", **extractors
        )
        counts = counts.unionByName(
            totals.withColumnRenamed("column", "stage"), allowMissingColumns=True
        )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_distinct"))
    return counts.groupBy("path", "stage").agg(*sums)


def _select_scores(pairs: DataFrame) -> DataFrame:
    return pairs.select(*pair_paths(), plagiarism_measure())


def _with_report_labels(scores: DataFrame) -> DataFrame:
    return scores.select(
        *PAIR_PATHS,
        parent_folder("inspected_path").alias("folder"),
        solution_name("inspected_path").alias("inspected"),
        solution_name("instance_path").alias("instance"),
        "plagiarism_measure",
    )


def to_report_rows(pairs: DataFrame) -> DataFrame:
    """Convert file pairs to the copy report schema."""
    return _with_report_labels(_select_scores(pairs))


def compare_within_folders(file_signatures: DataFrame) -> DataFrame:
    """Compare every ordered pair of signatures per folder, distributing large folders across all tasks."""
    return compare_all_pairs(
        file_signatures, Crowds.for_pairing(file_signatures, ["folder"])
    )


def copy_report(files: DataFrame, scheme: Winnowing = STANDARD) -> DataFrame:
    """Return the fraction of each file's fingerprints found in each other file in its folder."""
    return to_report_rows(
        compare_within_folders(signatures(to_source_documents(files), scheme))
    )


def build_copy_report(
    spark: SparkSession, root: str, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Build the copy report for `root`, highest score first, and register it as the `copy_report` view."""
    corpus = load_corpus(spark, root)

    def compute_scores() -> DataFrame:
        # Materialise first: sorting samples its input, which would otherwise run the comparison twice.
        return materialize(
            _select_scores(
                compare_within_folders(signatures(to_source_documents(corpus), scheme))
            )
        )

    scores, _ = run_concurrently(
        spark, compute_scores, lambda: register_stage_views(corpus, scheme)
    )
    sort_order = [
        desc_nulls_last("plagiarism_measure"),
        "inspected_path",
        "instance_path",
    ]
    return publish("copy_report", _with_report_labels(scores.orderBy(*sort_order)))


def get_top_pairs_per_folder(
    files: DataFrame, top_k: int = 20, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Return the `top_k` highest-scoring ordered pairs in each folder."""
    top_pairs = find_top_pairs(
        signatures(to_source_documents(files), scheme), ["folder"], top_k
    )
    return top_pairs.select(
        "inspected.folder", "place", *pair_paths(), plagiarism_measure()
    )


def get_top_pairs_in_tree(
    spark: SparkSession, root: str, top_k: int = 20, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Run `get_top_pairs_per_folder` on the files under `root`."""
    return get_top_pairs_per_folder(load_corpus(spark, root), top_k, scheme)


def find_nearest_files(
    files: DataFrame, top_k: int = 3, scheme: Winnowing = STANDARD
) -> DataFrame:
    """For each file, find the `top_k` files in its folder that share the most fingerprints with it."""
    file_signatures = signatures(to_source_documents(files, "modified_at"), scheme)
    scopes = Scopes.of(file_signatures, ["folder"])
    index = scopes.searched.ordinary(file_signatures)
    if large_scopes := scopes.searched:
        index = unite(
            index,
            limit_duplicates(
                large_scopes.crowded(file_signatures), ["folder"], top_k + 1
            ),
        )
    probes = file_signatures.withColumn("required", lit(1).cast("long"))
    inspected_path, instance_path = pair_paths()
    return find_top_matches(probes, index, scopes, top_k, labels_differ("id")).select(
        inspected_path,
        "place",
        instance_path,
        "shared",
        containment().alias("containment"),
        (col("instance.modified_at") < col("inspected.modified_at")).alias(
            "is_earlier"
        ),
    )


def find_copies_excluding_boilerplate(
    files: DataFrame,
    threshold: float = PARTIAL_COPY_THRESHOLD,
    max_doc_frequency: int = BOILERPLATE_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find matching pairs across the corpus, ignoring hashes in more than `max_doc_frequency` files.

    The remaining hashes have bounded document frequency, so the self-join is linear in corpus size.
    """
    hashed = materialize_with_ids(
        files.select(
            "path", scheme.hash_counts(normalize_source("content")).alias("hashes")
        )
    )
    hash_counts = hashed.select("id", inline("hashes")).drop("first_position")
    is_rare = f"holders <= {max_doc_frequency}"
    rare_hashes = materialize(
        with_group_totals(hash_counts, ["gram_hash"], "id", is_rare, holders=count("*"))
    )

    inspected_hashes = rare_hashes.where("holders > 1").select(
        "gram_hash", "id", "occurrences"
    )
    instance_hashes = inspected_hashes.toDF(
        "gram_hash", "instance_id", "instance_occurrences"
    )
    shared_counts = (
        inspected_hashes.join(force_shuffle_join(instance_hashes), "gram_hash")
        .where("id != instance_id")
        .groupBy("id", "instance_id")
        .agg(F.sum(least("occurrences", "instance_occurrences")).alias("shared"))
    )
    remaining_counts = rare_hashes.groupBy("id").agg(
        F.sum("occurrences").alias("remaining")
    )
    return (
        shared_counts.join(remaining_counts, "id")
        .where(col("shared") >= min_count_for_ratio(col("remaining"), threshold))
        .join(hashed.selectExpr("id", "path AS inspected_path"), "id")
        .join(
            hashed.selectExpr("id AS instance_id", "path AS instance_path"),
            "instance_id",
        )
        .selectExpr(
            "inspected_path",
            "instance_path",
            "shared",
            "remaining",
            "shared / remaining AS containment",
        )
    )


def find_copies_excluding_starter(
    files: DataFrame,
    starter_files: DataFrame,
    threshold: float = PARTIAL_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find matching pairs within each folder, ignoring hashes from that folder's starter files."""
    hashes = scheme.hash_counts("text")
    hashed = materialize_with_ids(
        to_source_documents(files).select("path", "folder", hashes.alias("hashes"))
    )
    starter_hashes = to_source_documents(starter_files).select("folder", inline(hashes))
    starter_hashes = materialize(starter_hashes.select("folder", "gram_hash"))
    excluded_tokens = (
        hashed.select("id", "folder", inline("hashes"))
        .join(
            broadcast_if_small(starter_hashes, starter_hashes.count()),
            starter_hashes.columns,
            "left_semi",
        )
        .withColumn("tokens", hash_to_tokens(col("gram_hash"), col("occurrences")))
        .groupBy("id")
        .agg(flatten(collect_list("tokens")).alias("discarded"))
    )
    remaining_tokens = array_except(
        hash_counts_to_tokens(col("hashes")), coalesce("discarded", array())
    )
    file_signatures = hashed.join(excluded_tokens, "id", "left").select(
        "path", "folder", remaining_tokens.alias("tokens")
    )
    file_signatures = materialize(file_signatures)
    return containment_self_join(file_signatures, threshold, ["folder"]).select(
        *pair_paths(),
        "shared",
        col("inspected.size").alias("remaining"),
        containment().alias("containment"),
    )


def find_renamed_copies(
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find pairs within each folder that match after masking identifiers, and add their unmasked score."""
    documents = to_source_documents(files)
    masked_signatures = signatures(
        documents.withColumn("text", mask_identifiers("text")), scheme
    )
    pairs = containment_self_join(masked_signatures, threshold, ["folder"])
    pairs = materialize(
        pairs.select(*pair_paths(), containment().alias("masked_containment"))
    )
    unmasked_pairs = with_pair_columns(
        pairs, files, tokens=scheme.tokens(normalize_source("content"))
    )
    shared_count = count_shared_tokens("inspected_tokens", "instance_tokens")
    return unmasked_pairs.select(
        *pairs.columns,
        (shared_count / size("inspected_tokens")).alias("plain_containment"),
    )


def find_snippet_matches(
    snippets: DataFrame,
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find the files that contain each (snippet_id, content) snippet.

    If the snippets are small enough to broadcast, files are fingerprinted and matched in a single pass.
    """
    text = normalize_source("content").alias("text")
    probes = signatures(snippets.select("snippet_id", text), scheme)
    texts = files.select("path", text)
    if fits_broadcast(probes):
        snippet_tokens = probes.selectExpr(
            "snippet_id", "size(tokens) AS asked", "explode(tokens) AS token"
        )
        file_signatures = texts.select("path", scheme.tokens("text").alias("tokens"))
        # Use explode_outer: explode would add a filter on the tokens, making Spark run winnowing twice.
        file_tokens = file_signatures.selectExpr(
            "path", "size(tokens) AS size", "explode_outer(tokens) AS token"
        )
        hits = file_tokens.join(broadcast(snippet_tokens), "token")
        shared_counts = hits.groupBy("path", "size", "snippet_id", "asked").agg(
            count("*").alias("shared")
        )
        pairs = shared_counts.selectExpr(
            "struct(snippet_id, asked AS size) AS inspected",
            "struct(path, size) AS instance",
            "shared",
        ).where(meets_threshold(threshold))
    else:
        pairs = containment_join(probes, signatures(texts, scheme), threshold)
    return pairs.select(
        "inspected.snippet_id",
        "instance.path",
        "shared",
        containment().alias("containment"),
        (col("shared") / col("instance.size")).alias("file_share"),
    )


def find_recurring_copy_pairs(
    files: DataFrame,
    min_folders: int = 2,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find pairs of solution names whose files match in at least `min_folders` folders."""
    files = files.withColumn("solution", solution_name("path"))
    solution_folders = materialize(
        files.select("solution", parent_folder("path").alias("folder")).distinct()
    )
    folder_counts = (
        solution_folders.groupBy("solution").count().where(col("count") >= min_folders)
    )
    file_signatures = signatures(
        to_source_documents(
            files.join(folder_counts, "solution", "left_semi"), "solution"
        ),
        scheme,
    )
    solution_cols = col("inspected.solution"), col("instance.solution")
    recurring_pairs = (
        containment_self_join(file_signatures, threshold, ["folder"])
        .where(solution_cols[0] != solution_cols[1])
        .groupBy(
            least(*solution_cols).alias("solution_a"),
            greatest(*solution_cols).alias("solution_b"),
        )
        .agg(
            count_distinct("inspected.folder").alias("matching_folders"),
            F.max(containment()).alias("max_containment"),
        )
        .where(col("matching_folders") >= min_folders)
    )

    # A name like "Program" may be in every folder, so join on the rarer name first to limit fan-out.
    pairs_with_counts = recurring_pairs.join(
        folder_counts.toDF("solution_a", "folders_a"), "solution_a"
    ).join(folder_counts.toDF("solution_b", "folders_b"), "solution_b")
    keyed_pairs = pairs_with_counts.selectExpr(
        *recurring_pairs.columns,
        "if(folders_a <= folders_b, solution_a, solution_b) AS rarer",
        "if(folders_a <= folders_b, solution_b, solution_a) AS other",
    )
    return (
        keyed_pairs.join(solution_folders.toDF("rarer", "folder"), "rarer")
        .join(solution_folders.toDF("other", "folder"), ["other", "folder"])
        .groupBy(*recurring_pairs.columns)
        .agg(count("*").alias("common_folders"))
        .select(
            "solution_a",
            "solution_b",
            "matching_folders",
            "common_folders",
            "max_containment",
        )
    )
