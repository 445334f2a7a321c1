"""Models trained on match history. Predictive models train only on data strictly before a cutoff."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from matchprint.operators.learning import (
    TrainingResult,
    fit_class,
    fit_logistic_regression,
    evaluate_probabilities,
    with_feature_vector,
)
from matchprint.operators.matches.league import ROLES, STATISTICS, League
from matchprint.operators.skew import with_group_totals
from matchprint.session import task_count
from matchprint.sources.scratch import materialize

RATES = ("gold_per_min", "kills_per_min", "deaths_per_min", "assists_per_min")

_MAX_ITERATIONS = 50


def predict_winners(
    league: League, cutoff: datetime, prior_games: int = 10
) -> TrainingResult:
    """Predict the radiant win probability `p_radiant` for each match finished at or after `cutoff`.

    A player's edge is their pre-cutoff win rate minus 0.5, smoothed with `prior_games` pseudo-games
    at a 50% win rate. A logistic regression maps the difference between the two sides' edges to a
    probability. Each training match is excluded from its own players' records (leave-one-out)
    to prevent target leakage.
    """
    is_before_cutoff = col("finished_at") < lit(cutoff)
    outcomes = materialize(
        league.seats().select(
            "match_id",
            "player_id",
            (col("radiant") - col("dire")).alias("net_radiant_seats"),
            when(is_before_cutoff, col("won")).otherwise(0).alias("won_here"),
            when(is_before_cutoff, col("lost")).otherwise(0).alias("lost_here"),
        )
    )
    with_totals = with_group_totals(
        outcomes,
        ["player_id"],
        "match_id",
        won=F.sum("won_here"),
        lost=F.sum("lost_here"),
    )
    wins = col("won") - col("won_here")
    losses = col("lost") - col("lost_here")
    player_edge = (wins - losses) / (2 * (wins + losses + prior_games))
    features = with_totals.groupBy("match_id").agg(
        F.sum(col("net_radiant_seats") * player_edge).alias("edge")
    )

    matches = league.matches.select("match_id", "finished_at", "radiant_won")
    matches = materialize(
        matches.join(features, "match_id", "left").fillna(0.0, ["edge"])
    )
    train_df = matches.where(is_before_cutoff).dropna(subset="radiant_won")
    p_radiant = F.round(fit_logistic_regression(train_df, ["edge"], "radiant_won"), 9)
    predictions = matches.where(~is_before_cutoff).withColumn("p_radiant", p_radiant)
    return TrainingResult(
        predictions.select("match_id", "p_radiant"),
        evaluate_probabilities(predictions, "p_radiant", "radiant_won"),
    )


def predict_roles(
    matches: DataFrame, results: DataFrame, cutoff: datetime, max_stddevs: float = 2.0
) -> TrainingResult:
    """Predict the role `predicted_pos` from player statistics for results at or after `cutoff`.

    Features are log-transformed, which makes per-minute rates linear and dampens outliers.
    Placeholder gold values are extreme enough to distort the fit even so, so log income is clipped
    to within `max_stddevs` standard deviations of its training mean. Outlier rows are not dropped.
    """
    numeric_cols = (*STATISTICS, "duration_sec")
    samples = results.dropna(subset=list(STATISTICS)).join(
        matches.where("duration_sec > 0").dropna(subset="finished_at"), "match_id"
    )
    features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in numeric_cols[1:]
    }
    gold_per_min = 60.0 * col("gold") / col("duration_sec")
    is_before_cutoff = (col("finished_at") < lit(cutoff)).alias("is_earlier")
    samples = materialize(
        samples.select(
            "player_id",
            "match_id",
            "pos",
            is_before_cutoff,
            log1p(greatest(gold_per_min, lit(0))).alias("log_income"),
            *(value.alias(name) for name, value in features.items()),
        ).hint("rebalance")
    )

    is_training_row = col("is_earlier") & col("pos").isin(*ROLES)
    mean, stddev = (
        samples.where(is_training_row)
        .agg(avg("log_income"), stddev_pop("log_income"))
        .first()
    )
    if stddev:
        lower, upper = (
            lit(round(mean + sign * max_stddevs * stddev, 6)) for sign in (-1, 1)
        )
        samples = samples.withColumn(
            "log_income", least(greatest("log_income", lower), upper)
        )

    predicted_role = fit_class(
        samples.where(is_training_row), ["log_income", *features], "pos", ROLES
    )
    predictions = samples.where(~col("is_earlier")).select(
        "player_id", "match_id", "pos", predicted_role.alias("predicted_pos")
    )
    accuracy = predictions.where(col("pos").isin(*ROLES)).agg(
        count("*").alias("rows"),
        avg((col("pos") == col("predicted_pos")).cast("int")).alias("accuracy"),
    )
    return TrainingResult(predictions, accuracy)


def _fill_empty_clusters(
    clustered: DataFrame, feature_cols: list[str], num_clusters: int
) -> DataFrame:
    """Continue k-means until `num_clusters` clusters are non-empty, seeding each new one at the farthest point."""
    if clustered.select("cluster_id").distinct().count() >= num_clusters:
        return clustered
    point = array(*feature_cols)
    centroids, clustered = [], clustered.withColumn("distance", lit(0.0))
    for _ in range(_MAX_ITERATIONS):
        aggregates = array(*map(avg, feature_cols)), F.max(struct("distance", point))
        clusters = clustered.groupBy("cluster_id").agg(*aggregates).collect()
        new_centroids = sorted(
            [float(f"{value:.12g}") for value in mean] for _, mean, _ in clusters
        )
        if len(new_centroids) < num_clusters:
            new_centroids.append(max(farthest for _, _, farthest in clusters)[1])
        if new_centroids == centroids:
            break
        centroids = new_centroids
        distances = (
            sum((col(name) - x) ** 2 for name, x in zip(feature_cols, centroid))
            for centroid in centroids
        )
        distances = array(*distances)
        nearest = array_position(distances, array_min(distances)).cast("int") - 1
        clustered = clustered.withColumns(
            {"distance": array_min(distances), "cluster_id": nearest}
        )
    return clustered


def cluster_styles(
    league: League, num_clusters: int = 4, min_games: int = 5, seed: int = 7
) -> TrainingResult:
    """Cluster players by k-means on their standardised per-minute rates and summarise the centroids."""
    valid_league = league.with_matches(league.matches.where("duration_sec > 0"))
    rates = [
        (60 * F.sum(stat) / F.sum("duration_sec")).alias(rate)
        for stat, rate in zip(STATISTICS, RATES)
    ]
    totals = (
        valid_league.outcomes().dropna(subset=list(STATISTICS)).groupBy("player_id")
    )
    totals = totals.agg(count("*").alias("games"), *rates).where(
        col("games") >= min_games
    )
    # K-means initialisation samples by row position, so fix the partitioning and order for reproducibility.
    profiles = materialize(
        league.of_known_players(totals)
        .select("player_id", *RATES)
        .repartition(task_count(totals.sparkSession), xxhash64("player_id"))
        .sortWithinPartitions("player_id")
    )

    stddevs = profiles.agg(*map(stddev_pop, RATES)).first()
    scaled_features: dict[str, Column] = {
        f"scaled_{rate}": col(rate) / float(f"{stddev:.9g}")
        for rate, stddev in zip(RATES, stddevs)
        if stddev
    }
    if scaled_features:
        points = with_feature_vector(
            profiles.withColumns(scaled_features), list(scaled_features)
        )
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=0.01,
            predictionCol="cluster_id",
        )
        effective_k = profiles.select(*RATES).distinct().limit(num_clusters).count()
        clustered = _fill_empty_clusters(
            kmeans.fit(points).transform(points), list(scaled_features), effective_k
        )
    else:
        clustered = profiles.withColumn("cluster_id", lit(0))

    clustered = clustered.select("player_id", *RATES, "cluster_id")
    centroids = clustered.groupBy("cluster_id").agg(
        count("*").alias("players"), *(avg(rate).alias(rate) for rate in RATES)
    )
    return TrainingResult(clustered, centroids)
