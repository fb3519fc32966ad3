"""Cluster team seasons into playing styles by shooting, rebounds, assists and turnovers."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from hoopstar.functions.numbers import is_finite
from hoopstar.functions.scores import season_year, has_multiple_values
from hoopstar.plans.teams import team_games
from hoopstar.runtime.scratch import materialize
from hoopstar.runtime.threads import map_concurrently

STYLE_FEATURES = ("fg_pct", "fg3a", "oreb", "ast", "tov")


def build_style_features(games: DataFrame) -> DataFrame:
    """Compute win rate and feature means per team season, using rows with all features finite."""
    is_complete = reduce(
        operator.and_, [is_finite(col(name)) for name in STYLE_FEATURES]
    )
    return (
        team_games(games, STYLE_FEATURES)
        .filter(isnotnull("team_id") & isnotnull("season_id") & is_complete)
        .groupBy("team_id", season_year(col("season_id")).alias("season"))
        .agg(
            count("*").alias("sides"),
            avg(col("win").cast("int")).alias("winrate"),
            *[avg(name).alias(name) for name in STYLE_FEATURES],
        )
    )


def cluster_team_styles(
    games: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a ``style`` label to :func:`build_style_features` using k-means on standardized features.

    K-means can converge to a poor local minimum, so the best of ``n_init`` runs is kept. Clusters
    are numbered by ascending field goal percentage to keep labels stable across reruns.
    """
    season_stats = materialize(build_style_features(games))
    moments = season_stats.agg(
        *[
            when(has_multiple_values(col(name)), array(avg(name), stddev_pop(name)))
            for name in STYLE_FEATURES
        ]
    ).first()
    standardized = [
        (col(name) - m[0]) / m[1] for name, m in zip(STYLE_FEATURES, moments) if m
    ]
    if not standardized:
        return season_stats.withColumn("style", lit(0))

    features_df = season_stats.withColumn(
        "features", array_to_vector(array(*standardized))
    )

    def fit(seed: int) -> KMeansModel:
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        estimator = KMeans(
            k=n_clusters, seed=seed, solver="row", initSteps=4, maxIter=100, tol=1e-3
        )
        return estimator.setPredictionCol("style").fit(features_df)

    models = map_concurrently(games.sparkSession, range(n_init), fit)
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(features_df)
        .withColumn("style", get(style_ids, "style"))
        .drop("features")
    )
