"""Segmenting ranked markets by price, income and sales volume."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.prices import MARKET_KEY
from arpent.scratch import materialize
from arpent.session import run_concurrently

_FEATURE_COLUMNS = ("nb_ventes", "prix_m2_median", "revenu_median")

# K-means draws its starting points per partition, so their number must not vary with the cluster.
_PARTITIONS = 4


def cluster_commune_markets(
    mart: DataFrame, segments: int = 5, restarts: int = 5, seed: int = 0
) -> DataFrame:
    """Give each ranked market a ``segment``, numbered from 1 by rising price.

    Segments are the best of several k-means fits on the standardised logarithms of the three
    measures. If there are no more distinct points than segments, each point is one.
    """
    markets = materialize(
        mart.filter("revenu_median > 0").select(*MARKET_KEY, *_FEATURE_COLUMNS)
    )
    points = _standardise(markets)
    if markets.select(*_FEATURE_COLUMNS).distinct().count() <= segments:
        labelled = points.withColumn("cluster", F.struct(*_FEATURE_COLUMNS))
    else:
        ordered = points.repartition(_PARTITIONS, *MARKET_KEY).sortWithinPartitions(
            *MARKET_KEY
        )
        kmeans = KMeans(k=segments, maxIter=30, tol=0.01, predictionCol="cluster")
        attempts = [
            partial(kmeans.fit, ordered, {kmeans.seed: seed + n})
            for n in range(restarts)
        ]
        fits = run_concurrently(mart.sparkSession, *attempts)
        labelled = min(
            fits, key=lambda fit: round(fit.summary.trainingCost, 6)
        ).transform(points)

    numbers = (
        labelled.groupBy("cluster")
        .agg(F.expr("avg(ln(prix_m2_median)) AS level"))
        .selectExpr("cluster", "row_number() OVER (ORDER BY level, cluster) AS segment")
    )
    return labelled.join(numbers, "cluster").select(*markets.columns, "segment")


def _standardise(markets: DataFrame) -> DataFrame:
    """Add ``features``: the logarithms of the measures, at mean 0 and deviation 1."""
    moments = [
        F.expr(f"array(round(avg(ln({name})), 9), round(stddev_pop(ln({name})), 9))")
        for name in _FEATURE_COLUMNS
    ]
    scores = [
        (F.log(name) - mean) / deviation if deviation else F.lit(0.0)
        for name, (mean, deviation) in zip(
            _FEATURE_COLUMNS, markets.agg(*moments).first()
        )
    ]
    return markets.withColumn("features", array_to_vector(F.array(*scores)))
