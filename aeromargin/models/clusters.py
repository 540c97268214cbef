"""K-means clustering of markets by stage length, load factor, frequency and seasonality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.functions.periods import month_number, year_of
from aeromargin.schemas import MARKET_YEAR
from aeromargin.session import materialize, run_concurrently

_FEATURES = (
    "ln(stage_length)",
    "load_factor",
    "ln(departures)",
    "double(months_flown)",
)

# K-means converges to a local optimum that depends on initialization, so keep the best of several.
_NUM_INITIALIZATIONS = 3


def market_profiles(segments: DataFrame) -> DataFrame:
    """Compute stage length, load factor, departures and months flown per active market-year."""
    months_flown = F.expr(
        "bigint(bit_count(bit_or(shiftleft(1, month_no)))) AS months_flown"
    )
    return (
        segments.withColumns({"year": year_of(), "month_no": month_number()})
        .groupBy(MARKET_YEAR)
        .agg(*sum_columns("pax", "asms", "rpms", "departures"), months_flown)
        .filter("pax > 0 AND rpms > 0 AND departures > 0")
        .select(
            *MARKET_YEAR,
            *named_expressions(
                stage_length="rpms / pax",
                load_factor="least(try_divide(rpms, asms), 1)",
            ),
            "departures",
            "months_flown",
        )
    )


def assign_clusters(profiles: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``cluster_no``, ordered by ascending centroid stage length."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    unscaled_df = profiles.withColumn(
        "raw", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled_df = scaler.fit(unscaled_df).transform(unscaled_df)
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    params = {"k": num_clusters, "maxIter": 50, "tol": 0.01, "solver": "row"}
    estimators = (KMeans(seed=seed + i, **params) for i in range(_NUM_INITIALIZATIONS))
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(kmeans.fit, scaled_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    cluster_no = F.get(F.lit(ranks), F.col("prediction"))
    return best_model.transform(scaled_df).select(
        *profiles.columns, cluster_no.alias("cluster_no")
    )


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, with log features converted to original units."""
    return assignments.groupBy("cluster_no").agg(
        *named_expressions(
            markets="count(*)",
            stage_length="exp(avg(ln(stage_length)))",
            load_factor="avg(load_factor)",
            departures="exp(avg(ln(departures)))",
            months_flown="avg(months_flown)",
        )
    )
