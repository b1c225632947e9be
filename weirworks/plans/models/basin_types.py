"""Basin clustering, for comparing dams in similar environments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, count, expr, lit

from weirworks.operators.frames import create_small_df, union_labelled
from weirworks.plans.models.learning import UNLIMITED_ITERATIONS
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import MONTHLY_RAIN_COLUMNS, read_table
from weirworks.storage import resolve_output_folder

FEATURES = (
    "ele_mt_sav",
    "tmp_dc_syr",
    "for_pc_sse",
    "crp_pc_sse",
    *MONTHLY_RAIN_COLUMNS,
)
BASINS_PER_TASK = 50_000
MAX_RESTARTS = 5


def cluster_basins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Group basins into k clusters using k-means on standardised terrain, land cover and climate features.

    Basins with a null in any of the FEATURES get a null `cluster_id`. `sq_distance` is a basin's squared distance to
    its cluster centroid. The centroids and feature scaling parameters are written to `<out_dir>/cluster_means`.
    """
    basins = read_table(spark, data_dir, "basins").select("hybas_id", *FEATURES)
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
    complete = basins.filter(is_complete)
    row_count, means, stddevs = complete.agg(
        count("*"), _aggregate_features("avg"), _aggregate_features("stddev_pop")
    ).first()
    scaled_exprs = [
        f"({name} - {mean}d) / {stddev}d AS {name}" if stddev else f"0d AS {name}"
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    clustered = _with_cluster_id(
        complete.selectExpr("hybas_id", *scaled_exprs), row_count, k, seed
    )

    centroids = (
        clustered.groupBy("cluster_id").agg(_aggregate_features("avg")).collect()
    )
    rows = [
        (cluster_id, *stats)
        for cluster_id, centroid in centroids
        for stats in zip(FEATURES, centroid, means, stddevs)
    ]
    schema = "cluster_id int, feature string, scaled_mean double, feature_mean double, feature_stddev double"
    folder = resolve_output_folder(spark, out_dir, "cluster_basins")
    write_parquet(
        create_small_df(spark, rows, schema).coalesce(1), f"{folder}/cluster_means"
    )

    sq_distance = " + ".join(
        f"pow({name} - centre[{index}], 2)" for index, name in enumerate(FEATURES)
    )
    with_centroids = clustered.join(
        broadcast(
            create_small_df(spark, centroids, "cluster_id int, centre array<double>")
        ),
        "cluster_id",
    )
    subsets = {
        True: with_centroids.withColumn("sq_distance", expr(sq_distance)),
        False: basins.filter(~is_complete),
    }
    return union_labelled(subsets, "is_complete").select(
        "hybas_id", "is_complete", "cluster_id", "sq_distance"
    )


def _aggregate_features(agg_func: str) -> Column:
    return array(*(expr(f"{agg_func}({name})") for name in FEATURES))


def _with_cluster_id(scaled: DataFrame, row_count: int, k: int, seed: int) -> DataFrame:
    # Spark's k-means fails unless it finds k distinct initial centroids. Each initialisation step finds at least one.
    k = scaled.select(*FEATURES).distinct().limit(k).count()
    if k < 2:
        return scaled.withColumn("cluster_id", lit(0))
    estimator = KMeans(
        k=k,
        initSteps=k,
        maxIter=UNLIMITED_ITERATIONS,
        tol=0.01,
        predictionCol="cluster_id",
    )

    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(scaled)
    # Initial centroids depend on partitioning and row order, so repartition and sort by id for determinism.
    training = assembled.repartition(
        row_count // BASINS_PER_TASK + 1, "hybas_id"
    ).sortWithinPartitions("hybas_id")
    for restart in range(MAX_RESTARTS):
        model = estimator.setSeed(seed + restart).fit(training)
        if all(model.summary.clusterSizes):
            return model.transform(assembled)
    raise RuntimeError(
        f"Each of {MAX_RESTARTS} starts left one of the {k} types empty. Try another seed or fewer."
    )
