"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, log1p

from tillhouse.marts.customers import compute_customer_activity
from tillhouse.plans.clean_sales import read_clean_sales
from tillhouse.sources.lake import Lake
from tillhouse.sources.workspace import materialize

MODEL_FOLDER = "models/customer_segments"
FEATURE_COLUMNS = ("recency_days", "sale_count", "revenue")


def _with_log_features(customers: DataFrame) -> DataFrame:
    """Log-transform the long-tailed features so that outliers don't form their own clusters."""
    return customers.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )


def build_weighted_points(customers: DataFrame) -> DataFrame:
    """Return the distinct feature combinations, each weighted by its ``customers`` count."""
    return materialize(
        customers.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("customers"))
    )


def fit_segments(
    customers: DataFrame, points: DataFrame, segments: int, seed: int
) -> PipelineModel:
    """Fit a unit-variance scaler and k-means. Requires at least ``segments`` distinct points."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="features")
    scaler_model = scaler.fit(_with_log_features(customers))
    # Spark's k-means fails if it samples fewer than k initial centroids; each step adds at least one.
    kmeans = KMeans(k=segments, initSteps=segments, seed=seed, maxIter=50, tol=0.01)
    kmeans.setWeightCol("customers").setPredictionCol("segment")
    return PipelineModel(
        [scaler_model, kmeans.fit(scaler_model.transform(_with_log_features(points)))]
    )


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign each customer to the nearest ``segment`` using a fitted or loaded model."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "segment"
    )


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    segments: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Train a segmentation model, save it for later scoring, and assign every customer a segment.

    K-means runs on the exact features of all customers. The number of segments is capped at the
    number of distinct feature vectors. With fewer than two segments, every customer is assigned
    segment 0 and no model is saved.
    """
    customers = compute_customer_activity(read_clean_sales(spark, input_dir))
    points = build_weighted_points(customers)
    segments = min(segments, points.count())
    if segments < 2:
        return customers.withColumn("segment", lit(0))
    model = fit_segments(customers, points, segments, seed)
    model.write().overwrite().save(Lake(spark, lake_root).path(MODEL_FOLDER))
    return assign_segments(model, customers)
