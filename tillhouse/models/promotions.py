"""Promotional order classification and regression of units sold on discount."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    weekday,
    when,
)

from tillhouse.functions.dates import to_utc_date
from tillhouse.plans.clean_sales import read_clean_sales
from tillhouse.plans.orders import clean_orders
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.workspace import materialize

MODEL_FOLDER = "models/promo_classifier"
HOLDOUT_MODULUS = 5

_FEATURE_COLUMNS = ["category", "weekday", "log_price", "log_qty", "qty"]


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "weekday": weekday(to_utc_date("order_ts")).cast("string"),
            "log_price": log("price"),
            "log_qty": log("qty"),
        }
    )


def fit_promo_model(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on clean, labelled orders.

    Orders with identical features and label are aggregated into one weighted example.
    Feature hashing avoids collecting a category vocabulary and handles null or unseen categories.
    """
    label = col("is_promo").cast("double").alias("label")
    examples = materialize(
        _with_features(orders).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**13
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Score clean orders with a loaded model, adding a ``promo_probability`` column."""
    probability = vector_to_array(col("probability"))[1].alias("promo_probability")
    return model.transform(_with_features(orders)).select(*orders.columns, probability)


def promo_classifier(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save a promotional order classifier, then score every clean order.

    ``split`` marks each order as ``train``, ``test`` or ``unlabelled`` (null ``is_promo``).
    """
    split = (
        when(col("is_promo").isNull(), "unlabelled")
        .when(col("order_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    orders = clean_orders(read_input(spark, input_dir, "store_orders"))
    projected = orders.select(
        "order_id", "category", "price", "qty", "order_ts", "is_promo"
    )
    orders = materialize(projected).withColumn("split", split)
    training = orders.filter(col("split") == "train")
    if training.isEmpty():
        scored = orders.withColumn("promo_probability", lit(0.5))
    else:
        path = Lake(spark, lake_root).path(MODEL_FOLDER)
        fit_promo_model(training).write().overwrite().save(path)
        # Reloading drops the training summary, which cannot always be serialized to executors.
        scored = score_orders(PipelineModel.load(path), orders)
    return scored.select("order_id", "split", "is_promo", "promo_probability")


def discount_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression of units per sale on discount for each region.

    The coefficients are null for regions where the discount is constant.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    sales = clean_sales.once("store_id", "quantity", "discount_pct", complete=True)
    units = col("quantity")
    discount = col("discount_pct")
    # Compare min and max: merging partial aggregates can give a constant column a tiny variance.
    discount_varies, units_vary = (
        F.min(column) < F.max(column) for column in (discount, units)
    )
    regressions = (
        sales.join(clean_sales.stores.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(
            count("*").alias("sale_count"),
            when(discount_varies, regr_intercept(units, discount)).alias("intercept"),
            when(discount_varies, regr_slope(units, discount)).alias("slope"),
            when(discount_varies & units_vary, regr_r2(units, discount)).alias(
                "r_squared"
            ),
        )
    )
    return regressions.withColumn(
        "units_at_20_pct", col("intercept") + 0.2 * col("slope")
    )
