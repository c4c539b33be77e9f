"""Customer marts. Customers are identified by their normalised email address."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, months_between, trunc

from tillhouse.functions.money import from_cents
from tillhouse.operators.quantiles import nearest_rank, select_order_statistics
from tillhouse.plans.clean_sales import CleanSales, read_clean_sales
from tillhouse.sources.workspace import materialize

RFM_SCORE_LEVELS = 5


def compute_customer_activity(clean_sales: CleanSales) -> DataFrame:
    """Compute each customer's ``recency_days``, ``sale_count`` and ``revenue``.

    Only sales with a date and a net amount are included. Recency is relative to the latest sale
    date across all customers. The per-customer aggregates are materialized.
    """
    sales = clean_sales.once("customer_email", "sale_date", "net_cents", complete=True)
    customers = materialize(
        sales.groupBy("customer_email").agg(
            F.max("sale_date").alias("last_day"),
            count("*").alias("sale_count"),
            from_cents(F.sum("net_cents")).alias("revenue"),
        )
    )
    as_of_date = lit(customers.select(F.max("last_day")).first()[0])
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return customers.select("customer_email", recency, "sale_count", "revenue")


def customer_rfm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score depends on the fraction of customers who rank strictly lower, so ties get equal scores.
    It is computed as 1 plus the number of exact quintile cutoffs that the value exceeds, which
    avoids a global sort of the customers.
    """
    customers = compute_customer_activity(read_clean_sales(spark, input_dir))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("sale_count"),
        "m_score": col("revenue"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {
        f"cut_{step}": nearest_rank(step, RFM_SCORE_LEVELS)
        for step in range(1, RFM_SCORE_LEVELS)
    }
    cutoff_rows = select_order_statistics(
        unpivoted, ["score"], "merit", quintiles
    ).collect()
    cutoffs = {name: values for name, *values in cutoff_rows}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Duplicates of a sale share its customer and month, so no separate deduplication is needed.
    """
    sales = read_clean_sales(spark, input_dir).rows
    customer_months = (
        sales.filter(col("sale_ts").isNotNull())
        .select("customer_email", trunc("sale_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_email"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
        .select(
            "cohort_month",
            months_since,
            "active_customers",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
