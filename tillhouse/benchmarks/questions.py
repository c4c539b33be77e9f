"""SQL queries timed by the benchmarks.

Each reads two columns and returns a count ``n`` and a sum ``s`` per group. Sums are computed in
integer cents, so every copy of a table gives identical results regardless of row order.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import read_input

PAID_PER_STORE_SQL = """
    SELECT ss_store_sk, count(*) AS n, sum(bigint(rint(ss_net_paid * 100))) / 100 AS s
    FROM IDENTIFIER(:source)
    GROUP BY ALL
"""

PRICE_PER_CATEGORY = """
    SELECT category, count(*) AS n, sum(bigint(rint(price * 100))) / 100 AS s
    FROM IDENTIFIER(:source)
    GROUP BY ALL
"""


def _run_query(
    spark: SparkSession, input_dir: str, table: str, query: str
) -> DataFrame:
    view = f"{table}_input"
    read_input(spark, input_dir, table).createOrReplaceTempView(view)
    return spark.sql(query, {"source": view})


def store_paid_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count ticket lines and sum net paid per store, using SQL on ``store_sales_input``."""
    return _run_query(spark, input_dir, "store_sales", PAID_PER_STORE_SQL)


def category_price_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders and sum prices per category, using SQL on ``store_orders_input``."""
    return _run_query(spark, input_dir, "store_orders", PRICE_PER_CATEGORY)
