"""Household mart: groups of customers linked by shared addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from tillhouse.operators.components import connected_components
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workspace import materialize


def customer_households(
    spark: SparkSession, input_dir: str, *, max_residents: int = 20
) -> DataFrame:
    """Group customers into households using connected components over shared addresses.

    Addresses with more than ``max_residents`` customers are treated as pickup points and ignored.
    The household ID is the smallest customer key in the component.
    """
    lines = read_input(spark, input_dir, "store_sales")
    links = lines.select("ss_customer_sk", "ss_addr_sk").toDF("node", "address")
    links = materialize(links.dropna(subset="node").distinct())
    residences = materialize(
        links.dropna()
        .groupBy("address")
        .agg(count("*").alias("residents"), F.min("node").alias("first_resident"))
        .filter(col("residents") <= max_residents)
    )
    # An edge from each resident to the first connects an address without generating all pairs.
    roots = connected_components(
        links.join(residences, "address").select("node", "first_resident")
    )

    def with_household_id(nodes: DataFrame) -> DataFrame:
        joined = nodes.join(roots, "node", "left")
        return joined.withColumn("household_id", coalesce("root", "node"))

    members = with_household_id(links.select("node").distinct())
    addresses = with_household_id(
        residences.select(col("first_resident").alias("node"))
    )
    sizes = members.groupBy("household_id").agg(count("*").alias("household_size"))
    address_counts = addresses.groupBy("household_id").agg(
        count("*").alias("addresses")
    )
    return members.join(
        sizes.join(address_counts, "household_id", "left"), "household_id"
    ).select(
        col("node").alias("ss_customer_sk"),
        "household_id",
        "household_size",
        zeroifnull("addresses").alias("address_count"),
    )
