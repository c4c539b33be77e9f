"""Shared input for the marts: sales that pass Silver validation.

Deduplication is the only step of a mart that shuffles every sale. Given a lake root instead of an
input directory, a mart skips it by reading the Silver table, which is already deduplicated.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.copies import deduplicate
from tillhouse.plans.bronze import BRONZE_STORES
from tillhouse.plans.silver import (
    SILVER_SALES,
    with_integer_measures,
    filter_valid_sales,
    with_measures,
)
from tillhouse.sources.inputs import has_input, read_sales_and_stores
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class CleanSales:
    """Valid sales with ``sale_date``, ``net_cents`` and ``discount_thousandths``, and the stores.

    ``rows`` may still contain duplicates. Read it directly only for duplicate-insensitive
    measures, such as distinct counts.
    """

    rows: DataFrame
    stores: DataFrame
    has_copies: bool

    @classmethod
    def from_raw(cls, raw_sales: DataFrame, stores: DataFrame) -> Self:
        """Build from a batch or streaming DataFrame of raw sales."""
        return cls(
            with_measures(filter_valid_sales(raw_sales, stores)),
            stores,
            has_copies=True,
        )

    @classmethod
    def from_silver(cls, silver: DataFrame, stores: DataFrame) -> Self:
        """Build from persisted Silver rows."""
        return cls(with_integer_measures(silver), stores, has_copies=False)

    def once(self, *columns: str, complete: bool = False) -> DataFrame:
        """Return ``columns`` deduplicated by ``sale_id``, pruning the rest before the shuffle.

        If ``complete`` is true, drop sales with a null in any of ``columns``.
        """
        sales = self.rows.select(*dict.fromkeys(["sale_id", *columns]))
        if complete:
            sales = sales.dropna(subset=columns)
        if self.has_copies:
            sales = deduplicate(sales, "sale_id")
        return sales.select(*columns)


def read_clean_sales(spark: SparkSession, path: str) -> CleanSales:
    """Read clean sales from an input directory, or from the Silver table under a lake root."""
    lake = Lake(spark, path)
    silver = PartitionedTable(lake, SILVER_SALES)
    if has_input(spark, path, "raw_sales") or not silver.is_committed():
        return CleanSales.from_raw(*read_sales_and_stores(spark, path))
    return CleanSales.from_silver(silver.read(), lake.read(BRONZE_STORES))
