"""Track the latest state of each corrected sale, allowing for out-of-order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, when

from tillhouse.functions.money import integer_divide
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.schemas import BIGINT, BOOLEAN, RAW_SALES, TIMESTAMP, columns

SALE_VALUE_COLUMNS = (
    "store_id",
    "item_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "sale_ts",
    "customer_email",
)
STATE_SCHEMA = columns(
    sale_id=BIGINT,
    correction_id=BIGINT,
    changed_ts=TIMESTAMP,
    deleted=BOOLEAN,
    **{name: RAW_SALES[name].dataType for name in SALE_VALUE_COLUMNS},
)

# Corrections mostly affect recent sales, whose ids are close together. Partitioning by id range
# therefore lets a batch read few partitions; the modulo caps the number of partition directories.
IDS_PER_RUN = 2**24
ID_PARTITIONS = 4096


def corrections_to_states(corrections: DataFrame) -> DataFrame:
    """Convert each upsert or delete to the resulting sale state; other change types are ignored."""
    is_delete = col("change_type") == "delete"
    return corrections.filter(col("change_type").isin("upsert", "delete")).select(
        "sale_id",
        "correction_id",
        "changed_ts",
        is_delete.alias("deleted"),
        *(when(~is_delete, col(name)).alias(name) for name in SALE_VALUE_COLUMNS),
    )


def get_latest_states(states: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each sale's latest state by ``changed_ts``, then by highest ``correction_id``."""
    newest_first = [
        desc(name) for name in ("changed_ts", "correction_id", *tie_breakers)
    ]
    return top_n_per_group(states, 1, ["sale_id"], newest_first).drop("position")


class SaleStateTable:
    """A merge-on-read table of each corrected sale's latest state, including deletes.

    New states are appended, so a batch writes only its changes, and ``read`` filters out superseded
    states. A partition is compacted to its latest states once it accumulates too many files.
    """

    def __init__(self, lake: Lake, name: str):
        partition_key = pmod(
            integer_divide(col("sale_id"), IDS_PER_RUN), ID_PARTITIONS
        ).cast("string")
        self.dataset = PartitionedDataset(
            name, PARQUET_ZSTD, STATE_SCHEMA, "id_run", lambda: partition_key
        )
        self._table = PartitionedTable(lake, self.dataset)

    def recover(self) -> None:
        """Recover from an interrupted write. Writers call this first."""
        self._table.recover()

    def is_empty(self) -> bool:
        """Return whether the table contains no states."""
        return not self._table.partitions()

    def read(self) -> DataFrame:
        """Return the latest state of each sale."""
        return get_latest_states(self._table.read())

    def sale_ids(self) -> DataFrame:
        """Return the ids of the corrected sales, possibly with duplicates."""
        return self._table.read().select("sale_id")

    def newer(self, states: DataFrame) -> DataFrame:
        """Return each sale's latest state in ``states``, if it supersedes the stored state."""
        if self.is_empty():
            return get_latest_states(states)
        stored_states = self._table.read(self._table.partitions_of(states))
        matched_states = stored_states.join(
            states.select("sale_id").distinct(), "sale_id", "left_semi"
        )
        combined = matched_states.withColumn("stored", lit(True)).unionByName(
            states.withColumn("stored", lit(False))
        )
        return (
            get_latest_states(combined, "stored").filter(~col("stored")).drop("stored")
        )

    def record(self, new_states: DataFrame) -> None:
        """Append the result of ``newer`` and compact any partitions it leaves fragmented."""
        if fragmented := self._table.fragmented(self._table.append(new_states)):
            self._table.replace(
                fragmented, get_latest_states(self._table.read(fragmented))
            )
