"""Find storage that can be reclaimed from replaced, abandoned and withdrawn files."""

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, timestamp_millis

from tillhouse.maintenance.compaction import PARTITIONED_DATASETS
from tillhouse.maintenance.publishing import WITHDRAWN_FOLDER
from tillhouse.plans.corrections import MERGED_STATES_PATH
from tillhouse.plans.silver import SILVER_SALES
from tillhouse.sources import filesystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.listing import data_bytes, list_folder_entries
from tillhouse.sources.partitioned import list_retired_folders
from tillhouse.sources.workspace import materialize
from tillhouse.streaming.corrections import LIVE_SALE_STATES

_MUTABLE_TABLES = (
    *PARTITIONED_DATASETS,
    LIVE_SALE_STATES,
    f"{SILVER_SALES.name}/{MERGED_STATES_PATH}",
)


def vacuum_plan(
    spark: SparkSession, lake_root: str, *, retention_hours: float = 72
) -> DataFrame:
    """List the lake's folders of obsolete files and flag those past the retention period.

    A file becomes obsolete when it is replaced, abandoned or withdrawn. Live files, unmanaged files
    and files needed for recovery are never listed. Nothing is deleted: remove the ``expired``
    folders with the storage system's own tools. The retention period must exceed the duration of
    the longest write.
    """
    lake = Lake(spark, lake_root)
    obsolete = dict(
        list_retired_folders(spark, lake.path(table)) for table in _MUTABLE_TABLES
    )
    obsolete[lake.path(WITHDRAWN_FOLDER)] = filesystem.list_child_names(
        spark, lake.path(WITHDRAWN_FOLDER)
    )
    listings = (
        list_folder_entries(spark, parent, names).withColumn(
            "folder", concat_ws("/", lit(parent), "folder")
        )
        for parent, names in obsolete.items()
    )
    aggs = F.sum(data_bytes()).alias("size_bytes"), F.max("modified_millis").alias(
        "dead_since"
    )
    folders = reduce(DataFrame.union, listings).groupBy("folder").agg(*aggs)
    non_empty = materialize(folders.filter(col("size_bytes") > 0))
    is_expired = col("dead_since") <= 1000 * (time.time() - 3600 * retention_hours)
    return non_empty.withColumns(
        {"dead_since": timestamp_millis("dead_since"), "expired": is_expired}
    )
