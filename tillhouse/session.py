"""SparkSession setup and helpers. Job results do not depend on using this session configuration."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing column call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Stack of values overridden by ``temporary_settings``, per session and config key.
_saved_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_saved_settings_lock = Lock()


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible object store, used for ``s3a://`` paths.

    If no keys are set, Hadoop uses its default credential providers, such as the instance role.
    """

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = False

    def settings(self) -> dict[str, str]:
        """Return the Spark S3A settings for the fields that are set."""
        options = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": "true" if self.path_style else None,
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }


def build_session(
    app_name: str = "tillhouse",
    *,
    master: str | None = None,
    object_store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to the cluster configuration."""
    s3_settings = object_store.settings() if object_store else {}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SETTINGS, **s3_settings, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings that cannot be passed as writer or stream options.

    Contexts may overlap across threads: the last one to exit restores the original values.
    """
    with _saved_settings_lock:
        previous_values = _saved_settings.setdefault(spark, defaultdict(list))
        for key, value in settings.items():
            previous_values[key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _saved_settings_lock:
            for key in settings:
                if (value := previous_values[key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot resize at runtime.

    Local mode gains nothing from more partitions than cores. A cluster may still be acquiring
    executors, so ``spark.sql.shuffle.partitions`` serves as a lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(cores, configured) if is_local(spark) else max(cores, configured)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently so straggler tasks don't leave cores idle.

    Actions inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
