"""Direct file access from Python tasks, which cannot use the Hadoop FileSystem API."""

import re
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, substr

from tillhouse.errors import UnsupportedStore
from tillhouse.sources import filesystem

_SCHEME_AND_AUTHORITY = "^[^:]+:(//[^/]*)?"

# Maps Arrow S3FileSystem arguments to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


def _strip_scheme_and_authority(url: str) -> str:
    return re.sub(_SCHEME_AND_AUTHORITY, "", url)


def task_client(spark: SparkSession, folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return an Arrow filesystem client for ``folder`` and the folder's path on that filesystem.

    Mount points, such as ``viewfs://`` mounts, are resolved to the underlying filesystem.
    """
    resolved_path = filesystem.resolve_path(spark, folder)
    url = urlsplit(resolved_path)
    if url.scheme in ("s3", "s3a"):
        conf = filesystem.get_hadoop_configuration(spark)
        s3_options = {
            name: value
            for name, key in _S3_SETTINGS.items()
            if (value := conf.get(key))
        }
        return arrow_fs.S3FileSystem(
            **s3_options
        ), url.netloc + _strip_scheme_and_authority(resolved_path)
    try:
        client, root = arrow_fs.FileSystem.from_uri(f"{url.scheme}://{url.netloc}/")
    except (pa.ArrowException, OSError) as error:
        raise UnsupportedStore(f"Arrow cannot open {folder}: {error}") from error
    return client, root.rstrip("/") + _strip_scheme_and_authority(resolved_path)


def to_client_path(spark: SparkSession, folder: str, client_root: str) -> Column:
    """Rebase ``file_path`` from ``folder`` onto ``client_root``, its path in the Arrow client."""
    prefix_length = len(
        _strip_scheme_and_authority(filesystem.qualify_path(spark, folder))
    )
    path = regexp_replace("file_path", _SCHEME_AND_AUTHORITY, "")
    return concat(lit(client_root), substr(path, lit(prefix_length + 1)))
