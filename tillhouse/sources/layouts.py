"""Storage layouts (file format, codec and compression level), validated before writing.

Spark accepts some codecs whose library is missing and fails only inside the tasks, after it has
cleared the output path. It also silently ignores a compression level set under the wrong option.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import UnsupportedLayout
from tillhouse.session import temporary_settings
from tillhouse.sources.filesystem import get_hadoop_configuration

# Spark's default, INT96, is larger, slower to write and has no statistics for row group pruning.
FILE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_COMMON_CODECS = {
    "none": "none",
    "uncompressed": "none",
    "snappy": "snappy",
    "lz4": "lz4",
    "zstd": "zstd",
}

# Spark's built-in codecs per format, mapping each accepted alias to the name the writer expects.
WRITER_CODECS = {
    "parquet": {**_COMMON_CODECS, "gzip": "gzip", "zlib": "gzip"},
    "orc": {**_COMMON_CODECS, "gzip": "zlib", "zlib": "zlib"},
}

# Codecs that need an extra library on the cluster, and the class used to detect it.
_OPTIONAL_CODECS = {("parquet", "brotli"): "org.apache.hadoop.io.compress.BrotliCodec"}

# Hadoop's names for the zlib levels 1 to 9.
_ZLIB_LEVELS = "BEST_SPEED TWO THREE FOUR FIVE SIX SEVEN EIGHT BEST_COMPRESSION".split()
_ZSTD_LEVELS = [str(level) for level in range(1, 23)]
_BROTLI_LEVELS = [str(level) for level in range(1, 12)]

# The writer option that sets each codec's compression level, and its values starting at level 1.
_COMPRESSION_LEVEL_OPTIONS = {
    ("parquet", "zstd"): ("parquet.compression.codec.zstd.level", _ZSTD_LEVELS),
    ("parquet", "gzip"): ("zlib.compress.level", _ZLIB_LEVELS),
    ("parquet", "brotli"): ("compression.brotli.quality", _BROTLI_LEVELS),
    ("orc", "zstd"): ("orc.compression.zstd.level", _ZSTD_LEVELS),
}


@dataclass(frozen=True)
class Layout:
    """A file format, a codec and, where the codec supports it, an optional compression level."""

    file_format: str
    codec: str
    level: int | None = None

    def __post_init__(self) -> None:
        if self.file_format not in WRITER_CODECS:
            raise UnsupportedLayout(
                f"unknown format {self.file_format!r}; use parquet or orc"
            )
        codecs = WRITER_CODECS[self.file_format]
        if (
            self.codec not in codecs
            and (self.file_format, self.codec) not in _OPTIONAL_CODECS
        ):
            raise UnsupportedLayout(
                f"{self.file_format} has no codec {self.codec!r}; use one of {', '.join(codecs)}"
            )
        _, levels = _COMPRESSION_LEVEL_OPTIONS.get(self._writer_pair, (None, []))
        if self.level is not None and not 1 <= self.level <= len(levels):
            raise UnsupportedLayout(
                f"{self.file_format} {self.codec} has no level {self.level}"
            )

    @classmethod
    def parse(cls, spec: str) -> Self:
        """Parse a case-insensitive ``format:codec`` or ``format:codec:level`` string."""
        match [part.strip() for part in spec.lower().split(":")]:
            case [file_format, codec]:
                return cls(file_format, codec)
            case [file_format, codec, level] if level.isdecimal():
                return cls(file_format, codec, int(level))
        raise UnsupportedLayout(f"{spec!r} is not format:codec or format:codec:level")

    def __str__(self) -> str:
        return ":".join(
            str(part) for part in (self.file_format, self.codec, self.level) if part
        )

    @property
    def name(self) -> str:
        """An identifier safe to use as a folder or table name, such as ``orc_zstd_9``."""
        return str(self).replace(":", "_")

    @property
    def _writer_pair(self) -> tuple[str, str]:
        return self.file_format, WRITER_CODECS[self.file_format].get(
            self.codec, self.codec
        )

    def writer_options(self) -> dict[str, str]:
        """Return compression options for one write or table, leaving session defaults unchanged."""
        options = {"compression": self._writer_pair[1]}
        if self.level is not None:
            level_option, levels = _COMPRESSION_LEVEL_OPTIONS[self._writer_pair]
            options[level_option] = levels[self.level - 1]
        return options

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "error",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a DataFrame in this layout. The ``overwrite`` save mode replaces all partitions."""
        require_codecs_available(df.sparkSession, self)
        writer = df.write.options(**self.writer_options()).partitionBy(*partition_by)
        with temporary_settings(df.sparkSession, FILE_SETTINGS):
            writer.save(path, self.file_format, mode, partitionOverwriteMode="static")


def require_codecs_available(spark: SparkSession, *layouts: Layout) -> None:
    """Raise ``UnsupportedLayout`` if any layout's codec library is missing from the cluster."""
    for layout in layouts:
        codec_class = _OPTIONAL_CODECS.get((layout.file_format, layout.codec))
        if (
            codec_class
            and get_hadoop_configuration(spark).getClassByNameOrNull(codec_class)
            is None
        ):
            raise UnsupportedLayout(
                f"{layout.codec} needs {codec_class}, which this cluster lacks"
            )


def parse_layouts(specs: str) -> tuple[Layout, ...]:
    """Parse whitespace-separated layouts, each in the format ``Layout.parse`` accepts."""
    return tuple(map(Layout.parse, specs.split()))


PARQUET_SNAPPY = Layout("parquet", "snappy")
PARQUET_ZSTD = Layout("parquet", "zstd")
ORC_ZSTD = Layout("orc", "zstd")
