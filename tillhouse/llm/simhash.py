"""SimHash fingerprinting (Charikar, 2002) and near-duplicate clustering of texts."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.errors import InvalidArgument
from tillhouse.llm.byte_index import find_near_duplicate_edges
from tillhouse.llm.columns import unique_column_name, to_utf8_bytes, with_arrow_columns
from tillhouse.llm.groups import with_group_minimum, join_lookup
from tillhouse.llm.words import WHITESPACE_TABLE, split_words
from tillhouse.operators.components import connected_components
from tillhouse.sources.workspace import materialize

_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**15


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute a 64-bit SimHash fingerprint for each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint 0.
    """
    words = split_words(texts, WHITESPACE_TABLE).single_spaced()
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for text_idx, (first, count, width) in enumerate(
        zip(words.bounds, shingle_counts, widths)
    ):
        starts = words.starts[first : first + count]
        ends = words.ends[first + width - 1 :][:count]
        for offset in range(0, count, _HASH_BATCH_SIZE):
            batch = slice(offset, offset + _HASH_BATCH_SIZE)
            bit_counts[text_idx] += _count_set_bits(
                words.content, starts[batch], ends[batch]
            )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def _count_set_bits(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the shingles and count how many hashes have each of the 64 bits set."""
    shingles = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, len(starts)
    )
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)


def _fingerprint_documents(
    docs: DataFrame, member_key: Column, text_column: str, shingle_words: int
) -> DataFrame:
    """Return the ``member`` key and ``fingerprint`` of each document."""
    if shingle_words < 1:
        raise InvalidArgument("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (compute_fingerprints(texts.to_pylist(), shingle_words),)

    texts = docs.select(
        member_key.alias("member"), to_utf8_bytes(text_column).alias("text")
    )
    hashed = with_arrow_columns(
        texts, fingerprint_batch, [col("text")], "fingerprint bigint"
    )
    return materialize(hashed.drop("text"))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum member (``first``) and component ``root``.

    Exact duplicates share a fingerprint, so they are searched and linked only once.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges = find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (a signed integer) and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts with no
    words have fingerprint 0 and are linked like any other. The output has one row per input row,
    including duplicates. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored.
    """
    fingerprints = _fingerprint_documents(
        docs, col(id_column), text_column, shingle_words
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    min_ids = with_group_minimum(clusters, "root", "fingerprint", leader=col("first"))
    joined = join_lookup(
        fingerprints, min_ids.select("fingerprint", "leader"), "fingerprint", "member"
    )
    return joined.select(
        col("member").alias(id_column),
        "fingerprint",
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component.

    All columns are preserved. Null ids sort last. Ties on id are broken by a hash of the text, and
    any remaining ties are broken arbitrarily.
    """
    member_key = struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )
    clusters = _cluster_fingerprints(
        _fingerprint_documents(docs, member_key, text_column, shingle_words),
        max_distance,
    )
    join_key = unique_column_name(docs, "member")
    representatives = (
        clusters.groupBy("root").agg(F.min("first").alias(join_key)).select(join_key)
    )
    # Identical key types on both sides let the join reuse the shuffle from dropDuplicates.
    keyed = docs.withColumn(
        join_key, member_key.cast(representatives.schema[join_key].dataType)
    )
    return (
        keyed.dropDuplicates([join_key])
        .join(representatives, join_key, "semi")
        .drop(join_key)
    )
