"""Exact item co-occurrence counts that avoid enumerating all pairs of very large baskets.

The input is a DataFrame of distinct numeric (``basket``, ``item``) IDs. A small basket yields a
bounded number of pairs per line. A large one would yield millions, so each item's largest baskets
are deferred: they are only probed for candidate pairs generated from smaller baskets. This is the
prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Pairs in the remaining
large baskets are generated by a block join distributed across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.ordering import top_n_per_group
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.workspace import materialize

MAX_SMALL_BASKET_SIZE = 256
BLOCK_SIZE = 4096


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size.

    ``ordinary`` has one row per small basket, with a sorted ``items`` array. ``large`` has one row
    per line with its basket's ``size``, or is ``None`` if there are no large baskets.
    """

    ordinary: DataFrame
    large: DataFrame | None


def split_by_size(
    lines: DataFrame, ordinary_size: int = MAX_SMALL_BASKET_SIZE
) -> Baskets:
    """Separate baskets small enough to collect into a single array from large baskets."""
    sizes = lines.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = sizes.filter(col("size") > ordinary_size)
    large = None
    if not large_sizes.isEmpty():
        large_sizes = materialize(large_sizes)
        large = materialize(lines.join(large_sizes, "basket"))
        lines = lines.join(large_sizes, "basket", "left_anti")
    small = lines.groupBy("basket").agg(sort_array(collect_list("item")).alias("items"))
    return Baskets(small, large)


def _explode_item_pairs(baskets: Baskets) -> DataFrame:
    exploded = baskets.ordinary.select(
        "items", posexplode("items").alias("index", "item_a")
    )
    later_items = explode(F.slice("items", col("index") + 2, size("items")))
    return exploded.select(
        size("items").alias("size"), "item_a", later_items.alias("item_b")
    )


def count_small_basket_pairs(baskets: Baskets) -> DataFrame:
    """Count the small baskets containing each pair (``item_a`` < ``item_b``) as ``together``."""
    return (
        _explode_item_pairs(baskets)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
    )


def compute_weighted_pairs(baskets: Baskets, weight: Column) -> DataFrame:
    """Sum ``together`` and ``weight`` over all baskets for each pair found in a small basket.

    ``weight`` may reference the basket's ``size``. Large baskets are only probed for these pairs.
    """

    def sum_by_pair(occurrences: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("together", "weight"))
        return occurrences.groupBy("item_a", "item_b").agg(*sums)

    pair_columns = [
        "item_a",
        "item_b",
        lit(1).alias("together"),
        weight.alias("weight"),
    ]
    pairs = sum_by_pair(_explode_item_pairs(baskets).select(pair_columns))
    if baskets.large is None:
        return pairs
    pairs = materialize(pairs)
    large_a, large_b = (
        baskets.large.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    )
    large_pairs = pairs.join(large_a, "item_a").join(
        large_b, ["basket", "item_b"], "left_semi"
    )
    return sum_by_pair(pairs.union(large_pairs.select(pair_columns)))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions by swapping ``item_a`` and ``item_b``."""
    stacked = stack(lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "item_a", "item_b"
    )
    return pairs.select(stacked, *pairs.drop("item_a", "item_b").columns)


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Find all pairs (``item_a`` < ``item_b``) in at least ``min_support`` baskets of any size.

    Each item defers its ``min_support - 1`` largest baskets. The smallest basket containing a
    frequent pair is therefore deferred by neither item, so the pair always becomes a candidate.
    """
    pairs = count_small_basket_pairs(baskets)
    if baskets.large is not None:
        deferred, remaining = _split_largest_baskets(baskets.large, min_support - 1)
        large_pairs = (
            _join_in_blocks(
                remaining, remaining.withColumnRenamed("item", "item_b"), "item_b"
            )
            .filter(col("item") < col("item_b"))
            .select(col("item").alias("item_a"), "item_b", lit(1).alias("together"))
        )
        grouped = pairs.unionByName(large_pairs).groupBy("item_a", "item_b")
        pairs = grouped.agg(F.sum("together").alias("together"))
        pairs = _add_deferred_basket_counts(pairs, deferred, baskets.large, min_support)
    return pairs.filter(col("together") >= min_support)


def count_cooccurring_items(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Count the distinct items that share a basket with each ``item``, as ``partners``.

    ``pairs`` is the output of ``count_small_basket_pairs``. The count for an item's largest basket
    comes from that basket's size. Its other large baskets are merged as bitsets, 64 items per word.
    """
    partners = symmetrize_pairs(pairs).withColumnRenamed("item_a", "item")
    if baskets.large is None:
        return partners.groupBy("item").agg(F.count("*").alias("partners"))
    largest, remaining = _split_largest_baskets(baskets.large, 1)
    basket_bitsets = _merge_bitsets(
        _with_bitset_position(baskets.large, "item"), "basket", "size"
    )
    partner_bitsets = _with_bitset_position(partners, "item_b").unionByName(
        _join_in_blocks(remaining, basket_bitsets, "word"), allowMissingColumns=True
    )
    uncounted_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("counted")))
    other_counts = (
        _merge_bitsets(partner_bitsets, "item")
        .join(largest, "item", "left")
        .join(
            basket_bitsets.withColumnRenamed("bits", "counted"),
            ["basket", "word"],
            "left",
        )
        .select("item", bit_count(uncounted_bits).alias("partners"))
    )
    counts = other_counts.unionByName(
        largest.select("item", (col("size") - 1).alias("partners"))
    )
    return counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _with_bitset_position(rows: DataFrame, item: str) -> DataFrame:
    """Add each item's bitset position: its ``word`` index and a single-bit mask in ``bits``."""
    mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(item, 64).cast("int"))
    return rows.withColumns({"word": shiftright(item, 6), "bits": mask})


def _merge_bitsets(bitsets: DataFrame, *group_keys: str) -> DataFrame:
    return bitsets.groupBy(*group_keys, "word").agg(bit_or("bits").alias("bits"))


def _split_largest_baskets(
    large_lines: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those in each item's ``count`` largest baskets and the rest."""
    sort_order = [desc("size"), desc("basket")]
    largest = materialize(
        top_n_per_group(large_lines, count, ["item"], sort_order).drop("position")
    )
    return largest, large_lines.join(largest, ["basket", "item"], "left_anti")


def _join_in_blocks(lines: DataFrame, contents: DataFrame, block_by: str) -> DataFrame:
    """Join lines to the contents of their large basket, salting the join key with a block ID."""
    num_blocks = ceil(col("size") / BLOCK_SIZE)
    # The input is small but fans out; an explicit partition count prevents AQE from coalescing it.
    repartitioned = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), "item"
    )
    probes = repartitioned.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    ).drop("size")
    salted_contents = contents.withColumn("block", pmod(xxhash64(block_by), num_blocks))
    return probes.join(salted_contents, ["basket", "block"])


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, large_lines: DataFrame, min_support: int
) -> DataFrame:
    """Add to each pair's count the baskets that either item deferred and that contain both items.

    Pairs that could not reach ``min_support`` even if every deferred basket matched are pruned.
    """
    baskets_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    deferred_a, deferred_b = (
        coalesce(name, array()) for name in ("aside_a", "aside_b")
    )

    def build_probes(basket_ids, other_item_column):
        item = col(other_item_column).alias("item")
        return transform(
            basket_ids, lambda basket: struct(basket.alias("basket"), item)
        )

    deferred_b_only = array_except(deferred_b, deferred_a)
    probes = concat(
        build_probes(deferred_a, "item_b"), build_probes(deferred_b_only, "item_a")
    )
    return (
        pairs.join(baskets_by_item.toDF("item_a", "aside_a"), "item_a", "left")
        .join(baskets_by_item.toDF("item_b", "aside_b"), "item_b", "left")
        .filter(
            col("together") + size(deferred_a) + size(deferred_b_only) >= min_support
        )
        .select("item_a", "item_b", "together", inline_outer(probes))
        .join(large_lines, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + F.count("size")).alias("together"))
    )
