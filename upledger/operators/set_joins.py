"""Set similarity joins that avoid an all-pairs comparison.

Input sets are distinct rows of ``owner`` and ``item``. Results have one row per pair, with
``owner_a`` less than ``owner_b``, the exact number of ``shared`` items and the exact Jaccard
``similarity``. Identical sets are deduplicated to one representative before the join, so a large
group of duplicates costs no more than its output rows. Sets are considered identical if their
sizes and two independent 64-bit checksums match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from upledger.functions.numbers import ceil_quotient
from upledger.operators.frames import skew_join, union_by_name
from upledger.operators.ranking import cumulative_window
from upledger.sources.scratch import materialize

PAIR = ["owner_a", "owner_b"]

# Buckets with more owners than this are salted to spread the self-join across tasks.
OWNERS_PER_PART = 256


def find_overlapping_pairs(sets: DataFrame, min_shared: int) -> DataFrame:
    """Return exactly the pairs of sets that share at least ``min_shared`` items."""
    sets = materialize(sets)
    members, representative_pairs = find_overlapping_classes(sets, min_shared)
    sizes = sets.groupBy("owner").agg(count("*").alias("size"))
    return _expand_to_member_pairs(representative_pairs, members.join(sizes, "owner"))


def find_overlapping_classes(
    sets: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``owner``'s ``representative`` and the overlapping pairs of representatives.

    This is the compact form of ``find_overlapping_pairs``. Owners with the same representative
    form an equivalence class: they all pair with each other and with the same other owners. Items
    with a single owner are ignored, and items with identical owners are collapsed into one item
    weighted by their count. ``sets`` is read twice.

    Candidates are generated by prefix filtering. Each class excludes a suffix of its most frequent
    items, up to a total weight of ``min_shared - 1``, since a qualifying pair must share an item
    in both prefixes. Very frequent items therefore generate no candidates and are only looked up
    for pairs that matched on another item.
    """
    weight = col("item.weight")
    members, distinct_sets = _collapse_equal_sets(
        _weighted_shared_items(sets), min_shared, weight
    )
    shared_items = materialize(_with_bucket_size(distinct_sets, "item"))
    frequency_window = Window.partitionBy("owner").orderBy(desc("crowd"), desc("item"))
    suffixes = (
        shared_items.withColumn(
            "is_held",
            F.sum(weight).over(cumulative_window(frequency_window)) < min_shared,
        )
        .groupBy("owner")
        .agg(collect_list(when(col("is_held"), col("item"))).alias("held"))
    )
    prefix_items = shared_items.join(suffixes, "owner").filter(
        ~array_contains("held", col("item"))
    )
    candidates = materialize(
        _pairs_in_buckets(prefix_items, "item")
        .groupBy(*PAIR)
        .agg(F.sum(weight).alias("shared"))
    )
    representative_pairs = (
        union_by_name(
            candidates, _shared_held_items(candidates, suffixes, shared_items)
        )
        .groupBy(*PAIR)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    return members, representative_pairs


def find_similar_pairs(
    sets: DataFrame,
    min_similarity: float,
    min_size: int,
    num_bands: int = 20,
    band_width: int = 4,
) -> DataFrame:
    """Find pairs of sets with at least ``min_size`` items each that meet ``min_similarity``.

    Candidates come from MinHash LSH banding and are verified exactly, so there are no false
    positives. A pair with Jaccard similarity s is missed with probability
    ``(1 - s ** band_width) ** num_bands``: by default 0.4% at 0.7 and under 1e-9 at 0.9.
    """
    members, distinct_sets = _collapse_equal_sets(sets, min_size, lit(1))

    def hash_band(band_idx: int) -> Column:
        seeds = range(band_idx * band_width, (band_idx + 1) * band_width)
        return xxhash64(*(F.min(_item_hash(seed)) for seed in seeds))

    signatures = distinct_sets.groupBy("owner").agg(
        count("*").alias("size"),
        array(*map(hash_band, range(num_bands))).alias("bands"),
    )
    banded = materialize(signatures).withColumn("band", explode("bands"))
    candidates = (
        _pairs_in_buckets(_with_bucket_size(banded, "band"), "band", ["size"])
        .filter(
            least("size_a", "size_b") / greatest("size_a", "size_b") >= min_similarity
        )
        .drop("band")
        .distinct()
    )
    verified = (
        candidates.join(distinct_sets.withColumnRenamed("owner", "owner_a"), "owner_a")
        .join(distinct_sets.withColumnRenamed("owner", "owner_b"), ["owner_b", "item"])
        .groupBy(*PAIR, "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(_jaccard() >= min_similarity)
    )
    return _expand_to_member_pairs(verified, members.withColumn("size", col("weight")))


def _jaccard() -> Column:
    return col("shared") / (col("size_a") + col("size_b") - col("shared"))


def _item_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "item")


def _fingerprint(column: str) -> Column:
    """Aggregate: order-independent fingerprint (count and two checksums) of distinct values."""
    checksums = (bit_xor(xxhash64(lit(seed), column)) for seed in (-1, -2))
    return struct(count("*").alias("size"), *checksums).alias("fingerprint")


def _weighted_shared_items(sets: DataFrame) -> DataFrame:
    """Collapse items with identical owners into one ``(id, weight)`` item; drop unshared items."""
    item_groups = (
        sets.groupBy("item")
        .agg(_fingerprint("owner"))
        .filter(col("fingerprint.size") > 1)
        .groupBy("fingerprint")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
    )
    weighted_item = struct(col("item").alias("id"), "weight")
    return sets.join(item_groups, "item").select("owner", weighted_item.alias("item"))


def _collapse_equal_sets(
    sets: DataFrame, min_weight: int, item_weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets, dropping those whose total ``weight`` is below ``min_weight``.

    Returns the mapping from ``owner`` to ``representative``, and the representatives' sets.
    """
    sets = materialize(sets)
    owners = (
        sets.groupBy("owner")
        .agg(F.sum(item_weight).alias("weight"), _fingerprint("item"))
        .filter(col("weight") >= min_weight)
    )
    classes = owners.groupBy("fingerprint").agg(F.min("owner").alias("representative"))
    members = materialize(owners.join(classes, "fingerprint").drop("fingerprint"))
    representatives = members.filter(col("owner") == col("representative")).select(
        "owner"
    )
    return members, skew_join(sets, representatives, ["owner"], "left_semi")


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand representative pairs into owner pairs, including the pairs within each class."""
    self_pairs = members.filter(col("owner") == col("representative")).select(
        *(col("owner").alias(name) for name in PAIR), col("weight").alias("shared")
    )
    membership = members.select("representative", "owner", "size")
    return (
        union_by_name(pairs.select(*PAIR, "shared"), self_pairs)
        .join(membership.toDF("owner_a", "one", "size_a"), "owner_a")
        .join(membership.toDF("owner_b", "other", "size_b"), "owner_b")
        .filter((col("owner_a") != col("owner_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            _jaccard().alias("similarity"),
        )
    )


def _shared_held_items(
    pairs: DataFrame, suffixes: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return one row per pair and shared item that prefix filtering excluded for either owner."""
    suffix_b_only = array_except("held_b", "held_a")
    lookups = array(
        struct(col("owner_b").alias("owner"), col("held_a").alias("items")),
        struct(col("owner_a").alias("owner"), suffix_b_only.alias("items")),
    )
    return (
        pairs.join(suffixes.toDF("owner_a", "held_a"), "owner_a")
        .join(suffixes.toDF("owner_b", "held_b"), "owner_b")
        .select(*PAIR, inline(lookups))
        .withColumn("item", explode("items"))
        .join(sets, ["owner", "item"], "left_semi")
        .select(*PAIR, col("item.weight").alias("shared"))
    )


def _with_bucket_size(df: DataFrame, bucket_col: str) -> DataFrame:
    """Add each bucket's row count as ``crowd`` and drop single-row buckets."""
    bucket_sizes = df.groupBy(bucket_col).agg(count("*").alias("crowd"))
    return df.join(bucket_sizes.filter(col("crowd") > 1), bucket_col)


def _pairs_in_buckets(
    df: DataFrame, bucket_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair the owners within each bucket using a salted self-join.

    Each column in ``extra_cols`` is included for both owners, suffixed with ``_a`` and ``_b``.
    """
    num_salts = ceil_quotient("crowd", OWNERS_PER_PART)

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        aliased_cols = (
            col(name).alias(f"{name}_{suffix}") for name in ("owner", *extra_cols)
        )
        return df.select(bucket_col, salt.alias("part"), *aliased_cols)

    replicated = build_join_side("a", explode(sequence(lit(0), num_salts - 1)))
    salted = build_join_side("b", pmod(xxhash64("owner"), num_salts))
    pairs = replicated.join(salted, [bucket_col, "part"]).filter(
        col("owner_a") < col("owner_b")
    )
    return pairs.drop("part")
