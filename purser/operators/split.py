"""Train/holdout splits and cross-validation fold assignment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.hashing import key_bucket
from purser.operators.joins import lookup
from purser.operators.ordering import with_row_index, running_totals
from purser.sources.scratch import stage

SEED = 12345
TRAIN_PERCENT = 80
N_FOLDS = 10
TRAIN, HOLDOUT = "train", "holdout"

# Groups above this fraction of all rows are assigned explicitly. There are at most 19 of them.
_LARGE_GROUP_FRACTION = 0.05


def split_bucket(key: str, seed: int = SEED) -> Column:
    """Hash a key to a bucket from 0 to 99 that is stable as rows are added, removed or reordered."""
    return key_bucket(F.col(key), f"split:{seed}:", 100)


def split_by_key(
    key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Assign 'train' or 'holdout' by hash, so rows with the same key share a subset."""
    return F.when(split_bucket(key, seed) < train_percent, TRAIN).otherwise(HOLDOUT)


def fold_by_key(key: str, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Hash each key to a zero-based fold, independently of its train/holdout assignment."""
    return key_bucket(F.col(key), f"fold:{seed}:", n_folds)


def split_randomly(train_percent: int = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Randomly assign 'train' or 'holdout' to rows without a key.

    The split is reproducible given the same partitioning and row order. One random value determines
    both subsets, so every row belongs to exactly one.
    """
    return F.when(F.rand(seed) < train_percent / 100, TRAIN).otherwise(HOLDOUT)


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` so that each label's count differs by at most one across folds.

    ``df`` must have one row per key. Rows are sorted by label, then pseudo-randomly by a hash of
    the key, and assigned to folds round-robin.
    """
    indexed_df = with_row_index(
        df, [label_col, F.xxhash64(key, F.lit(seed)), key], "fold"
    )
    return indexed_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def count_labels_by_fold(
    df: DataFrame, fold: Column, label_col: str, folds: range
) -> DataFrame:
    """Count positive, negative and invalid labels in each of ``folds``, including empty folds."""
    conditions = {
        "n_positive": F.col(label_col) == 1,
        "n_negative": F.col(label_col) == 0,
        "n_unusable": F.col(label_col).isNull() | ~F.col(label_col).isin(0, 1),
    }
    counts = df.groupBy(fold.alias("fold")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    fold_ids = df.sparkSession.range(folds.start, folds.stop, numPartitions=1)
    all_folds_df = fold_ids.select(F.col("id").cast("int").alias("fold"))
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    return (
        all_folds_df.join(counts, "fold", "left")
        .fillna(0, list(conditions))
        .withColumn("positive_rate", F.try_divide(n_positive, n_positive + n_negative))
        .withColumn("has_both", (n_positive > 0) & (n_negative > 0))
    )


def _choose_large_groups(
    sizes: Mapping[int, int], n_other: int, target: float
) -> tuple[int, ...]:
    """Choose the large groups that get closest to ``target`` with up to ``n_other`` extra rows.

    Ties are broken by the smallest total size.
    """
    subsets = {0: ()}
    for group, size in sorted(sizes.items()):
        subsets = {
            total + size: (*subset, group) for total, subset in subsets.items()
        } | subsets

    def distance_to_target(total: int) -> float:
        return max(total - target, target - total - n_other, 0)

    return subsets[min(subsets, key=lambda total: (distance_to_target(total), total))]


def _holdout_condition(groups_df: DataFrame, holdout_fraction: float) -> Column:
    """Build a predicate on the group hash that selects about ``holdout_fraction`` of all rows.

    ``groups_df`` holds each group's hash (``_lot``) and row count (``size``).
    """
    n_rows = groups_df.agg(F.sum("size")).first()[0] or 0
    target = holdout_fraction * n_rows
    is_large = F.col("size") > _LARGE_GROUP_FRACTION * n_rows
    large_sizes = dict(groups_df.where(is_large).collect())
    selected = _choose_large_groups(
        large_sizes, n_rows - sum(large_sizes.values()), target
    )
    remaining = target - sum(large_sizes[group_hash] for group_hash in selected)

    small_groups_df = running_totals(groups_df.where(~is_large), [], "_lot", ["size"])
    reduces_error = F.col("size_so_far") - F.col("size") / 2 < remaining
    max_hash = small_groups_df.where(reduces_error).agg(F.max("_lot")).first()[0]
    group_hash = F.col("_lot")
    return group_hash.isin(list(selected)) | (
        ~group_hash.isin(list(large_sizes)) & (group_hash <= F.lit(max_hash))
    )


def split_by_group(
    df: DataFrame,
    key: str,
    group_col: str,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``group_size`` and ``subset``, keeping all rows of a group in the same subset.

    ``df`` must have one row per key. Rows with a null group are treated as singleton groups.
    Hashing alone could miss the target ratio by the size of a large group, so the few large groups
    are assigned first, to training where possible, and the rest fill the holdout in hash order. The
    split is within 2.5 percentage points of the target, or as close as the large groups allow.
    """
    df = stage(df, "members")
    is_ungrouped = F.col(group_col).isNull()
    group_hash = F.xxhash64(group_col, F.lit(seed)).alias("_lot")
    key_hash = F.xxhash64(F.lit(seed), key).alias("_lot")

    sizes = df.where(~is_ungrouped).groupBy(group_col).agg(F.count("*").alias("size"))
    sizes = stage(sizes, "group-sizes")
    groups_df = sizes.select(group_hash, "size").unionByName(
        df.where(is_ungrouped).select(key_hash, F.lit(1).alias("size"))
    )
    is_holdout = _holdout_condition(groups_df, 1 - train_percent / 100)

    joined_df = lookup(df, sizes, group_col)
    return joined_df.withColumn(
        "_lot", F.when(is_ungrouped, key_hash).otherwise(group_hash)
    ).select(
        *df.columns,
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.when(is_holdout, HOLDOUT).otherwise(TRAIN).alias("subset"),
    )
