"""A small, interpretable decision tree with exact splits on binary features."""

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.flags import flag, translate
from purser.sources.scratch import scratch_scope, stage
from purser.sources.tables import create_literal_table


class _Counts(NamedTuple):
    n_rows: int
    n_positive: int

    def impurity(self) -> Fraction:
        """Return Gini impurity times the row count, as a fraction so that ties compare exactly."""
        return Fraction(
            2 * self.n_positive * (self.n_rows - self.n_positive), self.n_rows
        )


def _count_by_flag_value(
    assigned_df: DataFrame,
) -> dict[int, dict[int, dict[int, _Counts]]]:
    """Aggregate counts by node, flag and value, collecting at most two rows per node and flag."""
    exploded_df = assigned_df.select(
        "*", F.posexplode("flags").alias("flag_no", "value")
    )
    sums = exploded_df.groupBy("node_id", "flag_no", "value").agg(
        F.sum("n_rows"), F.sum("n_positive")
    )
    counts_by_node = defaultdict(lambda: defaultdict(dict))
    for node_id, flag_no, value, *counts in sums.collect():
        counts_by_node[node_id][flag_no][value] = _Counts(*counts)
    return counts_by_node


def _find_best_split_flag(
    node_counts: _Counts, flag_counts: Mapping[int, Mapping[int, _Counts]]
) -> int | None:
    impurity, flag_no = min(
        (sum(counts.impurity() for counts in counts_by_value.values()), flag_no)
        for flag_no, counts_by_value in flag_counts.items()
    )
    return flag_no if impurity < node_counts.impurity() else None


@scratch_scope()
def grow_flag_tree(
    rows: DataFrame, conditions: Mapping[str, Column], label: str, max_depth: int
) -> DataFrame:
    """Train a decision tree on rows labelled 0 or 1, without sampling or pruning.

    Each node splits on the condition that reduces Gini impurity most, breaking ties in favour of
    the earlier condition, and remains a leaf if none reduces it. Node 1 is the root; node n routes
    rows to 2n + 1 if the condition is true and to 2n otherwise. Returns ``node_id, split_flag,
    n_rows, n_positive, probability``. The input is scanned once to count each flag combination,
    and each level is a single aggregation over those counts.
    """
    flags = [flag(condition).alias(name) for name, condition in conditions.items()]
    counts_df = rows.groupBy(*flags).agg(
        F.count("*").alias("n_rows"), F.sum(label).alias("n_positive")
    )
    combinations = counts_df.select(
        F.array(*conditions).alias("flags"), "n_rows", "n_positive"
    )
    assigned_df = stage(combinations, "combinations").withColumn("node_id", F.lit(1))

    nodes, splits = {}, {}
    for _ in range(max_depth):
        level_splits = {}
        for node_id, flag_counts in _count_by_flag_value(assigned_df).items():
            nodes[node_id] = _Counts(*map(sum, zip(*flag_counts[0].values())))
            flag_no = _find_best_split_flag(nodes[node_id], flag_counts)
            if flag_no is not None:
                level_splits[node_id] = flag_no
                nodes |= {
                    2 * node_id + value: counts
                    for value, counts in flag_counts[flag_no].items()
                }
        if not level_splits:
            break
        splits |= {
            node_id: list(conditions)[flag_no]
            for node_id, flag_no in level_splits.items()
        }
        child_id = 2 * F.col("node_id") + F.get(
            "flags", translate(F.col("node_id"), level_splits)
        )
        assigned_df = assigned_df.withColumn("node_id", child_id).dropna(
            subset="node_id"
        )

    nodes.setdefault(1, _Counts(0, 0))
    records = [
        (node_id, splits.get(node_id), *counts)
        for node_id, counts in sorted(nodes.items())
    ]
    schema = "node_id int, split_flag string, n_rows bigint, n_positive bigint"
    tree_df = create_literal_table(rows.sparkSession, records, schema)
    return tree_df.withColumn("probability", F.try_divide("n_positive", "n_rows"))
