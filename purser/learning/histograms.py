"""Executor-side array routines for histogram-based forest training and evaluation."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_SCHEMA = "bins binary, labels binary, first_sample bigint, draws array<binary>"
HISTOGRAMS_SCHEMA = "tree bigint, cells binary, sums binary"
SPLITS_SCHEMA = """
    tree bigint, node bigint, slot bigint, left_bins array<bigint>, gain double,
    left array<double>, right array<double>
"""
SCORES_SCHEMA = "forest string, label int, n_rows bigint, probability double"

# Small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_CHUNK = 12_000

# Extra bootstrap samples go in new blocks with a copy of the rows, which bounds the block size.
_SAMPLES_PER_BLOCK = 32


def impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Compute 'gini' or 'entropy' impurity from counts whose first axis is the label."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    if criterion == "gini":
        return (probs * (1 - probs)).sum(axis=0)
    if criterion == "entropy":
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=0)
    raise ValueError(f"unknown impurity: {criterion}")


def _codes(values: np.ndarray, name: str, n_codes: int) -> np.ndarray:
    if not np.isin(values, np.arange(n_codes)).all():
        raise ValueError(f"{name} must be a whole number from 0 to {n_codes - 1}")
    return values


def _bin_features(table: pa.Table, slots: Sequence[tuple], width: int) -> np.ndarray:
    """Return the bin index of every row and vector slot, flattened in row-major order."""
    columns = {
        name: table[name].to_numpy().astype(float)
        for name in {slot[0] for slot in slots}
    }
    bins = np.empty((table.num_rows, len(slots)), np.min_scalar_type(width))
    for slot, (name, n_bins, category, thresholds) in enumerate(slots):
        if category is not None:
            bins[:, slot] = columns[name] == category
        elif thresholds is None:
            bins[:, slot] = _codes(columns[name], name, n_bins)
        elif np.isnan(columns[name]).any():
            raise ValueError(f"{name} has missing values")
        else:
            bins[:, slot] = np.searchsorted(thresholds, columns[name])
    return bins.ravel()


def pack(
    batches: Iterator[pa.RecordBatch],
    slots: Sequence[tuple],
    width: int,
    seeds: Sequence[tuple],
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's distinct rows and pack them into ``BLOCKS_SCHEMA`` records.

    Each seed produces one bootstrap sample, whose per-row weights are stored in ``draws``.
    """
    if not (batches := list(batches)):
        return
    keys = [name for name in batches[0].schema.names if name != "_count"]
    grouped = pa.Table.from_batches(batches).group_by(keys, use_threads=False)
    table = grouped.aggregate([("_count", "sum")]).sort_by(
        [(name, "ascending") for name in keys]
    )
    counts = table["_count_sum"].to_numpy().astype(np.int64)

    def draw_weights(seed: tuple) -> bytes:
        draws = np.random.default_rng([*seed, 1 + table["_block"][0].as_py()]).poisson(
            counts
        )
        return draws.astype(np.min_scalar_type(draws.max())).tobytes()

    block = {
        "bins": _bin_features(table, slots, width).tobytes(),
        "labels": _codes(table["_label"].to_numpy(), "_label", 2)
        .astype(np.uint8)
        .tobytes(),
    }
    for start in range(0, len(seeds), _SAMPLES_PER_BLOCK):
        draws = list(map(draw_weights, seeds[start : start + _SAMPLES_PER_BLOCK]))
        yield pa.RecordBatch.from_pylist(
            [block | {"first_sample": start, "draws": draws}]
        )


def build_label_histograms(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Mapping], width: int
) -> Iterator[pa.RecordBatch]:
    """For each batch and tree, count sampled rows by candidate slot, open node, label and bin."""
    for batch in batches:
        blocks = [
            block | {"bins": np.frombuffer(block["bins"], np.min_scalar_type(width))}
            for block in batch.to_pylist()
        ]
        for sample_idx, tree_group in groupby(
            enumerate(trees), key=lambda pair: pair[1]["sample"]
        ):
            chunks = [
                chunk
                for block in blocks
                for chunk in _get_sampled_chunks(block, sample_idx)
            ]
            if not chunks:
                continue
            cached_tree = None
            for tree_idx, tree in tree_group:
                # Trees with the same sample but different criteria often share their top levels.
                if cached_tree is None or not _can_share_histogram(tree, cached_tree):
                    cached_tree = tree
                    sums = _compute_histogram(tree, width, chunks)
                    cells = np.flatnonzero(sums).astype(np.int32)
                row = {
                    "tree": tree_idx,
                    "cells": cells.tobytes(),
                    "sums": sums[cells].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])


def _get_sampled_chunks(block: Mapping, sample_idx: int) -> list[tuple]:
    """Return ``(bins, row offsets, labels, weights)`` chunks for a block's bootstrap sample."""
    offset = sample_idx - block["first_sample"]
    if not 0 <= offset < len(block["draws"]):
        return []
    bins = block["bins"]
    labels = np.frombuffer(block["labels"], np.uint8)
    draws = np.frombuffer(
        block["draws"][offset], f"u{len(block['draws'][offset]) // len(labels)}"
    )
    sampled_indices = np.flatnonzero(draws > 0)
    columns = (
        sampled_indices,
        labels.take(sampled_indices),
        draws.take(sampled_indices).astype(float),
    )
    n_chunks = 1 + len(sampled_indices) // _ROWS_PER_CHUNK
    chunks = zip(*(np.array_split(column, n_chunks) for column in columns))
    return [
        (bins, indices * (len(bins) // len(labels)), *rest) for indices, *rest in chunks
    ]


def _can_share_histogram(tree: Mapping, other: Mapping) -> bool:
    fields = "open", "candidates", "tested", "children"
    return all(np.array_equal(tree[name], other[name]) for name in fields)


def _route_to_nodes(tree: Mapping, width: int, bins, row_offsets) -> np.ndarray:
    split_slots = tree["tested"]
    children = tree["children"].astype(np.intp)
    node_ids = np.zeros(len(row_offsets), np.intp)
    for _ in range(tree["depth"]):
        row_bins = _gather_bins(bins, row_offsets, split_slots, node_ids)
        node_ids *= width
        node_ids += row_bins
        node_ids = children.take(node_ids)
    return node_ids


def _gather_bins(bins, row_offsets, slots, node_ids) -> np.ndarray:
    """Return each row's bin in the vector slot that ``slots`` assigns to its node."""
    indices = slots.take(node_ids)
    indices += row_offsets
    return bins.take(indices)


def _compute_histogram(
    tree: Mapping, width: int, chunks: Sequence[tuple]
) -> np.ndarray:
    (n_open, n_candidates), n_nodes = tree["candidates"].shape, len(tree["tested"])
    n_cells = 2 * n_open * width
    # Rows that do not reach an open node are counted in overflow cells, which are discarded.
    node_offsets = np.full(n_nodes, n_cells)
    node_offsets[tree["open"]] = np.arange(0, n_cells, 2 * width)
    candidates = np.zeros((n_candidates, n_nodes), np.intp)
    candidates[:, tree["open"]] = tree["candidates"].T
    sums = np.zeros((n_candidates, n_cells))
    for bins, row_offsets, labels, weights in chunks:
        node_ids = _route_to_nodes(tree, width, bins, row_offsets)
        cell_offsets = node_offsets.take(node_ids) + labels.astype(np.intp) * width
        for candidate_sums, slots in zip(sums, candidates):
            cells = cell_offsets + _gather_bins(bins, row_offsets, slots, node_ids)
            candidate_sums += np.bincount(cells, weights, n_cells)[:n_cells]
    return sums.ravel()


def find_best_splits(
    histograms: pa.Table, trees: Sequence[Mapping], width: int, is_nominal: np.ndarray
) -> pa.Table:
    """Merge a tree's ``HISTOGRAMS_SCHEMA`` rows and return each open node's highest-gain split."""
    tree_idx = histograms["tree"][0].as_py()
    tree = trees[tree_idx]
    candidates = tree["candidates"]
    criterion = tree["impurity"]
    sums = np.zeros(candidates.size * 2 * width)
    for row in histograms.to_pylist():
        sums[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(row["sums"])
    # Axes: label, node, candidate, bin.
    counts = sums.reshape(-1, len(candidates), 2, width).transpose(2, 1, 0, 3)

    # For binary labels, the optimal subset is a prefix of the categories sorted by positive rate.
    bin_totals = counts.sum(axis=0)
    positive_rates = np.where(
        bin_totals > 0, counts[1] / np.maximum(bin_totals, 1), np.inf
    )
    order = np.argsort(
        np.where(is_nominal[candidates][..., None], positive_rates, 0), kind="stable"
    )
    left = np.take_along_axis(counts, order[None], axis=-1).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    weighted_impurity = n_left * impurity(left, criterion) + n_right * impurity(
        right, criterion
    )
    gains = impurity(parent, criterion) - weighted_impurity / np.maximum(
        n_left + n_right, 1
    )
    gains[(n_left == 0) | (n_right == 0)] = 0

    def select_split(open_idx: int, node_id: int) -> dict:
        candidate, split_idx = divmod(gains[open_idx].argmax(), width)
        return {
            "tree": tree_idx,
            "node": node_id,
            "slot": int(candidates[open_idx, candidate]),
            "left_bins": order[open_idx, candidate, : split_idx + 1].tolist(),
            "gain": float(gains[open_idx, candidate, split_idx]),
            "left": left[:, open_idx, candidate, split_idx].tolist(),
            "right": right[:, open_idx, candidate, split_idx].tolist(),
        }

    return pa.Table.from_pylist(
        [select_split(*pair) for pair in enumerate(tree["open"])]
    )


def count_scores(
    batches: Iterator[pa.RecordBatch],
    forests: Mapping[str, Sequence[tuple[int, np.ndarray]]],
    trees: Sequence[Mapping],
    slots: Sequence[tuple],
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's row counts by forest, label and probability, in ``SCORES_SCHEMA``.

    Each forest is a sequence of (index into ``trees``, per-node class votes) pairs.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        bins, row_offsets = _bin_features(table, slots, width), np.arange(
            table.num_rows
        ) * len(slots)
        leaf_ids = [_route_to_nodes(tree, width, bins, row_offsets) for tree in trees]
        for name, forest in forests.items():
            neg_votes, pos_votes = sum(
                votes.take(leaf_ids[idx], axis=0) for idx, votes in forest
            ).T
            scored = table.select(["_label", "_count"]).append_column(
                "probability", pa.array(pos_votes / (neg_votes + pos_votes))
            )
            grouped = scored.group_by(["_label", "probability"], use_threads=False)
            counts = grouped.aggregate([("_count", "sum")])
            scores = {
                "forest": pa.repeat(name, counts.num_rows),
                "label": counts["_label"],
                "n_rows": counts["_count_sum"],
                "probability": counts["probability"],
            }
            yield from pa.table(scores).to_batches()
