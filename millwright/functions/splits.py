"""Histogram building, split selection and row routing for decision trees within a Spark task.

The root has id 1, and node n has children 2n and 2n + 1. Each row stores one code per feature: the
bin for a numeric feature, or the active one-hot slot for a categorical one (``width`` if none), so
per-row cost is independent of cardinality. Counts are integers and all randomness is hash-based,
so the fitted tree does not depend on how the rows are partitioned.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32
NODE_SCHEMA = """tree_no INT, id BIGINT, node_depth INT, slot BIGINT, bin BIGINT, cut DOUBLE,
                 size BIGINT, failure_share DOUBLE, gain DOUBLE"""

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])


class TreeFitContext(NamedTuple):
    """Training state shared by all tasks.

    ``cuts`` holds each numeric feature's bin edges; ``features`` maps each slot to its feature.
    """

    cuts: np.ndarray
    features: np.ndarray
    feature_count: int
    class_weights: tuple[float, float]
    max_depth: int
    min_leaf_rows: int
    seed: int

    @property
    def width(self) -> int:
        """The number of slots in the one-hot expanded feature vector."""
        return len(self.features)

    @property
    def row_type(self) -> np.dtype:
        """The structured dtype of a binned row."""
        code_dtype = np.min_scalar_type(self.width + NUM_BINS)
        return np.dtype(
            [
                ("draw", "u8"),
                ("target", "u1"),
                ("codes", code_dtype, (self.feature_count,)),
            ]
        )


def compute_bin_edges(numeric_values: np.ndarray) -> np.ndarray:
    """Compute equal-frequency bin edges per column at value midpoints, padded with infinity."""
    edges = np.full((numeric_values.shape[1], NUM_BINS), np.inf)
    for column, values in enumerate(numeric_values.T):
        distinct, counts = np.unique(values, return_counts=True)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if len(midpoints) >= NUM_BINS:
            quantile_idx = np.searchsorted(
                counts.cumsum(), np.arange(1, NUM_BINS) * len(values) / NUM_BINS
            )
            midpoints = np.unique(midpoints.take(quantile_idx, mode="clip"))
        edges[column, : len(midpoints)] = midpoints
    return edges


def bin_batch(ctx: TreeFitContext, batch: pa.RecordBatch) -> np.ndarray:
    """Bin a batch of random draws, targets and compact features into ``ctx.row_type`` rows."""
    draws, targets, feature_lists = batch.columns
    values = feature_lists.flatten().to_numpy().reshape(len(batch), ctx.feature_count)
    rows = np.empty(len(batch), ctx.row_type)
    num_numeric = len(ctx.cuts)
    rows["draw"], rows["target"] = draws.to_numpy(), targets.to_numpy()
    rows["codes"][:, num_numeric:] = values[:, num_numeric:]
    for column, edges in enumerate(ctx.cuts):
        rows["codes"][:, column] = np.searchsorted(edges[:-1], values[:, column])
    return rows


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, so skip the expensive bounds check in NumPy's default mode.
    return values.take(indices, mode="wrap")


def _hash_with_salt(values: np.ndarray, *salt: int) -> np.ndarray:
    mixed = values.astype(np.uint64) + np.random.SeedSequence(salt).generate_state(
        1, np.uint64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * factor
    return ((mixed ^ mixed >> 31) >> 11).astype(np.int64)


class BinnedDataset:
    """Binned rows sorted with the negative class first, plus their codes in feature-major order."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows.take(np.argsort(rows["target"], kind="stable"))
        self.draws, self.codes = self.rows["draw"].copy(), self.rows["codes"].T.copy()
        self.sound = np.count_nonzero(rows["target"] == 0)


class BootstrapSample:
    """The rows of one tree's bootstrap sample assigned to the nodes ``ids`` at ``depth``.

    Rows with the same node and class form a contiguous run. Per-node values can then be repeated
    across each run, which is much cheaper than a per-row lookup.
    """

    def __init__(
        self, ctx: TreeFitContext, dataset: BinnedDataset, tree: int, node: int = 1
    ) -> None:
        weights = np.searchsorted(
            _POISSON_CDF, _hash_with_salt(dataset.draws, ctx.seed, tree) / 2**53
        )
        self.growth = ctx
        self.pool = dataset
        self.tree = tree
        self.ids = np.array([node])
        self.depth = node.bit_length() - 1
        self._rows = np.flatnonzero(weights > 0)
        self._copies = weights.take(self._rows).astype(float)
        sizes = np.diff(np.searchsorted(self._rows, [0, dataset.sound, len(weights)]))
        self._set_runs(np.zeros(2, int), np.arange(2), sizes)

    def rows_at(self, node_idx: int) -> np.ndarray:
        """Return the binned rows assigned to node ``ids[node_idx]``."""
        return self.pool.rows.take(
            self._rows[(self._at == node_idx).repeat(self._sizes)]
        )

    def tally(self, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return histogram cell ids, each encoding (node, slot, bin), and their per-class counts.

        Each node evaluates ``sqrt(width)`` consecutive slots of a random permutation. Slot
        ``width`` holds the node totals. Set ``whole`` if this sample contains all rows of its
        nodes; pure nodes are then treated as leaves and evaluate no slots.
        """
        ctx = self.growth
        run_nodes = self._at
        sizes = self._sizes
        nodes = np.arange(len(self.ids))
        width = ctx.width
        num_numeric = len(ctx.cuts)
        run_ends = sizes.cumsum()
        totals = np.zeros((len(nodes), 2))
        totals[run_nodes, self._target] = np.add.reduceat(
            self._copies, run_ends - sizes
        )
        cells = [(nodes * (width + 1) + width) * NUM_BINS]
        counts = [totals]
        if self.depth >= ctx.max_depth:
            return cells[0], totals

        num_candidates = math.ceil(math.sqrt(width))
        slot_ranks = _permute_slots(ctx, self.tree, self.depth)
        starts = _hash_with_salt(self.ids, ctx.seed, self.tree, 1) % width
        stops = starts + num_candidates * (
            totals[:, 0] * totals[:, 1] > 0 if whole else 1
        )

        def get_candidate_bounds(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Count the ``ranks`` before each node's start and stop, allowing for wraparound."""
            prefix_counts = np.bincount(
                np.append(ranks, ranks + width) + 1, minlength=2 * width
            ).cumsum()
            return prefix_counts.take(starts), prefix_counts.take(stops)

        order, (first, end) = np.argsort(
            slot_ranks[:num_numeric]
        ), get_candidate_bounds(slot_ranks[:num_numeric])
        for i in range((end - first).max(initial=0)):
            is_active = first + i < end
            slots = order.take(first + i, mode="wrap")
            neg_counts, pos_counts = self._histograms(is_active, slots)
            nonempty_bins = np.flatnonzero(neg_counts + pos_counts > 0)
            cell_offsets = (
                (nodes * (width + 1) + slots)[is_active] - np.arange(is_active.sum())
            ) * NUM_BINS
            cells.append(cell_offsets.take(nonempty_bins // NUM_BINS) + nonempty_bins)
            counts.append(
                np.column_stack(
                    [neg_counts.take(nonempty_bins), pos_counts.take(nonempty_bins)]
                )
            )

        for feature, column in enumerate(self.pool.codes[num_numeric:], num_numeric):
            first, end = get_candidate_bounds(
                slot_ranks[:width][ctx.features == feature]
            )
            if not (first < end).any():
                continue
            run_nodes, targets, sizes, rows, weights = self._runs_of(first < end)
            slots = _gather(column, rows)
            rank_offsets = _gather(slot_ranks.astype(np.int32), slots)
            rank_offsets -= starts.astype(np.int32).take(run_nodes).repeat(sizes)
            match_idx = np.flatnonzero(
                (rank_offsets >= 0) & (rank_offsets < num_candidates)
                | (rank_offsets < num_candidates - width)
            )
            run_idx = np.searchsorted(sizes.cumsum(), match_idx, side="right")
            node_slots = run_nodes.take(run_idx) * (width + 1) + slots.take(match_idx)
            unique_node_slots, keys = np.unique(node_slots, return_inverse=True)
            keys = 2 * keys + targets.take(run_idx)
            cells.append(unique_node_slots * NUM_BINS)
            counts.append(
                np.bincount(
                    keys, weights.take(match_idx), 2 * len(unique_node_slots)
                ).reshape(-1, 2)
            )
        return np.concatenate(cells), np.concatenate(counts)

    def descend(self, slots: np.ndarray, bins: np.ndarray) -> None:
        """Route rows to their child nodes, dropping rows in leaf nodes (slot -1)."""
        run_nodes, sizes, is_split = self._at, self._sizes, slots >= 0
        codes = self._codes(
            self._rows, self.growth.features[slots].take(run_nodes), sizes
        )
        is_numeric = slots < len(self.growth.cuts)
        bounds = np.where(is_numeric, bins + 1, slots), np.where(
            is_numeric, NUM_BINS, slots
        )
        low, high = (
            bound.astype(codes.dtype).take(run_nodes).repeat(sizes) for bound in bounds
        )
        in_split_node = is_split.take(run_nodes).repeat(sizes)
        goes_right = (codes >= low) & (codes <= high)
        right_idx = np.flatnonzero(in_split_node & goes_right)
        row_order = np.concatenate(
            [np.flatnonzero(in_split_node & ~goes_right), right_idx]
        )
        self._rows, self._copies = _gather(self._rows, row_order), _gather(
            self._copies, row_order
        )

        right_sizes = np.diff(np.searchsorted(right_idx, sizes.cumsum()), prepend=0)
        sizes = np.concatenate(
            [sizes * is_split.take(run_nodes) - right_sizes, right_sizes]
        )
        left_nodes = (2 * is_split.cumsum() - 2).take(run_nodes)
        self._set_runs(
            np.concatenate([left_nodes, left_nodes + 1]),
            np.tile(self._target, 2),
            sizes,
        )
        self.ids, self.depth = (
            2 * self.ids[is_split, None] + (0, 1)
        ).ravel(), self.depth + 1

    def follow(self, known_splits: dict[int, tuple[int, int]]) -> None:
        """Descend one level using known (slot, bin) splits, treating other nodes as leaves."""
        splits = [known_splits.get(node, (-1, 0)) for node in self.ids.tolist()]
        self.descend(*np.array(splits, int).reshape(-1, 2).T)

    def subtree(self) -> Iterator[pa.RecordBatch]:
        """Grow and yield the subtree level by level. The sample must contain all of its rows."""
        while len(self.ids):
            level = find_best_splits(
                self.growth, self.tree, self.ids, *self.tally(whole=True)
            )
            yield level
            self.descend(level["slot"].to_numpy(), level["bin"].to_numpy())

    def _set_runs(
        self, run_nodes: np.ndarray, targets: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._at, self._target, self._sizes = (
            run_nodes[sizes > 0],
            targets[sizes > 0],
            sizes[sizes > 0],
        )

    def _codes(
        self, rows: np.ndarray, features: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each row's code for the feature selected for its run."""
        flat_idx = (features * len(self.pool.rows)).repeat(sizes)
        flat_idx += rows
        return _gather(self.pool.codes, flat_idx)

    def _runs_of(self, is_active: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each active run's node, class and size, then row indices and bootstrap weights."""
        run_mask = is_active.take(self._at)
        rows = self._rows
        weights = self._copies
        if not run_mask.all():
            row_mask = run_mask.repeat(self._sizes)
            rows, weights = rows[row_mask], weights[row_mask]
        return (
            self._at[run_mask],
            self._target[run_mask],
            self._sizes[run_mask],
            rows,
            weights,
        )

    def _histograms(self, is_active: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return per-class bin counts for each active node's candidate slot."""
        run_nodes, targets, sizes, rows, weights = self._runs_of(is_active)
        total_bins = is_active.sum() * NUM_BINS
        keys = (
            targets * total_bins + (is_active.cumsum() - 1).take(run_nodes) * NUM_BINS
        ).repeat(sizes)
        keys += self._codes(rows, slots.take(run_nodes), sizes)
        return np.bincount(keys, weights, 2 * total_bins).reshape(2, -1)


def _permute_slots(ctx: TreeFitContext, tree: int, depth: int) -> np.ndarray:
    """Return each slot's random rank for a tree level, plus a sentinel that is never selected."""
    ranks = np.random.default_rng((ctx.seed, tree, 2, depth)).permutation(ctx.width)
    return np.append(ranks, 2 * ctx.width)


def find_best_splits(
    ctx: TreeFitContext,
    tree: int,
    node_ids: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Return one level's nodes, each with the split that most reduces Gini impurity.

    ``cells`` and ``counts`` come from ``BootstrapSample.tally``; each slot's bins must be sorted.
    A node with no improving candidate split becomes a leaf, with slot -1.
    """
    depth, (neg_weight, pos_weight) = (
        int(node_ids[0]).bit_length() - 1,
        ctx.class_weights,
    )
    node_slots, bins = np.divmod(cells, NUM_BINS)
    nodes, slots = np.divmod(node_slots, ctx.width + 1)
    totals = np.zeros((len(node_ids), 2))
    is_total = slots == ctx.width
    totals[nodes[is_total]] = counts[is_total]

    cum_counts = counts.cumsum(axis=0)
    group_starts = np.maximum.accumulate(
        np.arange(len(cells)) * (np.diff(node_slots, prepend=-1) != 0)
    )
    child_counts = cum_counts - (cum_counts - counts).take(group_starts, axis=0)
    (neg, pos), (sibling_neg, sibling_pos) = (
        child_counts.T,
        (totals.take(nodes, axis=0) - child_counts).T,
    )
    cross_diff = pos * sibling_neg - neg * sibling_pos
    min_child_size = np.minimum(neg + pos, sibling_neg + sibling_pos)
    valid_idx = np.flatnonzero(
        (cross_diff != 0) & (min_child_size >= ctx.min_leaf_rows)
    )
    child_weight = (neg * neg_weight + pos * pos_weight)[valid_idx]
    sibling_weight = (sibling_neg * neg_weight + sibling_pos * pos_weight)[valid_idx]
    weighted_diff = cross_diff[valid_idx] * neg_weight * pos_weight
    gains = (
        2
        * weighted_diff**2
        / (child_weight * sibling_weight * (child_weight + sibling_weight))
    )

    best_gain = np.zeros(len(node_ids))
    np.maximum.at(best_gain, nodes[valid_idx], gains)
    tied_idx = valid_idx[gains == best_gain[nodes[valid_idx]]]
    tied_idx = tied_idx[
        np.argsort(
            _permute_slots(ctx, tree, depth)[slots[tied_idx]] * NUM_BINS
            + bins[tied_idx]
        )
    ]
    split_nodes, first = np.unique(nodes[tied_idx], return_index=True)
    best_slot = np.full(len(node_ids), -1)
    best_bin = np.zeros(len(node_ids), int)
    threshold = np.zeros(len(node_ids))
    best_slot[split_nodes], best_bin[split_nodes], threshold[split_nodes] = (
        slots[tied_idx[first]],
        bins[tied_idx[first]],
        0.5,
    )
    numeric_nodes = split_nodes[best_slot[split_nodes] < len(ctx.cuts)]
    threshold[numeric_nodes] = ctx.cuts[
        best_slot[numeric_nodes], best_bin[numeric_nodes]
    ]

    size = totals.sum(axis=1).astype(int)
    weighted_totals = totals * ctx.class_weights
    failure_prob = np.divide(
        weighted_totals[:, 1],
        weighted_totals.sum(axis=1),
        np.full(len(node_ids), 0.5),
        where=size > 0,
    )
    return pa.record_batch(
        {
            "tree_no": np.full(len(node_ids), tree, np.int32),
            "id": node_ids,
            "node_depth": np.full(len(node_ids), depth, np.int32),
            "slot": best_slot,
            "bin": best_bin,
            "cut": threshold,
            "size": size,
            "failure_share": failure_prob,
            "gain": best_gain,
        }
    )


class BinnedForest(NamedTuple):
    """Fitted nodes as parallel arrays, with each numeric feature's sorted thresholds in ``cuts``.

    Numeric values are encoded as their bin and categories as ``NUM_BINS`` times their slot, so one
    range check handles both: codes in ``[low, low + NUM_BINS)`` go right. At a leaf no code goes
    right, and ``left`` points to the leaf itself.
    """

    cuts: np.ndarray
    roots: np.ndarray
    depths: list[int]
    features: np.ndarray
    low: np.ndarray
    left: np.ndarray
    share: np.ndarray


def predict_failure_probability(forest: BinnedForest, values: np.ndarray) -> np.ndarray:
    """Return the mean leaf failure probability across trees for each compact feature vector."""
    codes = np.empty(values.shape, forest.low.dtype)
    num_numeric = len(forest.cuts)
    codes[:, num_numeric:] = values[:, num_numeric:] * NUM_BINS
    for column, thresholds in enumerate(forest.cuts):
        # Treat NaN as -inf so it never exceeds a threshold.
        codes[:, column] = np.searchsorted(
            thresholds, np.fmax(values[:, column], -np.inf)
        )
    row_offsets = np.arange(len(codes)) * codes.shape[1]
    prob_sum = np.zeros(len(codes))
    for root, depth in zip(forest.roots, forest.depths):
        nodes = np.full(len(codes), root)
        for _ in range(depth):
            # Codes are unsigned, so any code below `low` wraps around to well above `NUM_BINS`.
            code_offsets = _gather(
                codes, _gather(forest.features, nodes) + row_offsets
            ) - _gather(forest.low, nodes)
            nodes = _gather(forest.left, nodes)
            nodes += code_offsets < NUM_BINS
        prob_sum += _gather(forest.share, nodes)
    return prob_sum / len(forest.roots)
