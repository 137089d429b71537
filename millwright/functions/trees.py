"""Sending a batch of rows down a fitted set of binary trees, inside a task."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from millwright.functions.kernels import as_matrix

# Tasks carry this code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreeArrays(NamedTuple):
    """Nodes as parallel arrays. A leaf tests feature -1.

    Features count through ``numbers`` and then through the indicators of ``machines``.
    """

    numbers: list[str]
    machines: list[str]
    roots: list[int]
    feature: Sequence[int]
    threshold: Sequence[float]
    left: Sequence[int]
    right: Sequence[int]
    share: Sequence[float]


def _traverse_nodes(
    trees: TreeArrays, numbers: pa.Array, machines: pa.Array
) -> Iterator[tuple]:
    """Each node that some rows reach, with its parent and those rows, tree after tree."""
    columns = list(np.ascontiguousarray(as_matrix(numbers, len(trees.numbers)).T))
    places = pc.index_in(machines, pa.array(trees.machines, machines.type))
    indicator = places.fill_null(-1).to_numpy() + len(columns)
    everyone = np.arange(len(machines))
    pending = [(root, None, everyone) for root in reversed(trees.roots)]
    while pending:
        node, parent, rows = pending.pop()
        yield node, parent, rows
        if (feature := trees.feature[node]) < 0 or len(rows) == 0:
            continue
        is_number = feature < len(columns)
        values = (
            columns[feature].take(rows)
            if is_number
            else indicator.take(rows) == feature
        )
        goes_left = values <= trees.threshold[node]
        pending.append((trees.right[node], node, rows.compress(~goes_left)))
        pending.append((trees.left[node], node, rows.compress(goes_left)))


def mean_leaf_probability(
    trees: TreeArrays, numbers: pa.Array, machines: pa.Array
) -> pa.Array:
    """Each row's failure share, averaged over the leaves that it reaches."""
    total = np.zeros(len(machines))
    for node, _, rows in _traverse_nodes(trees, numbers, machines):
        if trees.feature[node] < 0:
            total[rows] += trees.share[node]
    return pa.array(total / len(trees.roots))


def compute_feature_contributions(
    trees: TreeArrays, numbers: pa.Array, machines: pa.Array
) -> np.ndarray:
    """Features by rows: the mean change of the share at a feature's tests, NaN if never tested."""
    shape = (len(trees.numbers) + len(trees.machines), len(machines))
    credit = np.zeros(shape)
    tested = np.zeros(shape, bool)
    for node, parent, rows in _traverse_nodes(trees, numbers, machines):
        if parent is not None:
            credit[trees.feature[parent]][rows] += (
                trees.share[node] - trees.share[parent]
            )
            tested[trees.feature[parent]][rows] = True
    return np.where(tested, credit / len(trees.roots), np.nan)
