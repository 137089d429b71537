"""Tests that a bootstrap sample's node histograms are exact and omit counts no split needs."""

import numpy as np
import pytest

from millwright.functions.splits import (
    NUM_BINS,
    BootstrapSample,
    TreeFitContext,
    BinnedDataset,
    find_best_splits,
)

NUMBERS, MACHINES = 3, 6
GROWTH = TreeFitContext(
    cuts=np.tile(np.arange(NUM_BINS) + 0.5, (NUMBERS, 1)),
    features=np.array([*range(NUMBERS), *[NUMBERS] * MACHINES]),
    feature_count=NUMBERS + 1,
    class_weights=(1.0, 3.0),
    max_depth=30,
    min_leaf_rows=1,
    seed=1,
)


@pytest.fixture
def rows() -> np.ndarray:
    rng = np.random.default_rng(0)
    rows = np.empty(200, GROWTH.row_type)
    rows["draw"], rows["target"] = np.arange(len(rows)), rng.random(len(rows)) < 0.25
    rows["codes"][:, :NUMBERS] = rng.integers(NUM_BINS, size=(len(rows), NUMBERS))
    rows["codes"][:, NUMBERS] = rng.integers(NUMBERS, GROWTH.width + 1, len(rows))
    return rows


def test_histogram_equals_sum_of_per_row_histograms(rows):
    full_sample = BootstrapSample(GROWTH, BinnedDataset(rows), 0)
    row_samples = [
        BootstrapSample(GROWTH, BinnedDataset(row), 0) for row in rows[:, None]
    ]
    for _ in range(6):
        cells, counts = full_sample.tally()
        residual = np.zeros((len(full_sample.ids) * (GROWTH.width + 1) * NUM_BINS, 2))
        residual[cells] = counts
        for row_sample in row_samples:
            np.subtract.at(residual, *row_sample.tally())
        assert counts.any() and not residual.any()
        splits = find_best_splits(GROWTH, 0, full_sample.ids, cells, counts)
        for sample in (full_sample, *row_samples):
            sample.descend(splits["slot"].to_numpy(), splits["bin"].to_numpy())


def test_complete_pure_node_skips_numeric_histograms(rows):
    numeric_context = GROWTH._replace(features=np.arange(NUMBERS))
    rows["target"], rows["codes"][:, NUMBERS] = 0, NUMBERS
    sample = BootstrapSample(numeric_context, BinnedDataset(rows), 0)
    assert len(sample.tally(whole=True)[0]) == 1 < len(sample.tally()[0])


@pytest.mark.parametrize("tree", range(3))
def test_complete_pure_node_skips_category_counts(rows, tree):
    rows["target"] = 0
    sample = BootstrapSample(GROWTH, BinnedDataset(rows), tree)
    assert len(sample.tally(whole=True)[0]) == 1 < len(sample.tally()[0])
