"""Check results with no SQL reference against brute force or their optimality conditions."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pytest

from millwright.models import anomaly
from millwright.models.calibration import calibrate
from millwright.models.regimes import fit_regimes
from millwright.operators import metrics
from millwright.operators.split import estimate_time_cutoff
from millwright.plans import evaluation, exploration, inputs, preparation, training
from millwright.spec import SETTING_COLUMNS, DEFAULT_SPEC
from tests.compare import run_reference_sql, pairwise_auc, read_pandas, to_pandas
from tests.conditions import settings

SIGNALS = list(DEFAULT_SPEC.signals)
LABEL = DEFAULT_SPEC.label


@pytest.fixture(params=["sample", "awkward and split"])
def folder(request, small_folder, awkward_folder) -> str:
    if request.param == "sample":
        return small_folder
    request.getfixturevalue("as_if_huge")
    return awkward_folder


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Use small Arrow batches so that per-block state must be carried across batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield


def read_timestamped_readings(folder: str) -> pd.DataFrame:
    readings = read_pandas(folder, "sensor_readings").dropna(
        subset=["machine_id", "ts"]
    )
    return readings.sort_values(["machine_id", "ts", "reading_id"]).set_index(
        "reading_id"
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [(1, s) for s in (0.9, 0.6, 0.5, 0.2)] + [
        (0, s) for s in (0.6, 0.5, 0.3, 0.2, 0.1, 0.1)
    ]
    scored = spark.createDataFrame(rows, "label INT, score DOUBLE")
    expected = (2, 1, 2, 5, 0.7, 2 / 3, 0.5, 4 / 7, 0.4, 18.5 / 24)
    assert tuple(metrics.evaluate(scored).first()) == pytest.approx(expected)
    report = {
        row[0]: row[1:] for row in metrics.classification_report(scored).collect()
    }
    assert report["0"] == pytest.approx((5 / 7, 5 / 6, 10 / 13, 6))
    assert report["weighted avg"] == pytest.approx((0.695238, 0.7, 0.690110, 10))
    assert metrics.overall_auc(scored.where("label = 0")) is None


def test_smoothing_matches_ewma_recurrence(spark, folder, tiny_batches):
    readings = read_timestamped_readings(folder)
    actual = to_pandas(exploration.smoothed_signal_trends(spark, folder)).set_index(
        "reading_id"
    )
    assert len(actual) == len(readings)

    def compute_ewma(values: pd.Series) -> list[float]:
        level, levels = np.nan, []
        for value in values:
            if not np.isnan(value):
                level = value if np.isnan(level) else level + 2 / 11 * (value - level)
            levels.append(level)
        return levels

    for signal in SIGNALS:
        expected = readings.groupby("machine_id")[signal].transform(compute_ewma)
        np.testing.assert_allclose(
            actual[f"{signal}_smooth"][expected.index], expected, 1e-11, 1e-11
        )


def test_weibull_parameters_maximise_the_likelihood(spark, folder):
    fits = to_pandas(exploration.weibull_life_fit(spark, folder)).set_index(
        "machine_id"
    )
    labelled = read_timestamped_readings(folder).query(f"{LABEL} in (0, 1)")
    fit_count = 0
    for machine, labels in labelled.groupby("machine_id")[LABEL]:
        lifetimes = [
            len(run) for run in "".join(str(int(x)) for x in labels).split("1")[1:]
        ]
        uncensored, censored = (
            np.array([n for n in part if n])
            for part in (lifetimes[:-1], lifetimes[-1:])
        )
        if len(set(uncensored)) < 2:
            continue
        fit_count += 1
        uncensored_count, censored_count, shape, scale = fits.loc[machine]
        assert (uncensored_count, censored_count) == (len(uncensored), len(censored))
        log_times = np.log(np.concatenate([uncensored, censored]) / scale)
        cumulative_hazard = np.exp(shape * log_times)
        log_failure_times = log_times[: len(uncensored)]
        assert cumulative_hazard.sum() == pytest.approx(len(uncensored), rel=1e-9)
        assert (1 / shape + log_failure_times).sum() == pytest.approx(
            cumulative_hazard @ log_times, abs=1e-8
        )
    assert len(fits) == fit_count > 0


def test_calibration_matches_isotonic_regression(spark, folder, tiny_batches):
    actual = to_pandas(evaluation.calibrate_probabilities(spark, folder)).sort_values(
        "score"
    )
    for version, entries in (
        run_reference_sql("judged_scores", folder).to_pandas().groupby("model_version")
    ):
        counts = entries.groupby("score").label.agg(["size", "sum"])
        version_rows = actual[actual.model_version == version]
        assert version_rows[["score", "row_count", "failures"]].values.tolist() == (
            counts.reset_index().values.tolist()
        )
        cum_rows, cum_failures = (
            np.append(0, counts[column].cumsum()) for column in counts
        )
        # Max-min formula at each score: minimise the interval mean over ends, then maximise over starts.
        expected = [
            (
                (cum_failures[i:] - cum_failures[:i, None])
                / (cum_rows[i:] - cum_rows[:i, None])
            )
            .min(axis=1)
            .max()
            for i in range(1, len(cum_rows))
        ]
        np.testing.assert_allclose(
            version_rows.calibrated_probability, expected, atol=1e-12
        )


def test_saved_calibration_applies_to_new_scores(spark):
    steps = [("v", 0.2, 0.01), ("v", 0.6, 0.4)]
    steps = spark.createDataFrame(steps, ["version", "score", "calibrated_probability"])
    new_scores = [
        ("v", 0.1),
        ("v", 0.59),
        ("v", 0.6),
        ("v", 0.6),
        ("v", 1.0),
        ("v", None),
        ("w", 0.7),
    ]
    df = spark.createDataFrame(
        [(n, *r) for n, r in enumerate(new_scores)], ["id", "version", "score"]
    )
    actual = calibrate(df, steps, ["version"], ["id"]).orderBy("id").collect()
    assert [row.calibrated_probability for row in actual] == [
        0.01,
        0.01,
        0.4,
        0.4,
        0.4,
        None,
        None,
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, folder):
    readings = read_pandas(folder, "sensor_readings").dropna(
        subset=["machine_id", *SIGNALS]
    )
    actual = to_pandas(training.anomaly_scores(spark, folder)).set_index("reading_id")
    assert len(actual) == len(readings) and set(actual.profile) == {"machine", "fleet"}
    for _, group in readings.groupby("machine_id"):
        profile, baseline = (
            ("machine", group)
            if (group[LABEL] == 0).sum() >= 30
            else ("fleet", readings)
        )
        healthy = baseline[baseline[LABEL] == 0][SIGNALS]
        centred = (group[SIGNALS] - healthy.mean()).to_numpy()
        expected = (
            centred @ np.linalg.inv(healthy.cov(ddof=0) + 0.001 * np.eye(5)) * centred
        ).sum(axis=1)
        assert set(actual.profile[group.reading_id]) == {profile}
        np.testing.assert_allclose(
            actual.anomaly_score[group.reading_id], expected, rtol=1e-8
        )


def test_anomaly_scores_are_null_without_healthy_readings(spark, small_folder):
    failures = inputs.readings(spark, small_folder).where(f"{LABEL} = 1")
    scores = anomaly.compute_anomaly_scores(
        failures, anomaly.fit_profiles(failures, DEFAULT_SPEC), DEFAULT_SPEC
    )
    assert scores.select("profile", "anomaly_score").distinct().collect() == [
        ("fleet", None)
    ]


def assert_converged(
    points: np.ndarray, regimes: np.ndarray, centroids: np.ndarray
) -> float:
    """Assert k-means convergence for points and centroids in standardised units; return the inertia."""
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert regimes.tolist() == squared_distances.argmin(axis=1).tolist()
    assert centroids.tolist() == sorted(centroids.tolist())
    for regime, centroid in enumerate(centroids):
        assert np.linalg.norm(points[regimes == regime].mean(axis=0) - centroid) < 0.01
    return squared_distances.min(axis=1).sum()


def test_regime_clustering_converges(spark, folder):
    readings = read_pandas(folder, "sensor_readings").dropna(
        subset=list(SETTING_COLUMNS)
    )
    actual = to_pandas(training.operating_regimes(spark, folder)).merge(
        readings, how="outer"
    )
    points = actual[list(SETTING_COLUMNS)].to_numpy()
    centroids = (
        actual.groupby("regime")[["centre_pressure", "centre_temperature"]]
        .max()
        .to_numpy()
    )
    assert len(centroids) == 4
    assert_converged(
        points / points.std(axis=0),
        actual.regime.to_numpy(),
        centroids / points.std(axis=0),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_regime_inertia_is_close_to_brute_force_optimum(spark, seed):
    points = np.random.default_rng(seed).standard_cauchy((7, 2))
    df = spark.createDataFrame(points.tolist(), ["a", "b"])
    model = fit_regimes(df, ["a", "b"])
    actual = to_pandas(model.assign(df))
    scales = points.std(axis=0)
    points = actual[["a", "b"]].to_numpy() / scales
    inertia = assert_converged(points, actual.regime.to_numpy(), model.centres / scales)
    min_inertia = min(
        sum(
            len(p) * p.var(axis=0).sum()
            for p in (points[np.equal(labels, k)] for k in set(labels))
        )
        for labels in product([0], *[range(4)] * 6)
    )
    assert inertia <= 1.1 * min_inertia


@pytest.mark.parametrize(
    "points", [[], [[1.0, 1.0]], [[1.0, 2.0], [1.0, 5.0], [3.0, 2.0]]]
)
def test_fewer_distinct_points_than_clusters_gives_one_regime_per_point(spark, points):
    df = spark.createDataFrame([*points * 3, [None, 1.0]], "a DOUBLE, b DOUBLE")
    model = fit_regimes(df, ["a", "b"])
    assert model.centres == points
    assert sorted(row.centre for row in model.assign(df).collect()) == sorted(
        points * 3
    )


@pytest.mark.parametrize("fixture", ["medium_folder", "awkward_folder"])
def test_approximate_percentiles_are_within_rank_tolerance(spark, request, fixture):
    data_folder = request.getfixturevalue(fixture)
    actual = to_pandas(exploration.approx_signal_quantiles(spark, data_folder))
    readings = read_pandas(data_folder, "sensor_readings")
    groups = (
        readings.melt("machine_id", SIGNALS)
        .dropna()
        .groupby(["machine_id", "variable"])
        .value
    )
    assert len(actual) == groups.ngroups
    for machine, signal, count, *quantiles in actual.itertuples(index=False):
        values = groups.get_group((machine, signal)).to_numpy()
        assert (
            count == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        rank_tolerance = 0.002 * count + 1
        for probability, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), quantiles):
            assert (values < value).sum() + 1 - rank_tolerance <= probability * count
            assert (values <= value).sum() + rank_tolerance >= probability * count


def test_approximate_cutoff_reports_exact_counts(spark, folder):
    (actual,) = to_pandas(preparation.approx_time_cutoff(spark, folder)).itertuples(
        index=False
    )
    features = run_reference_sql("training_features", folder).to_pandas()
    test = features[features.ts > actual.cutoff_ts]
    assert actual == (
        len(features),
        actual.cutoff_ts,
        len(features) - len(test),
        len(test),
        test[LABEL].sum(),
    )
    assert (features.ts == actual.cutoff_ts).any()
    assert (features.ts < actual.cutoff_ts).sum() <= 0.801 * len(features) + 1
    assert actual.train_rows >= 0.799 * len(features) - 1


def test_trailing_auc_is_within_error_bound(spark, folder):
    actual = to_pandas(evaluation.approx_roc_auc(spark, folder))
    entries = (
        run_reference_sql("judged_scores", folder)
        .to_pandas()
        .assign(day=lambda e: e.ts.dt.floor("D"))
    )
    assert len(actual) == len(entries.drop_duplicates(["model_version", "day"]))
    for version, window_end, positives, negatives, approx_auc in actual.itertuples(
        index=False
    ):
        age_days = (pd.Timestamp(window_end) - entries.day).dt.days
        window = entries[(entries.model_version == version) & age_days.between(0, 27)]
        assert (positives, negatives) == (window.label.sum(), (1 - window.label).sum())
        exact_auc = pairwise_auc(window.label, window.score)
        assert approx_auc == pytest.approx(exact_auc, abs=0.0025, nan_ok=True)


def test_cutoff_is_accurate_after_sketch_compression(spark):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * (id * 7919 % {row_count}) AS ts",
        f"0 AS {LABEL}",
    )
    actual = estimate_time_cutoff(df, DEFAULT_SPEC).first()
    assert (
        actual.train_rows
        == (actual.cutoff_ts - pd.Timestamp(2024, 1, 1)).total_seconds() + 1
    )
    assert actual.train_rows / row_count == pytest.approx(0.8, abs=0.001)


def test_trailing_auc_is_accurate_after_sketch_compression(spark, tmp_path):
    rng, row_count = np.random.default_rng(0), 400_000
    labels = (rng.random(row_count) < 0.3).astype("int32")
    score_log = pd.DataFrame(
        {"score_id": range(row_count), "case_id": range(row_count), LABEL: labels}
    ).assign(
        model_version="v",
        machine_id="M",
        ts=np.datetime64("2024-01-01", "us")
        + rng.integers(2, size=row_count).astype("m8[D]"),
        score=rng.beta(1 + labels, 40) ** 3,
    )
    score_log.assign(logged_at=score_log.ts).to_parquet(tmp_path / "score_log.parquet")
    *_, positives, negatives, approx_auc = max(
        evaluation.approx_roc_auc(spark, str(tmp_path)).collect()
    )
    exact_auc = (
        score_log.score.rank()[labels == 1].mean() - (positives + 1) / 2
    ) / negatives
    assert positives + negatives == row_count and approx_auc == pytest.approx(
        exact_auc, abs=0.0025
    )
