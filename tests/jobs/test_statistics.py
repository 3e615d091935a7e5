"""Compare statistical jobs with single-node reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from foldwise.plans.catalog import get_sql_definitions
from foldwise.plans.houses import MEASUREMENT_COLUMNS
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close, mask_infinite
from tests.support.job_runs import runs
from tests.support.tables import run_sql


def read_crop_yields(run, crops=None, countries_only=False) -> pd.DataFrame:
    table = mask_infinite(run.input("crop_yields")).rename(
        columns=lambda name: name.removesuffix("_tonnes_per_hectare")
    )
    if countries_only:
        table = table[table.code.notna() & (table.entity != "World")]
    return (
        table.drop(columns="code")
        .melt(["entity", "obs_year"], crops, "crop", "tonnes")
        .dropna()
    )


def read_complete_houses(run) -> tuple[pd.DataFrame, pd.Series]:
    """Return the measurements of houses with none missing, and the log prices of those with a positive sale price."""
    houses = (
        mask_infinite(run.input("house_sales"))
        .dropna(subset=MEASUREMENT_COLUMNS)
        .set_index("id")
        .sort_index()
    )
    return houses[MEASUREMENT_COLUMNS], np.log(houses.sale_price[houses.sale_price > 0])


def read_valid_pumpkins(run) -> pd.DataFrame:
    pumpkins = run_sql(
        run.data_dir, get_sql_definitions()["weigh_off_clean"]
    ).to_pandas()
    return pumpkins.dropna(subset=["contest_year", "weight_lbs"]).query(
        "20 < ott < 1000"
    )


def build_vote_matrix(run) -> pd.DataFrame:
    votes = run.input("roll_call_votes").drop_duplicates()
    encoded = votes.assign(code=votes.vote.map({"no": 1, "yes": 3})).pivot(
        index="country", columns="rcid", values="code"
    )
    return plain.standardised(encoded.fillna(2))


def assert_confidence_band(rows: pd.DataFrame, columns: list[str], x, y, new_x) -> None:
    coefficients, covariance = plain.fit_least_squares(x, y)
    design = plain.with_intercept(new_x)
    margin = plain.student_t_critical_value(len(y) - design.shape[1]) * np.sqrt(
        (design @ covariance * design).sum(axis=1)
    )
    assert_close(
        rows[columns],
        (design @ coefficients)[:, None] + margin[:, None] * [0, -1, 1],
        rtol=1e-5,
        atol=1e-5,
    )


@runs("crash_approx_profile")
def test_approximate_profile_is_close_to_exact(run):
    crashes = mask_infinite(run.input("crashes"))
    assert len(run.rows) == crashes.crash_date.dt.year.nunique() * crashes.shape[1]
    for row in run.rows.itertuples():
        column = crashes[crashes.crash_date.dt.year == row.crash_year][row.column_name]
        values = column.dropna()
        assert (row.n_present, row.n_missing) == (len(values), column.isna().sum())
        assert abs(row.approx_unique - values.nunique()) <= max(
            0.05 * values.nunique(), 2
        )
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (row.approx_p25, row.approx_p50, row.approx_p75)
        ):
            if pd.api.types.is_numeric_dtype(column):
                assert (values < estimate).mean() <= quantile + 0.01 and (
                    values <= estimate
                ).mean() >= quantile - 0.01
            else:
                assert np.isnan(estimate)


@runs("weigh_off_spline_trends")
def test_cubic_trend_per_year(run):
    years = [
        (year, rows)
        for year, rows in read_valid_pumpkins(run).groupby("contest_year")
        if rows.ott.nunique() > 3
    ]
    assert len(run.rows) == 80 * len(years)
    for year, rows in years:
        curve = run.rows[run.rows.contest_year == year].sort_values("point")
        grid = np.linspace(rows.ott.min(), rows.ott.max(), 80)
        assert (curve.n == len(rows)).all()
        assert_close(curve.ott, grid)
        assert_close(
            curve.fitted_weight,
            np.polynomial.Polynomial.fit(rows.ott, rows.weight_lbs, 3)(grid),
            rtol=1e-7,
        )


@runs("weigh_off_natural_splines")
def test_natural_spline_curves(run):
    pumpkins = read_valid_pumpkins(run)
    knots = pumpkins.ott.quantile(np.linspace(0, 1, 3)).to_numpy()

    def basis(x):
        cubic_terms = [
            (np.maximum(x - k, 0) ** 3 - np.maximum(x - knots[-1], 0) ** 3)
            / (knots[-1] - k)
            for k in knots[:-1]
        ]
        return np.column_stack([x, cubic_terms[0] - cubic_terms[1]])

    curve = run.rows[run.rows.deg_free == 2]
    assert run.rows.groupby("deg_free").pred.count().to_dict() == dict.fromkeys(
        [2, 4, 6, 8, 10, 15], 80
    )
    assert_confidence_band(
        curve,
        ["pred", "pred_lower", "pred_upper"],
        basis(pumpkins.ott),
        pumpkins.weight_lbs,
        basis(curve.ott),
    )


@runs("survey_delay_regressions")
def test_delay_regressions(run):
    responses = mask_infinite(run.input("airline_surveys"))
    responses["delay"] = responses.arrival_delay_in_minutes.fillna(
        responses.arrival_delay_in_minutes.mean()
    )
    assert len(run.rows) == 4
    for predictor, actual in run.rows.sort_values("term").groupby("predictor"):
        rows = responses.dropna(subset=predictor)
        coefficients, covariance = plain.fit_least_squares(rows[predictor], rows.delay)
        std_errors = np.sqrt(np.diag(covariance))
        residuals = rows.delay - plain.with_intercept(rows[predictor]) @ coefficients
        assert_close(
            actual[["estimate", "std_error", "statistic"]].T,
            [coefficients, std_errors, coefficients / std_errors],
        )
        assert_close(
            actual.p_value,
            [plain.student_t_p_value(t, len(rows) - 2) for t in actual.statistic],
            rtol=1e-4,
            atol=1e-12,
        )
        assert_close(actual.r_squared, rows.delay.corr(rows[predictor]) ** 2)
        assert_close(actual.sigma, residuals.std(ddof=2))


@runs("house_price_qq")
def test_normal_qq_quantiles(run):
    prices = mask_infinite(run.input("house_sales")).query("sale_price > 0").sale_price
    for measure, values in {"price": prices, "log_price": np.log(prices)}.items():
        actual = run.rows[run.rows.measure == measure].set_index("pct").sort_index()
        assert_close(actual.sample_quantile, values.quantile(np.arange(1, 100) / 100))
        assert_close(
            [plain.normal_p(z) / 2 for z in actual.normal_quantile],
            np.minimum(actual.index, 100 - actual.index) / 100,
        )
        qq_line = np.polyfit(
            actual.normal_quantile[[25, 75]], actual.sample_quantile[[25, 75]], 1
        )
        assert_close(actual.line_value, np.polyval(qq_line, actual.normal_quantile))


@runs("house_pca_scores")
def test_principal_component_scores(run):
    houses, prices = read_complete_houses(run)
    scaled = plain.standardised(houses, by=houses.loc[prices.index])
    components = np.linalg.svd(scaled.loc[prices.index], full_matrices=False).Vh[:4]
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    assert_close(
        run.rows.set_index("id").sort_index(),
        scaled.drop(prices.index) @ components.T,
        atol=1e-9,
    )
    assert_close(
        run.report("loadings").groupby("component").loading.max(),
        components.max(axis=1),
    )


@runs("house_pls_scores")
def test_partial_least_squares_scores(run):
    houses, prices = read_complete_houses(run)
    residuals = plain.standardised(houses, by=houses.loc[prices.index])
    actual = run.rows.set_index("id").sort_index()
    for column in actual:
        weights = residuals.loc[prices.index].T @ (prices - prices.mean())
        scores = residuals @ (weights / np.linalg.norm(weights))
        assert_close(actual[column], scores.drop(prices.index), atol=1e-8)
        train_scores = scores[prices.index]
        residuals -= np.outer(
            scores,
            residuals.loc[prices.index].T
            @ train_scores
            / (train_scores @ train_scores),
        )
    assert len(run.report("loadings")) == 20


@runs("house_umap_projection")
def test_house_embedding_preserves_neighbourhoods(run):
    houses, prices = read_complete_houses(run)
    actual = run.rows.set_index("id").sort_index()
    assert actual.index.equals(houses.index) and actual.notna().all(axis=None)
    scaled = plain.standardised(houses, by=houses.loc[prices.index])
    for _, split_rows in actual.groupby("split"):
        assert (
            plain.neighbourhood_overlap(
                scaled.loc[split_rows.index], split_rows.drop(columns="split"), 15
            )
            > 0.2
        )


@runs("house_approx_neighbours")
def test_approximate_neighbours_have_high_recall(run):
    scaled = plain.standardised(read_complete_houses(run)[0])
    actual = run.rows.sort_values(["id", "neighbour_rank"])
    assert len(
        actual.drop_duplicates(["id", "neighbour_id"]).query("id != neighbour_id")
    ) == 5 * len(scaled)
    differences = (
        scaled.loc[actual.id].to_numpy() - scaled.loc[actual.neighbour_id].to_numpy()
    )
    assert_close(actual.distance, np.linalg.norm(differences, axis=1), atol=1e-9)
    distances_by_house = actual.distance.to_numpy().reshape(-1, 5)
    kth_distance = np.sort(plain.distances(scaled[:500], scaled))[:, 5:6]
    assert (np.diff(distances_by_house) > -1e-9).all() and (
        distances_by_house[:500] <= kth_distance + 1e-9
    ).mean() > 0.95


@runs("street_injury_trends")
def test_street_trends(run):
    crashes = (
        run.input("crashes")
        .drop_duplicates("crash_id")
        .dropna(subset=["street_name", "injuries_total"])
    )
    crashes["t"] = (
        crashes.crash_date.dt.normalize() - pd.Timestamp("2023-01-01")
    ).dt.days / 365.25
    actual = run.rows.set_index("street_name")
    assert len(actual) == crashes.street_name.nunique()
    for street, rows in crashes.groupby("street_name"):
        injured = rows.injuries_total > 0
        expected = [len(rows), injured.sum(), np.nan, np.nan, np.nan]
        if (
            rows.t[injured].min() < rows.t[~injured].max()
            and rows.t[~injured].min() < rows.t[injured].max()
        ):
            (_, slope), covariance = plain.fit_logistic(rows.t, injured)
            expected[2:] = (
                slope,
                covariance[1, 1] ** 0.5,
                plain.normal_p(slope / covariance[1, 1] ** 0.5),
            )
        assert_close(actual.loc[street][:5], expected, rtol=1e-5, atol=1e-9)
    assert_close(actual.p_adjusted, plain.holm_adjust(actual.p_value))


def build_street_features(run) -> pd.DataFrame:
    crashes = run.input("crashes").drop_duplicates("crash_id")
    indicators = {
        crash_type: crashes.first_crash_type == crash_type
        for crash_type in ("REAR IMPACT", "PARKED VEHICLE", "PERSON ON FOOT")
    }
    streets = pd.DataFrame(indicators).groupby(crashes.street_name)
    return plain.standardised(
        streets.mean().assign(total=np.log(streets.size()))[streets.size() > 10]
    )


@runs("street_profile_clusters")
def test_street_clusters(run):
    features = build_street_features(run)
    actual = run.rows.set_index("street_name").sort_index()
    assert_close(actual.filter(like="z_"), features, atol=1e-9)
    centroids = features.groupby(actual.cluster).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        plain.distances(features, centroids).argmin(axis=1) + 1 == actual.cluster
    ).mean() >= 0.99
    summary = run.report("clusters").sort_values("cluster")
    assert_close(summary.filter(like="z_"), centroids, atol=1e-9)
    assert summary.within_ss.sum() < 0.6 * 4 * (len(features) - 1)


@runs("street_cluster_elbow")
def test_kmeans_sweep_is_comparable_to_random_restarts(run):
    points = build_street_features(run).to_numpy()
    rng = np.random.default_rng(1)

    def compute_kmeans_inertia(k: int) -> float:
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            labels = plain.distances(centroids, points).argmin(axis=0)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        return (plain.distances(centroids, points).min(axis=0) ** 2).sum()

    assert (
        sorted(run.rows.k) == list(range(1, 10))
        and (run.rows.n_streets == len(points)).all()
    )
    assert_close(run.rows.total_ss, 4 * (len(points) - 1))
    assert_close(run.rows.within_ss + run.rows.between_ss, run.rows.total_ss)
    for row in run.rows.itertuples():
        assert row.within_ss <= 1.2 * min(
            compute_kmeans_inertia(row.k) for _ in range(10)
        )


@runs("vote_pca_scores")
def test_vote_pca_scores(run):
    matrix = build_vote_matrix(run)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    scores = (left_vectors * singular_values)[:, :5]
    scores *= np.sign([column[np.abs(column).argmax()] for column in scores.T])
    assert_close(run.rows.set_index("country").loc[matrix.index], scores, atol=1e-8)


@runs("vote_pca_issue_loadings")
def test_issue_loadings(run):
    matrix = build_vote_matrix(run)
    issues = run.input("roll_call_issues").dropna().drop_duplicates()
    for component, loadings in enumerate(
        np.linalg.svd(matrix, full_matrices=False).Vh[:4], start=1
    ):
        issue_loadings = issues.assign(
            size=issues.rcid.map(dict(zip(matrix.columns, np.abs(loadings).round(9))))
        ).dropna()
        expected = issue_loadings.nlargest(8, "size", keep="all").sort_values(
            ["rcid", "issue"]
        )
        actual = run.rows[run.rows.component == component].sort_values(
            ["rcid", "issue"]
        )
        assert (
            actual[["rcid", "issue"]].values.tolist()
            == expected[["rcid", "issue"]].values.tolist()
        )
        assert_close(actual.abs_loading, expected["size"], atol=1e-8)


@runs("vote_umap_map")
def test_vote_embedding_preserves_neighbourhoods(run):
    matrix = build_vote_matrix(run)
    assert (
        plain.neighbourhood_overlap(
            matrix, run.rows.set_index("country").loc[matrix.index], 15
        )
        >= 0.5
    )
