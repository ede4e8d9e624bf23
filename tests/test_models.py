"""Test approximate queries and models against brute-force NumPy results and held-out scores."""

import numpy as np
import pandas as pd
import pytest

from equipanel import schema
from equipanel.analytics.sampling import draw_audit_sample
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.models import bootstrap, neighbours, prediction, structure, trend
from equipanel.models.kmeans import kmeans
from equipanel.models.neighbours import nearest_neighbours
from equipanel.queries import models, quality, series
from equipanel.queries import shared_sql as sql
from tests import samples
from tests.comparison import assert_tables_equal, normalize_rows, rows, run_sql
from tests.samples import PRESCHOOL, make_df

POINTS_SCHEMA = "id string, point array<double>"


@pytest.fixture(scope="module", params=["sample_tables", "dense_awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(tables) -> pd.DataFrame:
    """Return bucket scores pivoted to one row per country code and year, one column per bucket."""
    long_pdf = run_sql(f"FROM {sql.buckets(sql.CODE_YEAR_KEY)}", tables).to_pandas()
    return long_pdf.pivot(
        index=["country_iso3", "year"], columns="bucket", values="bucket_score"
    )


@pytest.fixture(scope="module")
def profiles(scores) -> pd.DataFrame:
    return scores.groupby("country_iso3").mean().dropna()


@pytest.fixture(scope="module")
def figures(tables) -> pd.DataFrame:
    statement = f"FROM {sql.measured_rows()} WHERE {sql.HAS_VALUE} AND year BETWEEN 2010 AND 2024"
    return run_sql(statement, tables).to_pandas()


def make_points_df(spark, points: pd.DataFrame):
    return make_df(spark, zip(points.index, points.to_numpy().tolist()), POINTS_SCHEMA)


def assert_nearest_neighbours(
    actual: pd.DataFrame, points: pd.DataFrame, k: int
) -> None:
    actual = actual.set_axis(["id", "place", "other", "distance"], axis=1)
    actual = actual.sort_values(["id", "place"])
    vectors = points.sort_index().to_numpy()
    expected = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[:, 1 : k + 1]
    np.testing.assert_allclose(actual["distance"], expected.ravel(), atol=1e-10)
    diffs = points.loc[actual["id"]].to_numpy() - points.loc[actual["other"]].to_numpy()
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(diffs, axis=1), atol=1e-10
    )
    assert (actual["id"] != actual["other"]).all()
    assert not actual.duplicated(["id", "other"]).any()


def test_peer_countries_match_exact_nearest_neighbours(spark, tables, profiles):
    assert_nearest_neighbours(
        models.approx_peer_countries(spark, tables).toPandas(), profiles, 5
    )


@pytest.mark.parametrize("n_points", [1, 4, 900])
def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(spark, n_points):
    values = np.random.default_rng(0).normal(size=(n_points, 3)).clip(-0.2, 9).round(1)
    values[: n_points // 3] = 0.5
    points = pd.DataFrame(values, index=[f"p{i}" for i in range(n_points)])
    assert_nearest_neighbours(
        nearest_neighbours(make_points_df(spark, points), 3, 5, 40).toPandas(),
        points,
        5,
    )


def test_neighbour_search_probes_few_cells_despite_outliers(spark, monkeypatch):
    values = np.random.default_rng(0).random((8_000, 4)) * [1, 1, 1, 0]
    values[:3, 3] = 0.05
    points = pd.DataFrame(values, index=map(str, range(8_000)))
    probe_dfs = []
    original_search = neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_dfs.append(args[0]) or original_search(*args),
    )
    nearest_neighbours(make_points_df(spark, points), 4, 5, cell_size=200)
    same_cell_df, other_cells_df = probe_dfs
    assert same_cell_df.select("cell").distinct().count() == 64
    # The five-neighbour search radius is a fifth of a cell's width, so it overlaps about 1.4
    # other cells on average.
    assert other_cells_df.count() < 1.5 * 8_000
    assert other_cells_df.groupBy("point").count().where("count > 10").isEmpty()


def test_clusters_are_converged_ordered_and_outperform_quintiles(
    spark, tables, profiles
):
    result = (
        models.cluster_countries(spark, tables).toPandas().set_index("country_iso3")
    )
    result = result.loc[profiles.index]
    centroids = profiles.groupby(result["cluster"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.mean(axis=1).is_monotonic_decreasing

    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result["cluster"] - 1]
    np.testing.assert_allclose(result["distance"], assigned_distances, atol=1e-10)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    quintiles = pd.qcut(profiles.mean(axis=1).rank(method="first"), 5, labels=False)
    quintile_sq_errors = (profiles - profiles.groupby(quintiles).transform("mean")) ** 2
    assert (assigned_distances**2).sum() <= quintile_sq_errors.to_numpy().sum()


@pytest.mark.parametrize("n_distinct", [1, 3, 7])
def test_kmeans_fills_all_possible_clusters_when_points_have_equal_means(
    spark, n_distinct
):
    values = np.eye(7)[[0] * 30 + list(range(n_distinct))] / 3
    points = pd.DataFrame(values, index=map(str, range(len(values))))
    clusters_df = (
        kmeans(make_points_df(spark, points), 7, 5).select("cluster").distinct()
    )
    assert rows(clusters_df) == [(i + 1,) for i in range(min(n_distinct, 5))]


def test_kmeans_iterates_until_fully_converged(spark):
    values = np.random.default_rng(0).lognormal(size=(300, 1))
    points = pd.DataFrame(values, index=map(str, range(300)))
    result = (
        kmeans(make_points_df(spark, points), 1, 4, settled=1)
        .toPandas()
        .set_index("id")
    )
    centroids = points.groupby(result["cluster"]).mean().to_numpy()
    min_distances = np.abs(values - centroids.T).min(axis=1)
    np.testing.assert_allclose(
        result.loc[points.index, "distance"], min_distances, atol=1e-10
    )


def assert_matches_normal_approximation(row, values: np.ndarray) -> None:
    mean = values.mean()
    std_error = values.std() / np.sqrt(len(values))
    assert values.min() - 1e-12 <= row.low <= row.high <= values.max() + 1e-12
    if len(values) >= 30:
        assert row.low == pytest.approx(mean - 1.96 * std_error, abs=0.5 * std_error)
        assert row.high == pytest.approx(mean + 1.96 * std_error, abs=0.5 * std_error)


def test_regional_confidence_intervals(spark, tables):
    statement = f"""
        SELECT region_code, year, list(inequity_index) AS scores
        FROM {sql.index(sql.CODE_YEAR_KEY)} JOIN countries USING (country_iso3) GROUP BY ALL
    """
    records = run_sql(statement, tables).to_pylist()
    groups = {
        (group["region_code"], group["year"]): group["scores"] for group in records
    }
    result = models.regional_confidence(spark, tables).collect()
    assert len(result) == len(groups)
    for row in result:
        values = np.array(groups[row.region_code, row.year])
        assert (row.n_countries, row.mean_index) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert_matches_normal_approximation(row, values)


def test_sharded_bootstrap_is_accurate_and_deterministic(spark):
    values = np.sort(np.random.default_rng(0).exponential(size=3_000))
    records = [("all", str(i), value) for i, value in enumerate(values)]
    df = make_df(spark, records, "grouping string, id string, value double")
    intervals = [
        bootstrap.bootstrap_means(df.repartition(n), shard_size=200) for n in (1, 5)
    ]
    assert_matches_normal_approximation(intervals[0].first(), values)
    assert rows(intervals[0]) == rows(intervals[1])


def test_shard_draw_counts_follow_multinomial_distribution():
    draws = np.array(
        [
            bootstrap.shard_draw_counts(7, shard, 4_500, 2_000, 20_000)
            for shard in range(3)
        ]
    )
    probabilities = np.array([2_000, 2_000, 500]) / 4_500
    assert set(draws.sum(axis=0)) == {4_500}
    np.testing.assert_allclose(draws.mean(axis=1), 4_500 * probabilities, rtol=0.002)
    covariance = 4_500 * (
        np.diag(probabilities) - np.outer(probabilities, probabilities)
    )
    np.testing.assert_allclose(np.cov(draws), covariance, rtol=0.08)


def test_adjusted_trend_matches_fixed_effects_regression(spark, tables, scores):
    result = (
        models.coverage_adjusted_trend(spark, tables).toPandas().sort_values("year")
    )
    for bucket in scores:
        bucket_scores = scores[bucket].dropna().reset_index()
        codes = pd.get_dummies(bucket_scores["country_iso3"])
        years = pd.get_dummies(bucket_scores["year"])
        effects = np.linalg.lstsq(
            np.hstack([codes, years]).astype(float), bucket_scores[bucket]
        )[0]
        expected = effects[codes.shape[1] :] + effects[: codes.shape[1]].mean()
        fitted = result[result["bucket"] == bucket]
        np.testing.assert_allclose(fitted["adjusted_mean"], expected, atol=1e-9)
        raw_stats = bucket_scores.groupby("year")[bucket].agg(["size", "mean"])
        np.testing.assert_allclose(fitted[["n_countries", "raw_mean"]], raw_stats)


def test_adjusted_trend_excludes_disconnected_years(spark):
    values = [
        ("AAA", 2015, 0),
        ("AAA", 2016, 10),
        ("BBB", 2016, 70),
        ("BBB", 2017, 100),
    ]
    values += [("CCC", 2020, 50)]
    observations_df = samples.observations(
        spark, [(c, c, y, PRESCHOOL, float(v)) for c, y, v in values]
    )
    result = trend.coverage_adjusted_trend(
        observations_df, DEFAULT_CATALOG, samples.countries(spark)
    )
    assert rows(result, "year", "adjusted_mean") == [
        (2015, 0.3),
        (2016, 0.4),
        (2017, 0.7),
    ]


def test_principal_weights_match_first_singular_vector(spark, tables, scores):
    complete = scores.dropna()
    _, singular_values, components = np.linalg.svd(
        (complete - complete.mean()) / complete.std()
    )
    loadings = components[0] * np.sign(components[0].sum())
    variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        (b, len(complete), x, x * x, variance_ratio) for b, x in zip(complete, loadings)
    ]
    assert rows(models.principal_bucket_weights(spark, tables)) == normalize_rows(
        expected
    )


def test_learning_regression_matches_least_squares(spark, tables, scores):
    features = scores.dropna().assign(intercept=1.0)
    target = features.pop("Learning")
    coefficients, [rss], *_ = np.linalg.lstsq(features, target)
    r_squared = 1 - rss / (target.var(ddof=0) * len(target))
    expected = [
        (term, len(features), coef, r_squared)
        for term, coef in zip(features, coefficients)
    ]
    assert rows(models.learning_drivers(spark, tables)) == normalize_rows(expected)


def make_full_panel(value_fn) -> list[tuple]:
    """Return rows for every default indicator and index year for three countries.

    Extra rows for the year 2000 pin each indicator's range to [0, 1].
    """
    catalog = sorted(DEFAULT_CATALOG, key=lambda entry: entry.bucket)
    bound_rows = [
        ("AAA", "x", 2000, entry.indicator_id, bound)
        for entry in catalog
        for bound in (0.0, 1.0)
    ]
    return bound_rows + [
        (code, code, year, entry.indicator_id, value_fn(code, year, number))
        for code in samples.COUNTRY_NAMES
        for year in schema.expand_year_range(schema.INDEX_YEARS)
        for number, entry in enumerate(catalog, 1)
    ]


def run_model_on_panel(spark, model, value_fn):
    observations_df = samples.observations(spark, make_full_panel(value_fn))
    return model(observations_df, DEFAULT_CATALOG, samples.countries(spark))


def scattered(code: str, year: int, number: int) -> float:
    return np.random.default_rng([ord(code[0]), year, number]).random()


def test_fits_without_unique_solution_return_nulls(spark):
    collinear_fit = run_model_on_panel(
        spark, structure.regress_bucket, lambda c, y, n: scattered(c, y, max(n, 2))
    )
    assert set(rows(collinear_fit, "n_rows", "coefficient", "r_squared")) == {
        (30, None, None)
    }
    zero_variance_fit = run_model_on_panel(
        spark, structure.principal_bucket_weights, lambda c, y, n: (n > 1) * y / 3000
    )
    assert set(rows(zero_variance_fit, "n_rows", "loading", "weight")) == {
        (30, None, None)
    }


def test_imputation_outperforms_bucket_mean_on_held_out_scores(spark, sample_tables):
    result = models.impute_bucket_scores(spark, sample_tables).toPandas()
    assert (
        len(result)
        == 6 * run_sql(f"FROM {sql.index(sql.CODE_YEAR_KEY)}", sample_tables).num_rows
    )
    assert result["predicted"].between(0, 1).all()
    held_out = result[result["is_held_out"]]
    training = result[~result["is_held_out"]]
    baseline = held_out["bucket"].map(training.groupby("bucket")["observed"].mean())
    predictions = (held_out["predicted"], baseline)
    errors = [
        np.linalg.norm(held_out["observed"] - predicted) for predicted in predictions
    ]
    assert len(held_out) > 100
    assert errors[0] < 0.5 * errors[1]


def test_held_out_scores_do_not_leak_into_imputation(spark):
    def perturb_held_out(code, year, number):
        return 0.99 if (year + number) % 5 == 0 else scattered(code, year, number)

    baseline_df = run_model_on_panel(spark, prediction.impute_bucket_scores, scattered)
    perturbed_df = run_model_on_panel(
        spark, prediction.impute_bucket_scores, perturb_held_out
    )
    assert rows(perturbed_df.where("is_held_out"), "observed") == [(0.99,)] * 36
    assert rows(baseline_df.drop("observed")) == rows(perturbed_df.drop("observed"))


def test_nowcast_outperforms_last_known_index(spark, sample_tables):
    result = models.nowcast_index(spark, sample_tables)
    statement = f"""
        SELECT country_iso3, max(year) FILTER (year < 2024) AS last_year,
            arg_max(inequity_index, year) FILTER (year < 2024) AS last_index,
            max(inequity_index) FILTER (year = 2024) AS actual
        FROM {sql.index(sql.CODE_YEAR_KEY)} GROUP BY country_iso3 HAVING last_year IS NOT NULL
    """
    assert_tables_equal(result.drop("predicted"), run_sql(statement, sample_tables))
    assert result.where("predicted BETWEEN 0 AND 1").count() == result.count()
    errors = result.selectExpr(
        "avg(abs(predicted - actual))", "avg(abs(last_index - actual))"
    ).first()
    assert errors[0] < errors[1]


def test_target_year_does_not_leak_into_nowcast(spark):
    def perturb_target_year(code, year, number):
        return (
            {"AAA": 0.99}.get(code) if year == 2024 else scattered(code, year, number)
        )

    baseline_df, perturbed_df = (
        run_model_on_panel(spark, prediction.nowcast_index, f)
        for f in (scattered, perturb_target_year)
    )
    assert rows(baseline_df.drop("actual")) == rows(perturbed_df.drop("actual"))


def test_approx_quantiles_are_within_one_percent_rank_error(spark, tables, figures):
    groups = figures[np.isfinite(figures["value"])].groupby(["indicator_id", "year"])[
        "value"
    ]
    result = series.approx_indicator_quantiles(spark, tables).collect()
    assert len(result) == groups.ngroups
    for indicator_id, year, n, *estimates in result:
        values = groups.get_group((indicator_id, year))
        assert n == len(values)
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_approx_country_counts_are_within_five_percent(spark, tables, figures):
    result = series.approx_reporting_countries(spark, tables).collect()
    group_keys = figures[["indicator_id", "year"]].drop_duplicates()
    assert len(result) == len(group_keys) + group_keys.nunique().sum() + 1
    for indicator_id, year, n, estimate in result:
        group = (
            figures
            if indicator_id is None
            else figures[figures["indicator_id"] == indicator_id]
        )
        group = group if year is None else group[group["year"] == year]
        assert n == len(group)
        assert estimate == pytest.approx(
            group["country_iso3"].nunique(), rel=0.05, abs=2
        )


def test_audit_sample_is_stratified_without_replacement(spark, tables, figures):
    eligible = figures[np.isfinite(figures["value"]) & (figures["year"] >= 2015)]
    sample = quality.audit_sample(spark, tables).toPandas()
    stratum_cols = ["indicator_id", "year"]
    expected = [
        (*key, draw, size)
        for key, size in eligible.groupby(stratum_cols).size().items()
        for draw in range(1, min(size, 20) + 1)
    ]
    assert (
        sorted(sample[[*stratum_cols, "draw", "stratum_rows"]].itertuples(index=False))
        == expected
    )
    record_cols = [*stratum_cols, "country_iso3", "country_name", "value"]
    sample_counts, eligible_counts = (
        pdf.fillna("?").value_counts(record_cols)
        for pdf in (sample, eligible[record_cols])
    )
    assert (sample_counts <= eligible_counts[sample_counts.index]).all()


def test_audit_sample_is_uniform_with_duplicates_and_order_independent(spark):
    stratum_rows = [("AAA", 1.0)] * 300 + [("BBB", float(n)) for n in range(100)]
    stratum_rows += [("CCC", float(n % 10)) for n in range(100)]
    strata = [
        (year, indicator_id)
        for year in range(2015, 2025)
        for indicator_id in DEFAULT_CATALOG.ids
    ]
    records = [
        (code, None, *key, value) for key in strata for code, value in stratum_rows
    ]
    sample_df, reordered_sample_df = (
        draw_audit_sample(
            samples.observations(spark, input_rows).repartition(n),
            DEFAULT_CATALOG,
            None,
        )
        for input_rows, n in ((records, 2), (records[::-1], 5))
    )
    assert rows(sample_df) == rows(reordered_sample_df)
    proportions = (
        sample_df.toPandas()["country_iso3"].value_counts(normalize=True).to_dict()
    )
    assert proportions == pytest.approx({"AAA": 0.6, "BBB": 0.2, "CCC": 0.2}, abs=0.04)
