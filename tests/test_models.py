"""Validate fitted models against dense least squares or against a baseline on held-out rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arpent import schemas
from arpent.models.atypical import detect_atypical_sales
from arpent.models.forecast import forecast_department_prices
from arpent.models.hedonic import hedonic_price_model
from arpent.models.imputation import impute_missing_incomes, impute_missing_surfaces
from arpent.models.indices import repeat_sales_index
from arpent.models.segments import cluster_commune_markets
from arpent.models.valuation import predict_sale_prices
from arpent.operators.cleaning import clean_sales
from arpent.operators.prices import commune_prices
from arpent.queries import estimates, inputs
from arpent.queries import statements as sql
from arpent.queries.market import REPEAT_SALE_PAIRS_SQL
from arpent.reports.resales import repeat_sale_pairs
from arpent.reports.reviews import review_agreement
from arpent.rules import DEFAULT_RULES
from arpent.scratch import materialize
from arpent.sources.tables import TABLE_SCHEMAS, create_small_table
from tests.support import assert_same_rows, make_df, make_lines, priced, run_sql, values

SERIES_KEY = ["departement", "type_local"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    return materialize(clean_sales(inputs.lines(spark, sample_dir)))


def load_dated_sales(data_dir):
    statement = f"FROM {sql.CLEANED_SALES} WHERE code_commune IS NOT NULL AND sale_date IS NOT NULL"
    return run_sql(data_dir, statement).to_pandas()


def quarter_start(dates):
    return dates.map(
        lambda date: date.replace(month=(date.month - 1) // 3 * 3 + 1, day=1)
    )


def dense_least_squares_index(quarters, controls, target, counts):
    """Return each quarter's index by dense least squares, or None where it is not identifiable."""
    base = counts.sort_index().idxmax()
    non_base = quarters.drop(columns=base)
    design = np.hstack([non_base, controls]).astype(float)
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    coefs = pseudoinverse @ target
    identifiable = np.isclose(np.diag(pseudoinverse @ design), 1)
    index = {
        q: 100 * np.exp(x) if valid else None
        for q, x, valid in zip(non_base, coefs, identifiable)
    }
    return {
        (quarter, counts[quarter]): value
        for quarter, value in (index | {base: 100}).items()
    }


def mean_absolute_log_error(predicted, actual, weights=None):
    return np.average(np.abs(np.log(predicted / actual)), weights=weights)


def replace_where(df, column, condition, value):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def test_mix_adjusted_index(spark, data_dir):
    expected = {}
    for key, group in load_dated_sales(data_dir).groupby(SERIES_KEY):
        quarters = pd.get_dummies(quarter_start(group["sale_date"]))
        communes = pd.get_dummies(group["code_commune"])
        index = dense_least_squares_index(
            quarters, communes, np.log(group["prix_m2"]), quarters.sum()
        )
        expected |= {(*key, *quarter): value for quarter, value in index.items()}
    result = estimates.mix_adjusted_price_index(spark, data_dir).collect()
    assert {row[:4]: row.price_index for row in result} == pytest.approx(expected)


def test_repeat_sales_index(spark, data_dir):
    expected = {}
    for property_type, pairs in (
        run_sql(data_dir, REPEAT_SALE_PAIRS_SQL).to_pandas().groupby("type_local")
    ):
        bought, sold = quarter_start(pairs["previous_date"]), quarter_start(
            pairs["sale_date"]
        )
        pairs = pairs[bought != sold]
        starts, ends = (
            pd.get_dummies(side[pairs.index], dtype=int) for side in (bought, sold)
        )
        quarters = ends.sub(starts, fill_value=0)
        index = dense_least_squares_index(
            quarters, pairs[[]], np.log(pairs["value_ratio"]), quarters.abs().sum()
        )
        expected |= {
            (property_type, *quarter): value for quarter, value in index.items()
        }
    result = estimates.repeat_sales_index(spark, data_dir).collect()
    assert {row[:3]: row.price_index for row in result} == pytest.approx(expected)


def test_repeat_sales_index_is_null_for_quarters_disconnected_from_base(spark):
    history = [("A", 1, 1000), ("A", 4, 1100), ("B", 7, 2000), ("B", 10, 3000)]
    lines = [
        priced(p, parcelle=parcel, date_mutation=f"01/{m:02}/2025")
        for parcel, m, p in history
    ]
    index = repeat_sales_index(repeat_sale_pairs(make_lines(spark, *lines)))
    assert values(index, "round(price_index)") == [100, 110, None, None]


def test_hedonic_model(spark, data_dir):
    expected = {}
    for key, group in (
        load_dated_sales(data_dir).query("rooms >= 1").groupby(SERIES_KEY)
    ):
        if len(group) >= 50:
            years = group["sale_date"].map(
                lambda date: date.toordinal() / 365.25 - 2024
            )
            communes = pd.get_dummies(group["code_commune"], dtype=float)
            design = np.column_stack(
                [np.log(group["surface"]), group["rooms"], years, communes]
            )
            target = np.log(group["prix_m2"])
            coefs = np.linalg.lstsq(design, target)[0]
            rmse = np.sqrt(np.mean((design @ coefs - target) ** 2))
            expected[*key, len(group)] = pytest.approx(
                (2 ** coefs[0], *np.exp(coefs[1:3]), rmse)
            )
    result = estimates.hedonic_price_model(spark, data_dir).collect()
    assert expected and {row[:3]: row[3:] for row in result} == expected


def test_hedonic_factors_are_null_for_collinear_features(spark):
    constant_surfaces = [(surface,) * 3 for surface in range(30, 70)]
    doubling_with_each_room = (20, 40, 80)
    lines = [
        priced(
            2000 + n,
            code_departement=str(department),
            surface_reelle_bati=str(surfaces[n % 3]),
            nombre_pieces_principales=str(1 + n % 3),
            date_mutation=f"{1 + n % 28:02}/03/2025",
        )
        for department, surfaces in enumerate(
            [*constant_surfaces, doubling_with_each_room]
        )
        for n in range(60)
    ]
    fitted = hedonic_price_model(clean_sales(make_lines(spark, *lines)).repartition(5))
    assert [row[2:] for row in fitted.collect()] == [(60, None, None, None, None)] * 41


def test_valuation_outperforms_commune_median_baseline(sales):
    all_sales = sales.toPandas()
    training = all_sales[all_sales["annee"] < all_sales["annee"].max()]
    result = predict_sale_prices(sales).toPandas()
    assert sorted(result["src_order"]) == sorted(
        all_sales.drop(training.index)["src_order"]
    )
    assert result["predicted_prix_m2"].between(500, 15000).all()

    medians = (
        training.groupby(["code_commune", "type_local"])["prix_m2"]
        .median()
        .rename("usual")
    )
    baseline = result.join(medians, on=medians.index.names)["usual"]
    baseline_error = mean_absolute_log_error(
        baseline.fillna(training["prix_m2"].median()), result["prix_m2"]
    )
    assert (
        mean_absolute_log_error(result["predicted_prix_m2"], result["prix_m2"])
        < 0.9 * baseline_error
    )


def test_valuation_has_no_target_leakage_and_ignores_row_order(sales):
    perturbed = replace_where(sales, "prix_m2", "annee = 2025", 777.0).repartition(5)
    expected, actual = (
        values(predict_sale_prices(df), "src_order", "predicted_prix_m2")
        for df in (sales, perturbed)
    )
    assert expected == actual


def test_valuation_is_null_without_earlier_years(spark):
    single_year_sales = clean_sales(make_lines(spark, {}))
    assert values(predict_sale_prices(single_year_sales), "predicted_prix_m2") == [None]


def test_surface_imputation_outperforms_baseline_without_target_leakage(
    spark, sample_dir
):
    lines = inputs.lines(spark, sample_dir)
    result = impute_missing_surfaces(lines).toPandas().set_index("src_order")
    statement = f"""
        SELECT src_order FROM {sql.single_dwellings_sql("mutation_lines")}
        WHERE coalesce(surface, 0) <= 0 OR valeur / surface BETWEEN 500 AND 15000
    """
    assert sorted(result.index) == sorted(
        run_sql(sample_dir, statement)["src_order"].to_pylist()
    )
    assert (
        result["surface"].isna().any()
        and result["predicted_surface"].between(5, 2000).all()
    )
    observed = result.dropna()
    baseline = observed.groupby("type_local")["surface"].transform("median")
    baseline_error = mean_absolute_log_error(baseline, observed["surface"])
    assert (
        mean_absolute_log_error(observed["predicted_surface"], observed["surface"])
        < 0.5 * baseline_error
    )

    single_line_sale_sql = f"""
        SELECT min(src_order) AS line FROM {sql.CLEANED_SALES}
        WHERE first_line IN (SELECT first_line FROM {sql.SALES} WHERE n_lines = 1)
    """
    line = run_sql(sample_dir, single_line_sale_sql)["line"][0].as_py()
    masked_result = impute_missing_surfaces(
        replace_where(lines, "surface_reelle_bati", f"src_order = {line}", None)
    )
    assert values(
        masked_result.where(f"src_order = {line}"), "surface", "predicted_surface"
    ) == [(None, result["predicted_surface"][line])]


def test_income_imputation_outperforms_baseline_without_target_leakage(
    spark, sample_dir, sales
):
    indicators = inputs.indicators(spark, sample_dir)
    prices = materialize(commune_prices(sales))
    result = impute_missing_incomes(indicators, prices)
    expected = run_sql(
        sample_dir, f"FROM {sql.INCOMES} WHERE code_commune_insee IS NOT NULL"
    )
    assert_same_rows(
        result.drop("predicted_revenu"), expected.drop_columns("nom_commune_insee")
    )

    communes = result.toPandas().set_index("code_commune_insee")
    assert communes["predicted_revenu"].between(1000, 200_000).all()
    observed = communes.dropna()
    baseline_error = (
        (observed["revenu_median"] - observed["revenu_median"].median()).abs().mean()
    )
    assert (
        observed["predicted_revenu"] - observed["revenu_median"]
    ).abs().mean() < 0.5 * baseline_error

    code = observed.index.max()
    perturbed_result = impute_missing_incomes(
        replace_where(indicators, "revenu", f"id = '{code}'", 9e6), prices
    )
    row = perturbed_result.where(F.col("code_commune_insee") == code).first()
    assert (row.revenu_median, row.predicted_revenu) == (
        9e6,
        observed["predicted_revenu"][code],
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def lloyd_kmeans(points, centroids):
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


def test_segments_are_compact_ordered_by_price_and_deterministic(spark, sample_dir):
    mart = materialize(inputs.mart(spark, sample_dir))
    segmented = cluster_commune_markets(mart).toArrow()
    result = segmented.to_pandas()
    log_features = np.log(result[["prix_m2_median", "revenu_median", "nb_ventes"]])
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    mean_log_prices = log_features["prix_m2_median"].groupby(result["segment"]).mean()
    assert (
        list(mean_log_prices.index) == [1, 2, 3, 4, 5]
        and mean_log_prices.is_monotonic_increasing
    )

    rng = np.random.default_rng(0)
    initializations = (rng.choice(points, 5, replace=False) for _ in range(200))
    best_inertia = min(
        within_cluster_sum_of_squares(points, lloyd_kmeans(points, init))
        for init in initializations
    )
    assert (
        within_cluster_sum_of_squares(points, result["segment"].to_numpy())
        <= 1.1 * best_inertia
    )
    assert_same_rows(cluster_commune_markets(mart.repartition(3)), segmented)


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_no_empty_segments_with_few_distinct_markets(spark, n_points):
    prices = (
        [1000.0] * 40
        + [1000.0 + n for n in range(n_points - 1)]
        + [9000.0] * (n_points > 1)
    )
    records = [
        {
            "code_commune": str(n),
            "nb_ventes": 20,
            "revenu_median": 2e4,
            "prix_m2_median": price,
        }
        for n, price in enumerate(prices)
    ]
    segmented = cluster_commune_markets(make_df(spark, records, schemas.MART))
    pairs = sorted(set(values(segmented, "prix_m2_median", "segment")))
    segments = [segment for _, segment in pairs]
    assert len(pairs) == n_points and segments == sorted(segments)
    assert set(segments) == set(range(1, min(n_points, 5) + 1))


def test_forecast_is_no_worse_than_prior_year_median_without_target_leakage(
    sample_dir, sales
):
    statement = f"""
        SELECT departement, type_local, median(prix_m2) AS usual FROM {sql.CLEANED_SALES}
        WHERE sale_date BETWEEN '2024-07-01' AND '2025-06-30' GROUP BY ALL HAVING count(*) >= 20
    """
    baseline = run_sql(sample_dir, statement).to_pandas()
    forecast = forecast_department_prices(sales)
    result = forecast.toPandas().merge(baseline, how="outer", on=SERIES_KEY)
    assert len(result) == 6 * len(baseline)
    assert {date.month for date in result["month_start"]} == set(range(7, 13))
    assert (result["prix_m2_median"].isna() == (result["nb_ventes"] == 0)).all()

    observed = result.dropna()
    errors = [
        mean_absolute_log_error(
            observed[column], observed["prix_m2_median"], observed["nb_ventes"]
        )
        for column in ("forecast_prix_m2", "usual")
    ]
    assert errors[0] <= 1.02 * errors[1]

    in_horizon = "date_mutation RLIKE '/(0[7-9]|1.)/2025'"
    perturbed_forecast = forecast_department_prices(
        replace_where(sales, "prix_m2", in_horizon, 777.0)
    )
    assert_same_rows(
        perturbed_forecast.drop("prix_m2_median"), forecast.drop("prix_m2_median")
    )


def test_detects_injected_atypical_sales_missed_by_price_band(spark):
    # Synthetic markets: the cheapest is partly below the price band, the most expensive partly above.
    rng = np.random.default_rng(0)
    factors = {"market": 1, "discounted": 0.35, "overstated": 10, "token_price": 1e-5}
    kinds = rng.choice(list(factors), 3000, p=[0.94, 0.02, 0.02, 0.02])
    communes = rng.integers(4, size=len(kinds))
    base_prices = np.array([550, 1200, 4000, 14000])[communes]
    prices = (
        base_prices
        * np.vectorize(factors.get, [float])(kinds)
        * rng.lognormal(0, 0.15, len(kinds))
    )
    lines = [
        priced(float(p), code_commune_dvf=str(c)) for p, c in zip(prices, communes)
    ]
    sales_with_outliers = clean_sales(
        make_lines(spark, *lines), DEFAULT_RULES.without_band()
    )

    result = (
        detect_atypical_sales(sales_with_outliers).toPandas().sort_values("src_order")
    )
    is_atypical = kinds != "market"
    band_errors = (((prices < 500) | (prices > 15000)) != is_atypical).sum()
    assert ((result["atypical_chance"] > 0.5) != is_atypical).sum() < band_errors / 20
    assert (result["kind"] == kinds)[is_atypical].mean() > 0.95


@pytest.mark.parametrize(("factor", "noise"), [(0.55, 0.12), (0.5, 0.2), (0.3, 0.35)])
def test_mild_discount_detection_is_near_optimal_in_noisy_markets(spark, factor, noise):
    # Synthetic markets. The Bayes-optimal classifier uses their true prices, noise and discount.
    rng = np.random.default_rng(1)
    is_discounted = rng.random(4000) < 0.05
    communes = rng.integers(3, size=4000)
    residuals = rng.normal(np.log(factor) * is_discounted, noise)
    prices = np.array([700, 3000, 9000])[communes] * np.exp(residuals)
    optimal_predictions = residuals < np.log(factor) / 2 + noise**2 * np.log(
        0.95 / 0.05
    ) / np.log(factor)
    lines = [
        priced(float(p), code_commune_dvf=str(c)) for p, c in zip(prices, communes)
    ]
    sales_with_outliers = clean_sales(
        make_lines(spark, *lines), DEFAULT_RULES.without_band()
    )

    result = (
        detect_atypical_sales(sales_with_outliers).toPandas().sort_values("src_order")
    )
    errors = ((result["atypical_chance"] > 0.5) != is_discounted).sum()
    assert (
        errors
        <= 1.2 * (optimal_predictions != is_discounted).sum() + 10
        < is_discounted.sum()
    )


def test_model_agrees_with_reviewers_more_often_than_price_band(spark, sample_dir):
    counts = (
        estimates.review_agreement(spark, sample_dir).toPandas().set_index("verdict")
    )
    market = counts.loc["market"]
    non_market = counts.drop("market").sum()
    disagreements = market + non_market["n_sales"] - non_market
    assert disagreements["n_atypical"] < disagreements["n_outside_band"]


def test_review_agreement_uses_latest_conclusive_review(spark):
    schema = "src_order long, prix_m2 double, atypical_chance double"
    scored_sales = create_small_table(spark, [(1, 900.0, 0.9), (2, 499.0, 0.1)], schema)
    verdicts = ["market", "GIFT ", "unsure", "market", "gift", "gift"]
    rows = list(zip(range(6), [1, 1, 1, 2, None, 3], verdicts))
    result = review_agreement(
        scored_sales, create_small_table(spark, rows, TABLE_SCHEMAS["sale_reviews"])
    )
    assert values(result, "*") == [("gift", 1, 1, 0), ("market", 1, 0, 1)]


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (estimates.predict_sale_prices, "predicted_prix_m2", 500, 15000),
        (estimates.forecast_department_prices, "forecast_prix_m2", 500, 15000),
        (estimates.impute_missing_surfaces, "predicted_surface", 5, 2000),
        (estimates.impute_missing_incomes, "predicted_revenu", 1000, 200_000),
        (estimates.learn_atypical_sales, "atypical_chance", 0, 1),
    ],
)
def test_predictions_are_in_range_for_null_and_edge_case_features(
    spark, awkward_dir, query, column, low, high
):
    predictions = query(spark, awkward_dir).toPandas()[column]
    assert len(predictions) > 0 and predictions.between(low, high).all()
