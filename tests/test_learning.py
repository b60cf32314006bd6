"""Models are accurate on held-out data, avoid data leakage, and handle edge cases."""

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import spelled_date
from tallyhouse.learning import (
    countries,
    duckdb_sql,
    forecast,
    price_index,
    queries,
    sales,
)
from tallyhouse.learning.model_store import ModelStore
from tallyhouse.sources.datasets import read_table
from tests import invented
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    create_df,
    fetch_sql_rows,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture(scope="module", params=["sample", "invented"])
def learnable_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_data_folder(
        tmp_path_factory.mktemp("invented"), **invented.generate_tables(seed=1)
    )


class TestSalePrices:
    def test_predicts_positive_price_for_every_held_out_sale(self, spark, data_dir):
        result_df = queries.sale_prices(spark, data_dir)
        assert_matches_sql(
            result_df.drop("predicted_price"), data_dir, duckdb_sql.SALES_TO_PRICE
        )
        assert all(
            0 < price < math.inf
            for price in collect_column(result_df, "predicted_price")
        )

    def test_saved_model_beats_median_baseline_without_leakage(
        self, spark, learnable_dir
    ):
        scored_df = queries.sale_prices(spark, learnable_dir)
        market_pdf = scored_df.where("price >= 1000").toPandas()
        [(median,)] = fetch_sql_rows(learnable_dir, duckdb_sql.MEDIAN_TRAINING_PRICE)
        error, baseline_error = (
            np.log(prediction / market_pdf.price).abs().median()
            for prediction in (market_pdf.predicted_price, median)
        )
        assert error <= 0.6 * baseline_error

        masked = F.when(F.col("saledate").endswith("2019"), "5000").otherwise(
            F.col("saleprice")
        )
        staging_df = read_table(spark, learnable_dir, "housing_staging")
        staging_df = staging_df.withColumn("saleprice", masked)
        for model in (
            sales.fit_price_model(staging_df),
            ModelStore(spark).load("sale_price"),
        ):
            assert_rows_equal(
                sales.predict_prices(model, staging_df).drop("price"),
                scored_df.drop("price"),
            )


class TestVacancy:
    def test_predicts_probability_for_every_record(self, spark, data_dir):
        result_df = queries.vacancy(spark, data_dir)
        assert_matches_sql(
            result_df.drop("vacant_probability"), data_dir, duckdb_sql.VACANCY_LABELS
        )
        assert all(
            0 <= prob <= 1 for prob in collect_column(result_df, "vacant_probability")
        )
        staging_df = read_table(spark, data_dir, "housing_staging")
        assert_rows_equal(
            sales.predict_vacancy(ModelStore(spark).load("vacancy"), staging_df),
            result_df,
        )

    def test_ranks_held_out_records_without_label_leakage(self, spark, learnable_dir):
        staging_df = read_table(spark, learnable_dir, "housing_staging")
        is_training = F.year(spelled_date(F.col("saledate"))) < 2019
        masked_label = F.when(is_training, F.col("soldasvacant")).otherwise("Yes")
        model = sales.fit_vacancy_model(
            staging_df.withColumn("soldasvacant", masked_label)
        )
        scored_df = sales.predict_vacancy(model, staging_df)
        assert_rows_equal(
            scored_df,
            sales.predict_vacancy(sales.fit_vacancy_model(staging_df), staging_df),
        )

        held_out_pdf = scored_df.where(
            "NOT in_training AND vacant IS NOT NULL"
        ).toPandas()
        probs = held_out_pdf.vacant_probability.to_numpy()
        assert (
            probs[held_out_pdf.vacant, None] > probs[~held_out_pdf.vacant]
        ).mean() >= 0.85


class TestForecast:
    def test_backtest_covers_every_comparable_held_out_report(self, spark, data_dir):
        result_df = queries.death_backtest(spark, data_dir)
        assert_matches_sql(
            result_df.drop("predicted_deaths"), data_dir, duckdb_sql.DAYS_TO_FORECAST
        )
        assert all(
            0 <= deaths < math.inf
            for deaths in collect_column(result_df, "predicted_deaths")
        )

    def test_beats_previous_week_baseline_without_lookahead(self, spark, learnable_dir):
        deaths_df = read_table(spark, learnable_dir, "daily_deaths")
        forecasts_df = forecast.backtest(deaths_df)[1]
        result_pdf = forecasts_df.toPandas()
        error, baseline_error = (
            np.sqrt(
                (
                    (np.log1p(prediction) - np.log1p(result_pdf.actual_deaths)) ** 2
                ).mean()
            )
            for prediction in (result_pdf.predicted_deaths, result_pdf.baseline_deaths)
        )
        assert error <= 0.95 * baseline_error

        first_day = F.lit(result_pdf.day.min())
        surge = F.when(F.datediff(first_day, F.to_date("date")) < 7, 500).otherwise(0)
        perturbed_df = deaths_df.withColumns(
            {c: F.col(c) + surge for c in ("new_cases", "new_deaths")}
        )
        assert_rows_equal(
            *(
                df.where(F.col("day") == first_day).drop("actual_deaths")
                for df in (forecasts_df, forecast.backtest(perturbed_df)[1])
            )
        )

    def test_outlook_has_plausible_seven_day_forecast_per_country(
        self, spark, sample_dir
    ):
        by_location = (
            queries.death_outlook(spark, sample_dir).toPandas().groupby("location")
        )
        peaks = """SELECT location, greatest(max(new_deaths), 0) FROM daily_deaths
                   WHERE continent <> '' AND location IS NOT NULL AND date IS NOT NULL GROUP BY 1"""
        peaks = dict(fetch_sql_rows(sample_dir, peaks))
        assert by_location.groups.keys() == peaks.keys()
        for location, forecast_pdf in by_location:
            assert sorted(forecast_pdf.days_ahead) == list(range(1, 8))
            assert forecast_pdf.predicted_deaths.between(
                0, 3 * peaks[location] + 3
            ).all()

    def test_outlook_matches_backtest_for_same_days(self, spark, sample_dir):
        deaths_df = read_table(spark, sample_dir, "daily_deaths")
        backtest_df = queries.death_backtest(spark, sample_dir)
        model = ModelStore(spark).load("daily_deaths")
        history_df = deaths_df.where(
            F.to_date("date") < backtest_df.agg(F.min("day")).first()[0]
        )
        outlook_df = forecast.forecast_deaths(model, history_df)
        assert set(collect_column(outlook_df.groupBy("location").count(), "count")) == {
            7
        }
        joined_df = outlook_df.alias("ahead").join(
            backtest_df.alias("behind"), ["location", "day"]
        )
        actual, expected = zip(
            *collect_tuples(
                joined_df, "ahead.predicted_deaths", "behind.predicted_deaths"
            )
        )
        assert len(actual) > 100 and actual == pytest.approx(expected)


def test_partially_saved_model_is_not_loaded(spark, tmp_path):
    (tmp_path / "vacancy" / "20300101" / "model").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, str(tmp_path)).load("vacancy")


class TestPeerGroups:
    def test_clusters_are_compact_and_ordered_by_median_age(self, spark, sample_dir):
        result_pdf = queries.peer_groups(spark, sample_dir).toPandas()
        points = result_pdf[list(countries.PEER_FEATURES)]
        points = (points - points.mean()) / points.std(ddof=0)
        centroids = points.groupby(result_pdf.peer_group).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and centroids.median_age.is_monotonic_increasing
        )
        assert (distances.argmin(axis=1) == result_pdf.peer_group).mean() >= 0.98
        assert distances.min(axis=1).sum() <= 0.2 * points.size

    def test_clustering_of_random_points_is_near_optimal(self, spark):
        points = np.random.default_rng(0).lognormal(size=(8, 4)) * [30, 20_000, 70, 0.5]
        rows = [
            dict(zip(countries.PEER_FEATURES, point), continent="Asia", location=str(i))
            for i, point in enumerate(points)
        ]
        subtotal = {"continent": "", "location": "World"}
        rows += [rows[0], rows[1] | {"location": None}, rows[2] | subtotal]
        result_df = countries.cluster_peer_groups(
            create_df(spark, schemas.DAILY_VACCINATIONS, rows)
        )
        scaled = points / points.std(axis=0)

        def compute_inertia(labels):
            clusters = [scaled[np.equal(labels, label)] for label in set(labels)]
            return sum(
                ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
            )

        min_inertia = min(
            compute_inertia((0, *labels)) for labels in product(range(4), repeat=7)
        )
        assert (
            compute_inertia(collect_column(result_df.orderBy("location"), "peer_group"))
            <= 1.5 * min_inertia
        )

    @pytest.mark.parametrize(
        "ages", [[], [30.0] * 3, [9.0, 8.0, 9.0], [20.0] * 40 + [21.0, 50.0, 90.0]]
    )
    def test_up_to_k_distinct_points_get_separate_clusters(self, spark, ages):
        base_row = dict.fromkeys(countries.PEER_FEATURES, 0.1) | {"continent": "Asia"}
        rows = [
            base_row | {"location": str(i), "median_age": age}
            for i, age in enumerate(ages)
        ]
        rows.append(base_row | {"location": "unknown", "median_age": math.nan})
        result_df = countries.cluster_peer_groups(
            create_df(spark, schemas.DAILY_VACCINATIONS, rows)
        )
        expected = [(age, sorted(set(ages)).index(age)) for age in ages]
        assert_rows_equal(result_df.select("median_age", "peer_group"), expected)


class TestMortalityFactors:
    def test_matches_numpy_least_squares(self, spark, data_dir):
        observations = fetch_sql_rows(data_dir, duckdb_sql.MORTALITY_OBSERVATIONS)
        matrix, coefficients = np.array([(1, *row) for row in observations]), [None] * 4
        if observations:
            coefficients = np.linalg.lstsq(matrix[:, :4], matrix[:, 4])[0].tolist()
        terms = ["intercept", *countries.MORTALITY_PREDICTORS]
        expected = [
            (term, value, len(matrix)) for term, value in zip(terms, coefficients)
        ]
        assert_rows_equal(queries.mortality_factors(spark, data_dir), expected)

    @pytest.mark.parametrize(
        ("size", "third"),
        [
            (30, lambda a, b: 0.1),
            (30, lambda a, b: 0.3 * a - b / 7),
            (3, lambda a, b: a * b),
        ],
    )
    def test_rank_deficient_fit_returns_null_coefficients(self, spark, size, third):
        rng = random.Random(size)
        pairs = [(rng.uniform(15, 50), rng.uniform(500, 90_000)) for _ in range(size)]
        rows = [(a, b, third(a, b), rng.random()) for a, b in pairs]
        df = create_df(spark, "a double, b double, c double, y double", rows)
        assert (
            collect_column(countries.fit_least_squares(df, "abc", "y"), "coefficient")
            == [None] * 4
        )


class TestPriceIndex:
    def test_matches_regression_on_all_resale_pairs(self, spark, learnable_dir):
        pairs = fetch_sql_rows(learnable_dir, duckdb_sql.RESALES_BETWEEN_QUARTERS)
        quarters = sorted({quarter for pair in pairs for quarter in pair[:2]})
        design = np.array(
            [[(q == new) - (q == old) for q in quarters] for old, new, _ in pairs]
        )
        effects = [0, *np.linalg.lstsq(design[:, 1:], [pair[2] for pair in pairs])[0]]
        expected = zip(
            quarters, abs(design).sum(axis=0).tolist(), (100 * np.exp(effects)).tolist()
        )
        assert_rows_equal(queries.repeat_sales_index(spark, learnable_dir), expected)

    def test_quarters_disconnected_from_base_quarter_have_null_index(self, spark):
        # These sales are synthetic.
        rows = [
            ("A", "January 5, 2015", "1000"),
            ("A", "February 5, 2015", "2000"),
            ("A", "April 5, 2015", "3000"),
            ("A", "April 5, 2015", "$2,500"),
            ("A", "July 5, 2015", "999"),
            ("B", "January 5, 2016", "1000"),
            ("B", "April 5, 2016", "5000"),
            ("null", "April 5, 2015", "5000"),
        ]
        records = [
            dict(zip(["parcelid", "saledate", "saleprice"], row)) for row in rows
        ]
        index_df = price_index.compute_repeat_sales_index(
            create_df(spark, schemas.HOUSING_STAGING, records)
        )
        expected = {
            (2015, 1): 100.0,
            (2015, 4): 150.0,
            (2016, 1): None,
            (2016, 4): None,
        }
        assert_rows_equal(
            index_df, [(date(*q, 1), 1, value) for q, value in expected.items()]
        )

    def test_index_is_empty_without_resales(self, spark, empty_dir):
        assert queries.repeat_sales_index(spark, empty_dir).isEmpty()
