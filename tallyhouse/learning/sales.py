"""Models for validating or imputing sale prices and the sold-as-vacant flag.

Both train on sales before a cutoff year, so predictions for later sales are out-of-sample.
To score new records, pass a model from the :class:`.ModelStore` to its ``predict`` function.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp, whole_number
from tallyhouse.functions.text import canonical, extract_field, isin_ignore_case
from tallyhouse.housing.cleaning import parse_records_with_price
from tallyhouse.learning.fitting import fit_on_counts, fit_robustly, with_features

CUTOFF_YEAR = 2019

# Lower prices are nominal amounts for gifts and transfers, not market prices.
MIN_MARKET_PRICE = 1_000
_MAX_PRICE = 10**12
# Comparable properties sell within about 25% of each other.
_LOG_PRICE_NOISE = 0.25


def fit_price_model(
    staging_df: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> PipelineModel:
    """Fit a regression of log price on assessed value, sale date, land use and city.

    Uses robust regression because outliers are common: prices with extra zeros, and the total
    prices of multi-parcel deeds.
    """
    records_df = parse_records_with_price(staging_df)
    is_training_row = (F.year("saledate") < cutoff_year) & (
        F.col("price") >= MIN_MARKET_PRICE
    )
    train_df = _build_price_features(records_df.filter(is_training_row)).withColumn(
        "label", F.log("price")
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    return fit_robustly(
        regression, train_df, math.log(MIN_MARKET_PRICE), _LOG_PRICE_NOISE
    )


def predict_prices(
    model: PipelineModel, staging_df: DataFrame, from_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the recorded and predicted price of each sale from ``from_year`` onward."""
    records_df = parse_records_with_price(staging_df).filter(
        F.year("saledate") >= from_year
    )
    predicted_price = F.exp(clamp(F.col("prediction"), 0, math.log(_MAX_PRICE)))
    scored_df = model.transform(_build_price_features(records_df))
    return scored_df.select(
        "uniqueid", "saledate", "price", predicted_price.alias("predicted_price")
    )


def fit_vacancy_model(
    staging_df: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> PipelineModel:
    """Fit a logistic regression for the sold-as-vacant flag on records with a valid flag."""
    records_df = _build_vacancy_labels(staging_df, cutoff_year).filter("in_training")
    train_df = _build_vacancy_features(records_df).withColumn(
        "label", F.col("vacant").cast("double")
    )
    classifier = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-4)
    return fit_on_counts(classifier, train_df, [0.0, 1.0])


def predict_vacancy(
    model: PipelineModel, staging_df: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return each record's sold-as-vacant flag (null if invalid) and its predicted probability."""
    scored_df = model.transform(
        _build_vacancy_features(_build_vacancy_labels(staging_df, cutoff_year))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("vacant_probability")
    return scored_df.select(
        "uniqueid", "saledate", "vacant", "in_training", probability
    )


def _build_vacancy_labels(staging_df: DataFrame, cutoff_year: int) -> DataFrame:
    flag_column = "soldasvacant"
    vacant = F.when(isin_ignore_case(flag_column, ["Y", "Yes"]), True).when(
        isin_ignore_case(flag_column, ["N", "No"]), False
    )
    in_training = F.coalesce(
        vacant.isNotNull() & (F.year("saledate") < cutoff_year), F.lit(False)
    )
    return parse_records_with_price(staging_df).withColumns(
        {"vacant": vacant, "in_training": in_training}
    )


def _with_assessment(df: DataFrame) -> DataFrame:
    """Add assessment columns. Assessments are current, so a building may postdate the sale."""
    return df.withColumns(
        {
            "log_value": F.log(whole_number(F.col("totalvalue"))),
            "log_land": F.log(whole_number(F.col("landvalue"))),
            "has_building": whole_number(F.col("buildingvalue")) > 0,
            "building_age": F.signum(
                F.year("saledate") - whole_number(F.col("yearbuilt"))
            ),
            "land_use": canonical(F.col("landuse")),
        }
    )


def _build_price_features(df: DataFrame) -> DataFrame:
    log_value = F.col("log_value")
    age_sign = F.col("building_age")
    is_assessed = log_value.isNotNull()
    log_land_share = F.col("log_land") - log_value
    address = F.col("propertyaddress")
    city = F.when(address.contains(","), canonical(extract_field(address, -1)))
    numeric_features = {
        "is_assessed": is_assessed,
        "log_value": log_value - math.log(100_000),
        "built_later": F.when(age_sign < 0, log_land_share),
        "built_that_year": F.when(age_sign == 0, log_land_share),
        # Clamp so that a mistyped year does not distort the trend.
        "years": clamp(F.unix_date("saledate") / 365.25, 0, 100),
    }
    # Cross with is_assessed: without an assessment, land use and city alone set the price level.
    assessed_prefix = is_assessed.cast("string")
    categorical_features = {
        "use": F.concat(assessed_prefix, "land_use"),
        "city": F.concat(assessed_prefix, city),
    }
    return with_features(_with_assessment(df), numeric_features, categorical_features)


def _build_vacancy_features(df: DataFrame) -> DataFrame:
    age_sign = F.col("building_age")
    log_price = F.when(F.col("price") >= MIN_MARKET_PRICE, F.log("price"))
    discount = F.round(clamp(F.col("log_value") - log_price, 0, 1), 1)
    numeric_features = {
        "is_assessed": F.col("log_value").isNotNull(),
        "has_no_building": ~F.col("has_building"),
        "built_later": age_sign < 0,
        "built_that_year": age_sign == 0,
        "discount": discount,
        "discount_before_building": F.when(age_sign <= 0, discount),
    }
    return with_features(
        _with_assessment(df), numeric_features, {"use": F.col("land_use")}
    )
