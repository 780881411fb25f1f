"""Predict at the time of sale whether a line will be returned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, log, pmod, posexplode, when

from forecourt.functions.flags import holds
from forecourt.models.logistic import fit_logistic_regression
from forecourt.operators.joins import with_match_flag
from forecourt.rules import (
    LARGE_FILL_QUANTITY,
    NEAR_MINIMUM_MARGIN,
    STANDARD_GOALS,
    Goals,
)
from forecourt.sales.lines import live_lines
from forecourt.sales.returns import with_returned_flag
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import materialize, materialize_observed

_ID_COLUMNS = ("attendant_id", "product_id", "category_id")
_RISK_FEATURES = ("attendant_risk", "product_risk", "category_risk")
_FLAG_FEATURES = ("is_fuel", "is_large_fill", "is_near_minimum", "has_direct_discount")
_NUM_FOLDS = 5
# Smoothing pseudo-count: an ID's history outweighs the prior once its expected returns exceed this.
_PRIOR_RETURNS = 3.0


def return_risk_scores(
    spark: SparkSession,
    source: Source,
    score_from: date = date(2024, 3, 1),
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Predict the return probability of each live line from ``score_from`` on.

    A logistic regression is trained on the lines before ``score_from``. Its features are attributes
    of the sale and the historical return rates of the attendant, product and category. The output
    also includes the actual outcome.
    """
    is_past = col("is_past")
    lines, metrics = materialize_observed(
        _build_line_features(open_tables(spark, source), score_from, goals),
        lines=count_if(is_past),
        returns=count_if(is_past & col("returned")),
    )
    base_rate = (metrics["returns"] + 1) / (metrics["lines"] + 2)
    encodings = materialize(_compute_target_encodings(lines.where(is_past), base_rate))
    train_df, scoring_df = (
        _with_risk_features(lines.where(split), encodings)
        for split in (is_past, ~is_past)
    )
    probability = fit_logistic_regression(
        train_df, [*_RISK_FEATURES, *_FLAG_FEATURES], "returned", step=0.125
    )
    return scoring_df.select("line_id", "returned", probability.alias("probability"))


def _build_line_features(
    tables: SalesTables, score_from: date, goals: Goals
) -> DataFrame:
    """Return live lines with IDs, flag features and label, hashing training lines into folds."""
    products = with_match_flag(
        tables.products, tables.fuel_products, "product_id", "fuel"
    )
    lines = live_lines(tables, with_returned_flag(tables.receipt_lines, tables))
    is_fuel = col("fuel")
    quantity = col("quantity")
    min_quantity = goals.min_line_quantity
    flags = (
        is_fuel,
        is_fuel & (quantity >= LARGE_FILL_QUANTITY),
        is_fuel & quantity.between(min_quantity, min_quantity + NEAR_MINIMUM_MARGIN),
        col("discount_direct") > 0,
    )
    is_past = col("business_date") < score_from
    return lines.join(products, "product_id", "left").select(
        "line_id",
        "returned",
        is_past.alias("is_past"),
        when(is_past, pmod(F.hash("line_id"), _NUM_FOLDS))
        .otherwise(_NUM_FOLDS)
        .alias("fold"),
        *_ID_COLUMNS,
        *[
            holds(flag).cast("int").alias(name)
            for name, flag in zip(_FLAG_FEATURES, flags)
        ],
    )


def _compute_target_encodings(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute the log ratio of observed to expected returns per ID column, ID and ``fold``.

    Encodings are computed out of fold to prevent target leakage. The extra fold used for scoring
    contains no training lines, so its encodings use the full training set.
    """
    ids = train_df.unpivot(
        ["fold", "returned"], list(_ID_COLUMNS), "kind", "id"
    ).dropna(subset="id")

    def encode_fold(fold: int) -> Column:
        out_of_fold = col("fold") != fold
        observed = count_if(out_of_fold & col("returned")) + _PRIOR_RETURNS
        return log(observed / (count_if(out_of_fold) * base_rate + _PRIOR_RETURNS))

    risks = ids.groupBy("kind", "id").agg(
        array(*map(encode_fold, range(_NUM_FOLDS + 1))).alias("risks")
    )
    return risks.select("kind", "id", posexplode("risks").alias("fold", "risk"))


def _with_risk_features(lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """Join the target encodings by ID and fold. Null or unseen IDs get a neutral risk of 0."""
    for id_column, feature in zip(_ID_COLUMNS, _RISK_FEATURES):
        risks = encodings.where(col("kind") == id_column).select("id", "fold", "risk")
        lines = lines.join(
            risks.toDF(id_column, "fold", feature), [id_column, "fold"], "left"
        )
    return lines.fillna(0.0, list(_RISK_FEATURES))
