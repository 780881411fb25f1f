"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from forecourt.functions.amounts import sum_or_zero
from forecourt.storage.scratch import materialize_observed

# L2 penalty strength in equivalent rows, so it only matters for small samples.
_PENALTY_ROWS = 2.0


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, step: float
) -> Column:
    """Fit on non-null numeric ``features`` and return the probability that ``label`` is true.

    For training, features are rounded to multiples of ``step`` and identical rows are aggregated
    into one weighted row. The optimiser then iterates over a table whose size is largely
    independent of the input size.
    """
    rounded = [(F.round(col(name) / step) * step).alias(name) for name in features]
    binned = df.groupBy(*rounded, col(label).cast("int").alias("label")).count()
    binned, metrics = materialize_observed(
        binned,
        rows=sum_or_zero("count"),
        positives=sum_or_zero(col("count") * col("label")),
    )
    if metrics["positives"] in (0, metrics["rows"]):
        return lit((metrics["positives"] + 1) / (metrics["rows"] + 2))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        binned
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_PENALTY_ROWS / metrics["rows"]
    )
    model = estimator.fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
