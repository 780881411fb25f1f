"""Ridge regression on two crossed factors with any number of levels each.

MLlib holds all coefficients on the driver, but here their number grows with the data, so they are
kept in DataFrames. Eliminating the setting effects from the normal equations leaves a system
``S x = b`` with one unknown per subject. It is solved with the conjugate gradient variant of
Chronopoulos and Gear (1989), which needs only one global reduction per iteration.

``S`` has non-positive off-diagonal entries and positive row sums. The error in each unknown is
therefore bounded by the largest ratio of absolute residual to row sum, which is used as the
convergence criterion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from forecourt.operators.joins import attach
from forecourt.storage.scratch import materialize, materialize_observed, workspace

_MAX_ITERATIONS = 500


def fit_two_way_effects(
    observations: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return each ``subject`` with its observation count ``n`` and fitted ``effect``.

    Fits ``outcome = mean + effect(subject) + effect(setting)`` by least squares with an L2
    ``penalty`` on all effects. Each subject's effect is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    with workspace(observations.sparkSession) as keep:
        return keep(_solve(_aggregate_cells(observations, penalty), penalty, tolerance))


def _solve(cells: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    state = cells.groupBy("subject").agg(
        F.sum("n").alias("n"),
        (expr("sum(n - n * n / weight)") + penalty).alias("diagonal"),
        (expr("sum(n / weight)") * penalty + penalty).alias("row_sum"),
        expr("sum(excess - n * setting_excess / weight)").alias("residual"),
        *[lit(0.0).alias(name) for name in ("effect", "direction", "direction_image")],
    )
    state = materialize(state)

    previous = None
    for _ in range(_MAX_ITERATIONS):
        state, metrics = materialize_observed(
            _with_preconditioned_residual(state, cells, penalty),
            error=expr("coalesce(max(abs(residual) / row_sum), 0)"),
            energy=expr("sum(probe * residual)"),
            curvature=expr("sum(probe * probe_image)"),
        )
        if metrics["error"] <= tolerance:
            return state.select("subject", "n", "effect")
        beta, curvature = 0.0, metrics["curvature"]
        if previous:
            beta = metrics["energy"] / previous["energy"]
            curvature -= beta**2 * previous["curvature"]
        previous = {"energy": metrics["energy"], "curvature": curvature}
        state = _advance(state, beta, length=metrics["energy"] / curvature)
    raise RuntimeError(f"the effects did not settle within {_MAX_ITERATIONS} steps")


def _aggregate_cells(observations: DataFrame, penalty: float) -> DataFrame:
    """Aggregate counts and centred outcomes per (subject, setting) and add per-setting totals."""
    sums = observations.groupBy("subject", "setting").agg(
        count("*").alias("n"), F.sum("outcome").alias("total")
    )
    sums, metrics = materialize_observed(
        sums, mean=expr("coalesce(sum(total) / sum(n), 0)")
    )
    cells = sums.withColumn("excess", col("total") - col("n") * metrics["mean"])
    setting_totals = cells.groupBy("setting").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum("excess").alias("setting_excess")
    )
    return materialize(attach(cells, setting_totals, ["setting"]))


def _with_preconditioned_residual(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add the Jacobi-preconditioned residual as ``probe`` and ``S @ probe`` as ``probe_image``."""
    state = state.withColumn("probe", expr("residual / diagonal"))
    setting_sums = (
        cells.join(state.select("subject", "probe"), "subject")
        .groupBy("setting")
        .agg(expr("sum(n * probe / weight)").alias("absorbed"))
    )
    subject_sums = (
        attach(cells, setting_sums, ["setting"])
        .groupBy("subject")
        .agg(expr("sum(n * absorbed)").alias("absorbed"))
    )
    matvec = (col("n") + penalty) * col("probe") - col("absorbed")
    return (
        state.join(subject_sums, "subject")
        .withColumn("probe_image", matvec)
        .drop("absorbed")
    )


def _advance(state: DataFrame, beta: float, length: float) -> DataFrame:
    """Update the conjugate search direction and take a step of size ``length`` along it."""
    direction = col("probe") + beta * col("direction")
    direction_image = col("probe_image") + beta * col("direction_image")
    return state.withColumns(
        {
            "direction": direction,
            "direction_image": direction_image,
            "effect": col("effect") + length * direction,
            "residual": col("residual") - length * direction_image,
        }
    )
