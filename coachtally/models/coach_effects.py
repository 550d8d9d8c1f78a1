"""Coach outcome rates, adjusted for customer mix.

A meeting's outcome is modelled as the overall rate plus a coach effect and a customer effect,
with a ridge penalty on all effects. Given the coach effects, each customer's optimal effect has
a closed form. Substituting it leaves a linear system with one unknown per coach on the roster,
which the conjugate gradient method solves in a few iterations. Each iteration is one pass over
the materialized customer aggregates and collects only one value per coach to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.analytics.selections import visits
from coachtally.functions.meetings import reached_any
from coachtally.operators.joins import lookup_join
from coachtally.plans.roster import coach_names
from coachtally.sources.storage import materialize_with_metrics
from coachtally.sources.tables import Source, read_tables


def coach_effect_estimates(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 10.0,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each coach's share of meetings with an outcome, raw and adjusted for customer mix.

    Args:
        penalty: Ridge penalty that shrinks each effect toward zero, in equivalent meetings.
        tolerance: The solver stops once no effect would change by more than this.
    """
    meetings, coaches = read_tables(spark, source, "meetings", "coaches")
    names = F.lit(sorted(row.coach for row in coach_names(coaches).collect())).cast(
        "array<string>"
    )
    roster = coaches.select(
        F.col("coach_id").alias("coach_met_with_c"),
        (F.array_position(names, F.col("coach_name")) - 1).cast("int").alias("index"),
    )
    # The collected list is bounded: each customer has at most one entry per coach on the roster.
    customers, metrics = materialize_with_metrics(
        lookup_join(visits(meetings), roster, "coach_met_with_c", row_id="id")
        .groupBy("customer_id", "index")
        .agg(F.count("*").alias("n"), F.count_if(reached_any()).alias("hits"))
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.struct("index", "n", "hits")).alias("cells"),
            F.sum("n").alias("all_n"),
            F.sum("hits").alias("all_hits"),
        )
        .drop("customer_id"),
        "customer-cells",
        rate=F.zeroifnull(F.try_divide(F.sum("all_hits"), F.sum("all_n"))),
    )
    rate, n = metrics["rate"], F.col("n")
    shrinkage = 1 / (F.col("all_n") + penalty)
    customer_effect = (F.col("all_hits") - rate * F.col("all_n")) * shrinkage
    coach_stats = (
        customers.select("*", F.inline("cells"))
        .groupBy("index")
        .agg(
            F.sum(n).alias("total_meetings"),
            (F.sum("hits") / F.sum(n)).alias("raw_rate"),
            F.sum(F.col("hits") - n * (rate + customer_effect)).alias("surplus"),
            F.sum(n * n * shrinkage).alias("self_overlap"),
        )
    )
    totals = coach_stats.collect()
    size = max((row["index"] for row in totals), default=0) + 1
    weights = _rows_to_vector(totals, "total_meetings", size) + penalty

    def matvec(effects: np.ndarray) -> np.ndarray:
        effects_array = F.lit(effects.tolist())

        def add_weighted_effect(acc: Column, cell: Column) -> Column:
            return acc + cell["n"] * effects_array[cell["index"]]

        absorbed = (
            customers.withColumn(
                "absorbed",
                F.aggregate("cells", F.lit(0.0), add_weighted_effect) * shrinkage,
            )
            .select("absorbed", F.inline("cells"))
            .groupBy("index")
            .agg(F.sum(n * F.col("absorbed")).alias("absorbed"))
        )
        return weights * effects - _rows_to_vector(absorbed.collect(), "absorbed", size)

    effects = conjugate_gradients(
        matvec,
        _rows_to_vector(totals, "surplus", size),
        weights - _rows_to_vector(totals, "self_overlap", size),
        tolerance,
    )
    return coach_stats.select(
        names[F.col("index")].alias("coach"),
        "total_meetings",
        "raw_rate",
        (rate + F.lit(effects.tolist())[F.col("index")]).alias("adjusted_rate"),
    )


def _rows_to_vector(rows: list, column: str, size: int) -> np.ndarray:
    values = np.zeros(size)
    values[[row["index"] for row in rows]] = [row[column] for row in rows]
    return values


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a symmetric positive-definite system given only its matrix-vector product.

    Uses `diagonal` as a Jacobi preconditioner.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    for _ in range(10 * len(rhs) + 10):
        if np.abs(preconditioned).max() <= tolerance:
            return solution
        product = matvec(direction)
        rho = residual @ preconditioned
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = residual / diagonal
        direction = preconditioned + (residual @ preconditioned) / rho * direction
    raise ArithmeticError(f"the solver did not reach a tolerance of {tolerance}")
