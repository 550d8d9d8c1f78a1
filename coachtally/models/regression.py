"""Linear regression of credit score change on baseline score and meeting count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import is_finite
from coachtally.plans.credit import is_valid_score, real_customers
from coachtally.plans.roster import with_coach
from coachtally.sources.tables import Source, read_tables

# Predictors whose squared correlation is this close to 1 are collinear up to rounding error.
COLLINEARITY_TOLERANCE = 1e-12


def score_change_regression(
    spark: SparkSession, source: Source, *, min_customers: int = 10
) -> DataFrame:
    """Fit an ordinary least-squares regression for each site.

    With two predictors the fit has a closed form in means and covariances, so all sites are fitted
    in one aggregation. Sites with too few customers or no unique solution get null estimates.
    """
    customers, coaches = read_tables(spark, source, "customers", "coaches")
    x = "credit_baseline_amount_c"
    z = "total_meetings_c"
    y = "credit_score_change_c"
    valid_df = real_customers(customers).filter(
        is_valid_score(x) & is_finite(y) & F.isnotnull(z)
    )
    pairs = {
        "xx": (x, x),
        "xz": (x, z),
        "zz": (z, z),
        "xy": (x, y),
        "zy": (z, y),
        "yy": (y, y),
    }
    moments = (
        with_coach(valid_df, coaches, "primary_coach_c", "site")
        .groupBy("site")
        .agg(
            F.count("*").alias("total_customers"),
            *(F.avg(column).alias(column) for column in (x, z, y)),
            *(F.covar_pop(*pair).alias(name) for name, pair in pairs.items()),
            ((F.min(x) < F.max(x)) & (F.min(z) < F.max(z))).alias("predictors_vary"),
            (F.min(y) < F.max(y)).alias("change_varies"),
        )
    )

    xx, xz, zz, xy, zy, yy = map(F.col, pairs)
    determinant = xx * zz - xz * xz
    is_solvable = (
        (F.col("total_customers") >= min_customers)
        & F.col("predictors_vary")
        & (determinant > COLLINEARITY_TOLERANCE * xx * zz)
    )
    x_slope = F.when(is_solvable, F.try_divide(zz * xy - xz * zy, determinant))
    z_slope = F.when(is_solvable, F.try_divide(xx * zy - xz * xy, determinant))
    r_squared = F.try_divide(x_slope * xy + z_slope * zy, yy)
    return moments.select(
        "site",
        "total_customers",
        (F.col(y) - x_slope * F.col(x) - z_slope * F.col(z)).alias("intercept"),
        x_slope.alias("baseline_slope"),
        z_slope.alias("meetings_slope"),
        F.when(F.col("change_varies"), r_squared).alias("r_squared"),
    )
