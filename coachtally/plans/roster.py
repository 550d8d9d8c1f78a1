"""Helpers for joining records from the two source systems to the coach roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.operators.joins import lookup_join


def with_coach(
    rows: DataFrame,
    coaches: DataFrame,
    id_column: str = "coach_met_with_c",
    *extra_cols: str,
    row_id: str = "id",
) -> DataFrame:
    """Inner join `rows` to the roster on coach id, adding the coach's name as `coach`.

    Ids that share a name are treated as one coach. `extra_cols` are additional roster columns.
    """
    roster = coaches.select(
        F.col("coach_id").alias(id_column),
        F.col("coach_name").alias("coach"),
        *extra_cols,
    )
    return lookup_join(rows, roster, id_column, row_id=row_id)


def coach_names(coaches: DataFrame) -> DataFrame:
    """Return the distinct coach names, for reports that include coaches with no activity."""
    return coaches.select(F.col("coach_name").alias("coach")).distinct()


def staff_spellings(coaches: DataFrame, column: str = "last_updated_by") -> DataFrame:
    """Return the distinct pairs of case system staff name (aliased to `column`) and `coach`."""
    staff_df = coaches.filter(F.col("staff_name").isNotNull())
    return staff_df.select(
        F.col("staff_name").alias(column), F.col("coach_name").alias("coach")
    ).distinct()


def filter_by_active_staff(touchpoints: DataFrame, coaches: DataFrame) -> DataFrame:
    """Keep the touchpoints recorded by an active coach. Staff names must match exactly."""
    active_staff = coaches.filter("is_active").select(
        F.col("staff_name").alias("last_updated_by")
    )
    return lookup_join(
        touchpoints,
        active_staff,
        "last_updated_by",
        "left_semi",
        spread_by=["date_taken"],
    )
