"""Schema-level operators that fail fast on invalid column names and trigger no Spark jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.errors import SchemaError
from coachtally.functions.flags import nan_to_null


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that are missing from `df`."""
    existing_columns = set(df.columns)
    return [name for name in names if name not in existing_columns]


def require_columns(
    df: DataFrame, names: Iterable[str], label: str = "table"
) -> DataFrame:
    """Return `df` unchanged, or raise a `SchemaError` listing all missing columns."""
    if missing := missing_columns(df, names):
        raise SchemaError(f"{label} lacks required columns: {', '.join(missing)}")
    return df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name. Unlike `DataFrame.drop`, raise an error if a column is missing."""
    return require_columns(df, names).drop(*names)


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop all columns from `first` through `last`, inclusive, in schema order."""
    names = require_columns(df, (first, last)).columns
    start = names.index(first)
    stop = names.index(last)
    if start > stop:
        raise SchemaError(f"column range is reversed: {first} stands after {last}")
    return df.drop(*names[start : stop + 1])


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a computed column at a zero-based position."""
    if name in df.columns:
        raise SchemaError(f"cannot insert {name}: the table already has that column")
    if not 0 <= position <= len(df.columns):
        raise SchemaError(
            f"cannot insert {name} at {position} of {len(df.columns)} columns"
        )
    columns = [quoted(column) for column in df.columns]
    return df.select(*columns[:position], value.alias(name), *columns[position:])


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to non-key columns present in both DataFrames to avoid ambiguity in a join."""
    overlapping = [
        name for name in left.columns if name in right.columns and name != key
    ]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlapping}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in overlapping}),
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_columns})


def mask_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Set every column to null in rows that fail `condition`, preserving the row count."""
    return df.select(
        [F.when(condition, F.col(quoted(name))).alias(name) for name in df.columns]
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into filters."""
    return F.explode(F.array(value))


def stack_column_groups(
    label: str, groups: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that unpivots column groups into one labelled row per group.

    Like `unpivot`, but with multiple value columns. `groups` maps each label to its values.
    """
    structs = [
        F.struct(
            F.lit(group).alias(label),
            *(value.alias(name) for name, value in values.items()),
        )
        for group, values in groups.items()
    ]
    return F.inline(F.array(*structs))
