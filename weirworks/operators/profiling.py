"""Column-level profiling of full tables, scanning each column once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, get, lit, posexplode
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from weirworks.functions.text import MISSING_CODE
from weirworks.functions.values import quoted
from weirworks.operators.frames import create_small_df, union_all


def non_null_counts(df: DataFrame) -> Column:
    """Build an aggregate expression that returns an array of non-null counts, one per column."""
    return array(*(count(quoted(name)) for name in df.columns)).cast("array<bigint>")


def sentinel_counts(df: DataFrame, sentinel: int = MISSING_CODE) -> Column:
    """Build an aggregate expression that returns an array of missing-value sentinel counts, one per column."""

    def build_count_sql(field: StructField) -> str:
        if isinstance(field.dataType, NumericType):
            return f"count_if({quoted(field.name)} = {sentinel})"
        return (
            f"count_if({quoted(field.name)} = '{sentinel}')"
            if isinstance(field.dataType, StringType)
            else "0L"
        )

    return expr(f"array({', '.join(map(build_count_sql, df.schema))})")


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its `column_name`, the table's `row_count` and the column's `null_count`."""
    counts = df.agg(count("*").alias("row_count"), non_null_counts(df).alias("filled"))
    exploded = counts.select("*", posexplode(lit(df.columns).cast("array<string>")))
    return exploded.selectExpr(
        "col AS column_name", "row_count", "row_count - filled[pos] AS null_count"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and numeric range of every column in every table.

    Counts are partially aggregated before the shuffle, which partitions by value. A frequent value therefore
    produces one row per task, and no task receives a whole column.
    """
    labels: list[tuple[str, str]] = []
    dfs_by_type: dict[str, list[DataFrame]] = {}
    for table, df in tables.items():
        for dtype in sorted(set(map(_get_profiling_type, df.schema))):
            names = [
                field.name for field in df.schema if _get_profiling_type(field) == dtype
            ]
            cast_exprs = ", ".join(f"{dtype}({quoted(name)})" for name in names)
            unpivoted = df.selectExpr(f"posexplode(array({cast_exprs}))").selectExpr(
                f"pos + {len(labels)} AS label", "col"
            )
            dfs_by_type.setdefault(dtype, []).append(unpivoted)
            labels += [(table, name) for name in names]

    def compute_value_counts(dtype: str) -> DataFrame:
        numeric_expr = "double(NULL)" if dtype == "string" else "double(col)"
        counts = union_all(dfs_by_type[dtype]).groupBy("label", "col").count()
        return counts.selectExpr(
            "label",
            "count AS cells",
            "col IS NOT NULL AS is_filled",
            f"{numeric_expr} AS number",
        )

    # Add a zero-count row per column so that the columns of empty tables still appear in the profile.
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_small_df(
        spark, [(label, 0) for label in range(len(labels))], "label int, cells bigint"
    )
    table_name, column_name = (get(lit(list(names)), "label") for names in zip(*labels))
    return (
        union_all([zero_counts, *map(compute_value_counts, dfs_by_type)])
        .groupBy("label")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            F.sum("cells").alias("row_count"),
            expr("sum(if(is_filled, 0, cells))").alias("null_count"),
            count_if("is_filled").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .drop("label")
    )


def _get_profiling_type(field: StructField) -> str:
    """Return the type a column is cast to for profiling. Integers use bigint, as large ids would collide as doubles."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, NumericType) else "string"
