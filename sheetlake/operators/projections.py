"""Performance helpers for wide, expensive projections. Both use a single-element generator, which adds no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it, but not a generator's output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def with_column_groups(rows: DataFrame, *groups: dict[str, Column]) -> DataFrame:
    """Apply `withColumns` to each group in order, with a codegen boundary between groups.

    Spark fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods over
    8 KB, which makes parsing a whole report row about twice as slow. A generator starts a new method
    within the same stage without blocking predicate pushdown or column pruning.
    """
    for columns in groups:
        rows = _add_codegen_boundary(rows).withColumns(columns)
    return _add_codegen_boundary(rows)


def _add_codegen_boundary(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "explode(array(0)) AS _unit").drop("_unit")
