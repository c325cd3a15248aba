"""Running aggregates over ordered groups of any size.

A window processes each group in one task, and an unpartitioned window sends all rows to a single task. Standard
windows are therefore used only for groups without hot keys. The remaining rows are range-partitioned into equal-sized
slices. Each slice is windowed separately, and groups that span slices carry their running aggregates forward.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkatlas.sources.scratch import keep

_SLICE = "_slice"
_POSITION = "_position"
# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the bits above.
_ROW_INDEX_BITS = 33

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that applies ``fold`` to ``value`` from a group's first row through ``last_row``.

    ``slice_result`` aggregates a whole slice. ``combine`` merges a row's slice-local result with the carry-over.
    """

    value: Column
    fold: Callable[[Column], Column]
    slice_result: Column
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        """Apply the running aggregate over an ordered window."""
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def total(value: Column) -> RunningAggregate:
    """Define a running sum through the current row. ``value`` must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda local_sum, carry_over: local_sum + F.coalesce(carry_over, F.lit(0)),
    )


def running_row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return total(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum through the current row."""
    return RunningAggregate(value, F.min, F.min(value), F.least)


def last_non_null(value: Column, last_row: int = Window.currentRow) -> RunningAggregate:
    """Define a forward fill: the last non-null value through ``last_row``, by default the current row."""
    last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        last_in_slice,
        F.coalesce,
        last_row,
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the last non-null value before the current row."""
    return last_non_null(value, last_row=-1)


def _compute_carry_over(
    sliced: DataFrame, groups: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, compute each group's aggregates over the preceding slices.

    Only a slice's first group can start in an earlier slice, so there is at most one row per shuffle partition.
    """
    per_slice = sliced.groupBy(_SLICE, *groups).agg(
        *(spec.slice_result.alias(name) for name, spec in aggregates.items())
    )
    preceding = Window.partitionBy(*groups or [F.isnull(_SLICE)]).orderBy(_SLICE)
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    agg_columns = [
        spec.fold(F.col(name)).over(preceding).alias(name)
        for name, spec in aggregates.items()
    ]
    carry_over = per_slice.select(
        _SLICE, *groups, *agg_columns, F.count("*").over(preceding).alias("_earlier")
    )
    return carry_over.filter("_earlier > 0").select(
        F.struct(_SLICE, *groups, *aggregates).alias("_carried")
    )


def _sort_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Sort rows into slices and materialize them, since both downstream reads must see the same partitioning."""
    position_columns = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return keep(rows.orderBy(*order).withColumns(position_columns))


def _aggregate_in_slices(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    sliced = _sort_into_slices(rows, [*groups, *order])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_carried.{name}")) for name in (_SLICE, *groups)
    ]
    joined = sliced.join(
        F.broadcast(_compute_carry_over(sliced, groups, aggregates)),
        join_conditions,
        "left",
    )

    slice_window = Window.partitionBy(_SLICE, *groups).orderBy(_POSITION)
    results = {
        name: spec.combine(spec.over(slice_window), F.col(f"_carried.{name}"))
        for name, spec in aggregates.items()
    }
    return joined.withColumns(results).select(*rows.columns, *aggregates)


def add_row_numbers(rows: DataFrame, order: Order, output_column: str) -> DataFrame:
    """Add global 1-based row numbers by ``order``. Collects one count per slice; only the sort shuffles the rows."""
    sliced = _sort_into_slices(rows, order)
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
    return sliced.select(
        *rows.columns,
        F.expr(f"{offset_expr} + {_POSITION} % {1 << _ROW_INDEX_BITS}").alias(
            output_column
        ),
    )


def add_global_running_aggregates(
    rows: DataFrame, order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over all rows. ``order`` must have no ties."""
    return _aggregate_in_slices(rows, [], order, aggregates)


def add_running_aggregates(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    hot: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like ``add_global_running_aggregates``, but per group. ``hot`` comes from ``detect_hot_keys`` on ``groups``."""
    group_window = Window.partitionBy(*groups).orderBy(*order)
    window_columns = {
        name: spec.over(group_window) for name, spec in aggregates.items()
    }
    if hot is None:
        return rows.withColumns(window_columns)
    return (
        rows.filter(~hot)
        .withColumns(window_columns)
        .unionByName(_aggregate_in_slices(rows.filter(hot), groups, order, aggregates))
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies the limit in each task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
