"""Window functions for groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.operators.hot_keys import find_hot_keys, split_hot_keys
from firmlake.workspace import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant ``lag``, ``lead`` and ``row_number`` over ordered groups of rows.

    A plain window sorts each group in a single task, so it is used only for small groups. Large groups
    are sorted globally, which range-partitions them into evenly sized slices. Windows run within each
    slice, and one summary row per boundary carries values across slices.
    """

    _window: WindowSpec
    _small: DataFrame | None
    _large: DataFrame | None
    _slices: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Group by ``keys``, treating null as a key value. Without keys, all rows form one large group."""
        grouped = materialize(df).selectExpr(
            "*", f"struct({', '.join(keys) or '0'}) AS _group"
        )
        small, large = _split_by_size(grouped) if keys else (None, grouped)
        if large is not None:
            partitioned = large.orderBy(*keys, *order_cols).selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _row",
            )
            # Range boundaries come from a random sample, so materialize before anything depends on them.
            large = materialize(partitioned)
        return cls(Window.partitionBy(*keys).orderBy(*order_cols), small, large, large)

    def with_previous(self, output_col: str, value_col: str) -> "OrderedGroups":
        """Add ``output_col`` with the previous row's ``value_col``; null for the first row of each group."""
        carry_expr = F.lag(F.max_by(value_col, "_row")).over(_across_slices_window())
        is_slice_start = F.row_number().over(_within_slice_window()) == 1
        large_expr = F.when(is_slice_start, F.col("_carried")).otherwise(
            F.lag(value_col).over(_within_slice_window())
        )
        return self._with(
            output_col, F.lag(value_col).over(self._window), carry_expr, large_expr
        )

    def with_next(self, output_col: str, value_col: str) -> "OrderedGroups":
        """Add ``output_col`` with the next row's ``value_col``; null for the last row of each group."""
        carry_expr = F.lead(F.min_by(value_col, "_row")).over(_across_slices_window())
        is_slice_end = F.lead("_row").over(_within_slice_window()).isNull()
        large_expr = F.when(is_slice_end, F.col("_carried")).otherwise(
            F.lead(value_col).over(_within_slice_window())
        )
        return self._with(
            output_col, F.lead(value_col).over(self._window), carry_expr, large_expr
        )

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add ``output_col`` with the 1-based row number within each group."""
        carry_expr = F.sum(F.count("*")).over(
            _across_slices_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        large_expr = F.row_number().over(_within_slice_window()) + F.coalesce(
            "_carried", F.lit(0)
        )
        return self._with(
            output_col,
            F.row_number().over(self._window).cast("long"),
            carry_expr,
            large_expr,
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows, preserving their order without sorting again."""
        small = None if self._small is None else self._small.where(condition)
        large = (
            None if self._large is None else materialize(self._large.where(condition))
        )
        return OrderedGroups(self._window, small, large, large)

    def rows(self) -> DataFrame:
        """Return all rows as a DataFrame, including the added columns."""
        parts = (
            part.drop("_group", "_slice", "_row")
            for part in (self._small, self._large)
            if part is not None
        )
        return union_by_name(*parts)

    def _with(
        self,
        output_col: str,
        small_expr: Column,
        carry_expr: Column,
        large_expr: Column,
    ) -> "OrderedGroups":
        small = (
            None
            if self._small is None
            else self._small.withColumn(output_col, small_expr)
        )
        if self._large is None:
            return replace(self, _small=small)
        # Only a slice's last group can continue into the next, so both broadcasts have at most two rows per slice.
        boundary_groups = (
            self._slices.groupBy("_slice")
            .agg(F.max_by("_group", "_row").alias("_group"))
            .select("_group")
        )
        boundary_group_rows = self._slices.join(
            F.broadcast(boundary_groups), "_group", "left_semi"
        )
        carry_values = boundary_group_rows.groupBy("_group", "_slice").agg(
            carry_expr.alias("_carried")
        )
        joined = self._large.join(
            F.broadcast(carry_values), ["_group", "_slice"], "left"
        )
        return replace(
            self,
            _small=small,
            _large=joined.withColumn(output_col, large_expr).drop("_carried"),
        )


def _split_by_size(grouped: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the rows of large groups (None if there are no large groups)."""
    hot_keys = find_hot_keys("_group", grouped)
    return (grouped, None) if hot_keys is None else split_hot_keys(grouped, hot_keys)


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy("_group", "_slice").orderBy("_row")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
