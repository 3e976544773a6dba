"""Skew-tolerant window operations: running sums, row numbers, lag and medians."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from riskframe.folders import materialize, temporary_tables
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import Order, sort_key
from riskframe.session import parallelism, run_concurrently

MAX_SLICES = 8192
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SplitWindow:
    """A window that range-partitions skewed groups, or the whole table, across many tasks.

    A standard window sorts each group in one task. This one detects large groups by sampling, splits them
    into ordered ranges (slices), evaluates the window per slice, and merges in the aggregates of the group's
    earlier slices. Without large groups it is a standard window. The slice boundaries (``cuts``) are literals in
    the query plan, so retried tasks see the same slices. They affect only load balancing, never the result.
    """

    keys: tuple[str, ...]
    order_by: tuple[Column | str, ...]
    cuts: tuple[str, ...] = ()
    split_groups: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls, reference_df: DataFrame, keys: Sequence[str], order_by: Order
    ) -> "SplitWindow":
        """Compute slice boundaries from a bounded sample of ``reference_df``. The order is ascending, nulls first.

        ``reference_df`` may be any DataFrame distributed like the window's input, such as the raw table before
        an expensive deduplication.
        """
        base_window = cls(tuple(keys), tuple(order_by))
        sample = (
            _sample_rows(reference_df)
            .select(
                expr(base_window._group_hash()).alias("group"),
                base_window._position().alias("position"),
            )
            .orderBy("position")
            .limit(2 * _sample_size(reference_df))
            .select("group", to_json("position").alias("position"))
            .collect()
        )
        candidates = sample[
            :: max(SAMPLES_PER_SLICE, math.ceil(len(sample) / MAX_SLICES))
        ]
        boundaries = [
            row for prev_row, row in pairwise(candidates) if prev_row.group == row.group
        ]
        skewed_groups = sorted({row.group for row in boundaries})
        return cls(
            base_window.keys,
            base_window.order_by,
            tuple(row.position for row in boundaries),
            tuple(skewed_groups),
        )

    @classmethod
    def fit_several(
        cls,
        reference_df: DataFrame,
        groupings: Sequence[Sequence[str]],
        order_by: Order,
    ) -> list["SplitWindow"]:
        """Fit one window per list of keys from a shared sample, to avoid rescanning ``reference_df`` for each."""
        with temporary_tables(reference_df.sparkSession, "window-sample") as save:
            sample = save(_sample_rows(reference_df))
            return run_concurrently(
                reference_df.sparkSession,
                *[partial(cls.fit, sample, keys, order_by) for keys in groupings],
            )

    def preceding(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima that exclude the current row; a group's first row gets 0 and null respectively."""
        sums, maxima = sums or {}, maxima or {}
        aggs = {name: (F.sum, value) for name, value in sums.items()}
        aggs |= {name: (F.max, value) for name, value in maxima.items()}

        if not self.cuts:
            window = _preceding_rows_window(self.keys, self.order_by)
            cumulative = df.withColumns(
                {
                    name: agg_fn(value).over(window)
                    for name, (agg_fn, value) in aggs.items()
                }
            )
            return cumulative.withColumns({name: zeroifnull(name) for name in sums})

        sliced = df.withColumn("_slice", self._slice(df))
        window = _preceding_rows_window([*self.keys, "_slice"], self.order_by)
        within_slice = sliced.withColumns(
            {name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()}
        )

        # Safe to broadcast: one row per slice of a split group, at most 2 * MAX_SLICES regardless of table size.
        window = _preceding_rows_window(self.keys, ["_slice"])
        prior_slice_aggs = (
            sliced.filter(self._is_split())
            .groupBy(*self.keys, "_slice")
            .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()])
            .withColumns(
                {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
            )
            .select(*self.keys, "_slice", struct(*aggs).alias("_carried"))
        )
        joined = lookup_join(
            within_slice,
            broadcast(prior_slice_aggs),
            [*self.keys, "_slice"],
            match_nulls=True,
        )
        totals = {
            name: zeroifnull(name) + zeroifnull(f"_carried.{name}") for name in sums
        }
        totals |= {name: greatest(name, f"_carried.{name}") for name in maxima}
        return joined.withColumns(totals).drop("_slice", "_carried")

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        return self.preceding(df, sums={output_col: lit(1)}).withColumn(
            output_col, col(output_col) + 1
        )

    def previous(
        self, df: DataFrame, columns: Sequence[str], output_col: str = "previous"
    ) -> DataFrame:
        """Add a struct of the previous row's ``columns``, like ``lag``; null for a group's first row."""
        sortable_row = struct(
            sort_key(self.order_by).alias("place"), struct(*columns).alias("row")
        )
        return self.preceding(df, maxima={output_col: sortable_row}).withColumn(
            output_col, col(output_col)["row"]
        )

    def trailing(
        self, df: DataFrame, lookback: int, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Add rolling sums per group over the inclusive range ``[t - lookback, t]``, where ``t`` is the row's time.

        The window must be ordered by two named columns: an integer time column and a non-null tie-breaker.
        The cost is linear however many rows fall in the range, whereas a sliding frame is quadratic.
        """
        time_col, tie_breaker = self.order_by

        def sum_up_to(value: Column, offset: int) -> Column:
            window = Window.partitionBy(*self.keys).orderBy(time_col)
            return zeroifnull(
                F.sum(value).over(
                    window.rangeBetween(Window.unboundedPreceding, offset)
                )
            )

        rolling_sums = {
            name: sum_up_to(value, 0) - sum_up_to(value, -lookback - 1)
            for name, value in sums.items()
        }
        if not self.cuts:
            return df.withColumns(rolling_sums)

        # In a split group, each timestamp's total is added to a running sum before that timestamp's rows and
        # subtracted once it falls outside the lookback range.
        df = self.settled(df)
        skewed = df.filter(self._is_split())
        non_skewed = df.filter(~self._is_split())
        deltas = (
            skewed.groupBy(*self.keys, time_col)
            .agg(
                struct(
                    *[F.sum(value).alias(name) for name, value in sums.items()]
                ).alias("_step")
            )
            .withColumn("_sign", explode(lit([1, -1])))
            .withColumn(
                time_col,
                col(time_col) + when(col("_sign") < 0, lookback + 1).otherwise(0),
            )
        )
        skewed_sums = self.preceding(
            skewed.unionByName(deltas, allowMissingColumns=True),
            sums={name: col("_sign") * col("_step")[name] for name in sums},
        )
        skewed_sums = skewed_sums.dropna(subset=[tie_breaker]).drop("_step", "_sign")
        return non_skewed.withColumns(rolling_sums).unionByName(skewed_sums)

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if this window will read it more than once, to avoid expensive recomputation."""
        return materialize(df, "window-input") if self.cuts else df

    def _position(self) -> Column:
        return sort_key([*self.keys, *self.order_by])

    def _group_hash(self) -> str:
        return f"xxhash64({', '.join(['0', *[f'`{key}`' for key in self.keys]])})"

    def _is_split(self) -> Column:
        # A SQL string passes thousands of values in one JVM call instead of one call per value.
        return expr(
            f"{self._group_hash()} IN ({', '.join(map(str, self.split_groups))})"
        )

    def _slice(self, df: DataFrame) -> Column:
        """Return the number of boundaries at or before each row, using binary search; 0 outside the split groups."""
        position = self._position()
        position_type = df.select(position).schema[0].dataType
        boundaries = from_json(
            lit(f"[{','.join(self.cuts)}]"), ArrayType(position_type)
        )
        strides = [1 << power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        return when(
            self._is_split(), aggregate(lit(strides), lit(0), advance)
        ).otherwise(0)


def _sample_size(df: DataFrame) -> int:
    return SAMPLES_PER_SLICE * min(2 * parallelism(df.sparkSession), MAX_SLICES)


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(min(1.0, _sample_size(df) / max(df.count(), 1)), seed=0)


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, ignoring nulls.

    Spark's ``median`` collects a group's distinct values in one task. This counts each value's occurrences first
    and locates the median with a ``SplitWindow`` running sum.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_equal"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_equal").alias("_size"))
    cumulative = SplitWindow.fit(df, keys, [value_col]).preceding(
        value_counts, sums={"_below": col("_equal")}
    )
    is_middle_value = col("_size").between(
        2 * col("_below"), 2 * (col("_below") + col("_equal"))
    )
    middle_values = lookup_join(
        cumulative, group_sizes, keys, "inner", match_nulls=True
    ).filter(is_middle_value)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
