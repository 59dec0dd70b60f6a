"""Skew-tolerant ordered windows, for keys that may be too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which adaptive query execution
(AQE) cannot split. ``SplitWindow`` gives the same results with one shuffle, regardless of skew:

1. Sampling picks range boundaries (*cuts*) for each hot key, about one slice's row count apart.
2. Rows are windowed per key and range (*slice*). Rows between two cuts form an even-numbered
   slice. Rows equal to a cut, or with a null order value, form an odd-numbered one: they all tie
   and share one result, so any number of them can stay distributed across tasks.
3. The contribution of earlier slices is aggregated separately and added with a broadcast join.

For a key with cuts at 10 and 20::

    order    null    below 10    10    between    20    above 20
    slice     -1        0         1       2        3       4

Cuts affect only load balancing, never results. If there are no hot keys there are no cuts, and
the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from tripmill.operators.combine import join_null_safe
from tripmill.session import checkpointed, get_shuffle_partitions

# Overrides the rows per slice, otherwise derived from the input size and shuffle partition count.
SLICE_ROWS_SETTING = "spark.tripmill.sliceRows"

# Slice size increases once an input would need more cuts than this. That bounds the sample size
# and every broadcast in this module, each of which has a few rows per cut.
MAX_CUTS = 65_536

# Keys with up to this many rows are cheap to sort, regardless of their share of the input.
_MIN_ROWS_TO_SPLIT = 50_000
_SLICES_PER_TASK = 8
_SAMPLE_ROWS_PER_CUT = 16

# Task size bounds: large enough to justify a task, and roughly small enough to sort without spill.
_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 20_000_000


class RunningAggregate(NamedTuple):
    """A mergeable aggregate, whose partial results for two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of the non-null values, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum of the non-null values."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum of the non-null values."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class SplitWindow:
    """A window over ``rows``, partitioned by ``keys`` and ordered by ``order`` with nulls first.

    Null is a valid key. ``tasks`` is the number of partitions used for the sort, ``cuts`` holds a
    sorted array of range boundaries for each split key, and ``most_cuts`` is the length of the
    longest array. Use ``over`` to compute all three.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Column
    tasks: int
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Column,
        source: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> SplitWindow:
        """Build a window, counting rows per key and choosing cuts if a key is too large for a task.

        ``rows`` is read several times, so it should be a plain scan or a checkpoint. If it is
        expensive to compute, pass the ``source`` scan it was reduced from. That is counted instead,
        and ``rows`` is checkpointed only if it has a hot key. If the key counts are already known,
        pass them as ``sizes``, with one ``count`` per key, to skip the counting pass.
        """
        if sizes is None:
            sizes = (rows if source is None else source).groupBy(*keys).count()
        row_count, max_key_rows = (
            n or 0 for n in sizes.agg(F.sum("count"), F.max("count")).first()
        )
        tasks = _choose_task_count(rows.sparkSession, row_count)
        split_threshold, slice_rows = _get_split_threshold_and_slice_rows(
            rows.sparkSession, row_count, tasks
        )
        if max_key_rows <= max(split_threshold, slice_rows):
            return cls(rows, keys, order, tasks)

        if source is not None:
            rows = checkpointed(rows)
        samples_per_cut = min(_SAMPLE_ROWS_PER_CUT, slice_rows)
        cuts = checkpointed(
            rows.sample(samples_per_cut / slice_rows, seed=0)
            .select(*keys, order.alias("_order"))
            .withColumn("_place", row_number().over(_ordered_window(*keys)))
            .filter(col("_place") % samples_per_cut == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_set("_order")).alias("_cuts"))
        )
        max_cuts_per_key = cuts.agg(F.max(size("_cuts"))).first()[0]
        if max_cuts_per_key is None:
            return cls(rows, keys, order, tasks)
        return cls(rows, keys, order, tasks, cuts, max_cuts_per_key)

    def up_to(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates up to and including the current row and its ties."""
        return self._running(aggregates, by_range=True, inclusive=True)

    def before(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates over rows with a strictly lower order value.

        The order must be an integer. Results are null for rows with a null order value.
        """
        return self._running(aggregates, by_range=True, inclusive=False)

    def preceding(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates over preceding rows. The order can be any type, without ties."""
        return self._running(aggregates, by_range=False, inclusive=False)

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each key. The order must have no ties."""
        return self._running(
            {name: running_sum(lit(1))}, by_range=False, inclusive=True
        )

    def previous(self, name: str, value: Column, count: int = 1) -> DataFrame:
        """Add an array of ``value`` lagged by 1 to ``count`` rows, nearest first.

        Elements are null where the key has no such row. The order must have no ties.
        """

        def lag_array(*keys: str) -> Column:
            window = _ordered_window(*keys)
            return array(
                *[lag(value, offset).over(window) for offset in range(1, count + 1)]
            )

        if self.cuts is None:
            return self._windowed(self.rows, self.keys, {name: lag_array(*self.keys)})

        sliced_df = self._sliced()
        slice_keys = [*self.keys, "_slice"]
        desc_window = Window.partitionBy(*slice_keys).orderBy(desc("_order"))
        # Spark pushes this limit below the shuffle. With only each slice's tail left, the rows
        # immediately before a tail are the last rows preceding that slice.
        carry_df = (
            sliced_df.filter("_is_split")
            .withColumn("_from_end", row_number().over(desc_window))
            .filter(col("_from_end") <= count)
            .withColumn("_carried", lag_array(*self.keys))
            .groupBy(*slice_keys)
            .agg(max_by("_carried", "_from_end").alias("_carried"))
        )
        index_in_slice = row_number().over(_ordered_window(*slice_keys)) - 1
        local_lags = F.slice(lag_array(*slice_keys), 1, index_in_slice)
        local_df = self._windowed(sliced_df, slice_keys, {"_local": local_lags})
        all_lags = concat(
            "_local", coalesce("_carried", array_repeat(lit(None), count))
        )
        # No broadcast hint: the values may be wide, so let Spark decide from their actual size.
        joined_df = join_null_safe(local_df, carry_df, slice_keys, "left")
        return joined_df.select(
            *self.rows.columns, F.slice(all_lags, 1, count).alias(name)
        )

    def _running(
        self,
        aggregates: Mapping[str, RunningAggregate],
        by_range: bool,
        inclusive: bool,
    ) -> DataFrame:
        def build_window_cols(*keys: str) -> dict[str, Column]:
            window = _ordered_window(*keys)
            between = window.rangeBetween if by_range else window.rowsBetween
            frame = between(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1
            )
            window_cols = {}
            for name, agg in aggregates.items():
                result = agg.aggregate(agg.value).over(frame)
                window_cols[name] = (
                    result if inclusive else when(isnotnull("_order"), result)
                )
            return window_cols

        if self.cuts is None:
            return self._windowed(self.rows, self.keys, build_window_cols(*self.keys))

        sliced_df = self._sliced()
        slice_keys = [*self.keys, "_slice"]
        is_tied = _is_tied_slice()
        # Tied rows can be processed independently, so salt them across partitions. The salt does
        # not depend on read order, so it is deterministic under task retries.
        local_df = self._windowed(
            sliced_df.withColumn("_salt", when(is_tied, spark_partition_id())),
            [*slice_keys, "_salt"],
            {
                name: when(~is_tied, result)
                for name, result in build_window_cols(*slice_keys, "_salt").items()
            },
        )
        carry_df = self._carried(sliced_df.filter("_is_split"), aggregates, inclusive)
        result_cols = [
            agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ]
        joined_df = join_null_safe(local_df, broadcast(carry_df), slice_keys, "left")
        return joined_df.select(*self.rows.columns, *result_cols)

    def _windowed(
        self, rows: DataFrame, keys: Sequence[str], window_cols: dict[str, Column]
    ) -> DataFrame:
        """Add ``window_cols``, which must be partitioned by ``keys`` and ordered by ``_order``.

        Without the explicit repartition, Spark would evaluate the order and window inputs first
        and shuffle them along with the columns they are derived from.
        """
        shuffled_df = rows.drop("_order").repartition(self.tasks, *keys)
        return (
            shuffled_df.withColumn("_order", self.order)
            .withColumns(window_cols)
            .drop("_order")
        )

    def _carried(
        self,
        sliced_df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        inclusive: bool,
    ) -> DataFrame:
        """Compute each slice's carry-in: the part of each aggregate shared by all of its rows."""
        slice_aggregates = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = []
        for name, agg in aggregates.items():
            value = agg.aggregate(col(name)).over(preceding_slices)
            if inclusive:
                value = agg.combine(value, when(_is_tied_slice(), col(name)))
            carry_cols.append(value.alias(f"_carried_{name}"))
        return slice_aggregates.select(*self.keys, "_slice", *carry_cols)

    def _sliced(self) -> DataFrame:
        """Add ``_order``, ``_is_split`` and ``_slice`` to the rows. Unsplit keys get slice 0."""
        with_order_df = self.rows.withColumn("_order", self.order)
        df = join_null_safe(with_order_df, broadcast(self.cuts), self.keys, "left")
        # Binary search for the number of cuts below the row's order value. One projection per
        # step keeps it in generated code, which reads the broadcast array without copying it.
        df = df.withColumn("_below", lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            step = 2**power
            search_step_sql = (
                f"if(get(_cuts, _below + {step - 1}) < _order, _below + {step}, _below)"
            )
            df = df.withColumn("_below", expr(search_step_sql))
        slice_id = expr("""CASE
                WHEN _cuts IS NOT NULL AND _order IS NULL THEN -1
                WHEN get(_cuts, _below) = _order THEN 2 * _below + 1
                ELSE 2 * _below
            END""")
        is_split = isnotnull("_cuts")
        return df.select(
            *with_order_df.columns,
            is_split.alias("_is_split"),
            slice_id.alias("_slice"),
        )


def _choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, adjusted if tasks would get too few or too many rows.

    Sort cost depends on row count, whereas AQE would size partitions by compressed bytes.
    """
    capped_tasks = min(
        get_shuffle_partitions(spark), 2 + row_count // _MIN_ROWS_PER_TASK
    )
    return max(capped_tasks, row_count // _MOST_ROWS_PER_TASK)


def _get_split_threshold_and_slice_rows(
    spark: SparkSession, row_count: int, tasks: int
) -> tuple[int, int]:
    """Return the per-key row count above which splitting starts, and the target rows per slice."""
    if configured_rows := spark.conf.get(SLICE_ROWS_SETTING, None):
        split_threshold = slice_rows = int(configured_rows)
    else:
        split_threshold = max(row_count // tasks, _MIN_ROWS_TO_SPLIT)
        slice_rows = split_threshold // _SLICES_PER_TASK
    return split_threshold, max(slice_rows, row_count // MAX_CUTS)


def _ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_order")


def _is_tied_slice() -> Column:
    return expr("_slice % 2 != 0")
