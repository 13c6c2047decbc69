"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. :func:`scan_groups` range-partitions hot groups into
slices, evaluates the window on the slices in parallel, and propagates one partial aggregate per slice across
slice boundaries. The result matches the standard window, at the cost of an extra read of the hot groups.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.functions.ordering import as_column, sort_key
from landfall.operators.latest import latest_by
from landfall.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    fits_broadcast,
    is_small,
    null_safe_join,
    sample_for_slicing,
)
from landfall.sources.storage import materialize

type Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per slice.

    Attributes:
        within: evaluates the function over an ordered window of rows.
        digest: computes the partial aggregate that other slices need, given aggregate functions that
            select a value from the slice's first and last rows.
        carry: computes the value carried into a slice, given the partial aggregates and an ordered window
            over the group's slices.
        combine: merges ``within`` and ``carry`` into the final value; ``carry`` is null in unsplit groups.
    """

    within: Callable[[WindowSpec], Column]
    digest: Callable[[Aggregate, Aggregate], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> Scan:
    """Return a scan for the 1-based row number within the group, as a ``bigint``."""
    return running_sum(lit(1))


def group_size() -> Scan:
    """Return a scan for the number of rows in the group."""
    return Scan(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        digest=lambda first, last: count("*"),
        carry=lambda sizes, slice_window: F.sum(sizes).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda local_count, total_count: coalesce(total_count, local_count),
    )


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of ``value`` through the current row; 0 until the first non-null value."""
    return Scan(
        within=lambda window: zeroifnull(
            F.sum(value).over(_frame_through_current_row(window))
        ),
        digest=lambda first, last: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            _frame_before_current_row(slice_window)
        ),
        combine=lambda local_sum, preceding_sum: local_sum + zeroifnull(preceding_sum),
    )


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum non-null ``value`` through the current row."""
    return _running_extreme(as_column(value), F.max, greatest)


def running_min(value: Column | str) -> Scan:
    """Return a scan for the minimum non-null ``value`` through the current row."""
    return _running_extreme(as_column(value), F.min, least)


def previous_row(*columns: Column | str) -> Scan:
    """Return a scan for a struct of the previous row's ``columns``; null only for the group's first row."""
    values = struct(*columns)
    return Scan(
        within=lambda window: lag(values).over(window),
        digest=lambda first, last: last(values),
        carry=lambda last_values, slice_window: lag(last_values).over(slice_window),
        combine=coalesce,
    )


def next_row(*columns: Column | str) -> Scan:
    """Return a scan for a struct of the next row's ``columns``; null only for the group's last row."""
    values = struct(*columns)
    return Scan(
        within=lambda window: lead(values).over(window),
        digest=lambda first, last: first(values),
        carry=lambda first_values, slice_window: lead(first_values).over(slice_window),
        combine=coalesce,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: Mapping[str, Scan],
    *,
    descending: bool = False,
    of_ties_keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Add one column per entry of ``scans``, computed over a window partitioned by ``keys`` and sorted by ``order``.

    Unless ``df`` is small, it is also sampled to detect hot groups, so materialize it first if it is
    expensive to compute.

    Args:
        order: sort expressions without a direction; nulls sort lowest. Tied rows stay in the same slice, so
            end with a unique tiebreaker unless ``of_ties_keep`` is given.
        of_ties_keep: deduplicate rows that tie on ``order`` before scanning, keeping the row with the
            greatest values in these columns.
    """
    order_columns = {
        f"_order{index}": as_column(column) for index, column in enumerate(order)
    }
    spec = _GroupSpec(list(keys), list(order_columns), descending, of_ties_keep)
    splits = (
        None
        if is_small(df)
        else _compute_split_points(
            sample_for_slicing(df).withColumns(order_columns), spec
        )
    )
    df = df.withColumns(order_columns)
    if splits is None:
        return _scan_whole_groups(df, spec, scans).drop(*order_columns)
    return _scan_slices(df, spec, scans, splits).drop(*order_columns)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    scans: Mapping[str, Scan],
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Add running aggregates over the matching ``history`` to each row of ``df``, as of its ``time_column``.

    Both sides are unioned into one timeline per key and scanned, which avoids joining each row to every
    entry in its history. They must share only ``keys`` and ``time_column``, and ``scans`` must read plain
    columns of ``history``. Null keys and times never match.
    """
    valid_history = history.dropna(subset=[*keys, time_column])
    timeline = _to_timeline(df, True).unionByName(
        _to_timeline(valid_history, False), allowMissingColumns=True
    )
    is_left = col("_is_row")
    order = [time_column, ~is_left if strictly_before else is_left, "_spread"]
    return (
        scan_groups(timeline, keys, order, scans)
        .filter(is_left)
        .select(*df.columns, *scans)
    )


def _to_timeline(df: DataFrame, is_left: bool) -> DataFrame:
    """Tag the join side and add a ``_spread`` salt so that rows with the same key and time can span slices."""
    return df.withColumns({"_is_row": lit(is_left), "_spread": xxhash64(*df.columns)})


def _running_extreme(
    value: Column, agg_fn: Aggregate, combine_fn: Callable[[Column, Column], Column]
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(_frame_through_current_row(window)),
        digest=lambda first, last: agg_fn(value),
        carry=lambda partials, slice_window: agg_fn(partials).over(
            _frame_before_current_row(slice_window)
        ),
        combine=combine_fn,
    )


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _GroupSpec:
    """Grouping, ordering and deduplication settings for a scan."""

    keys: list[str]
    order: list[str]
    descending: bool
    of_ties_keep: Sequence[Column | str]

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *map(desc if self.descending else asc, self.order)
        )

    def without_ties(self, df: DataFrame) -> DataFrame:
        return (
            latest_by(df, [*self.keys, *self.order], self.of_ties_keep)
            if self.of_ties_keep
            else df
        )

    def first(self, value: Column) -> Column:
        return (max_by if self.descending else min_by)(value, sort_key(self.order))

    def last(self, value: Column) -> Column:
        return (min_by if self.descending else max_by)(value, sort_key(self.order))


@dataclass(frozen=True)
class _SplitPoints:
    """The range boundaries that split hot groups into slices.

    Attributes:
        points: each hot group's keys and sorted split points (``_cuts``), at most ``MAX_SLICES`` in total.
        is_hot: a predicate on the keys alone, so that Spark can push it down to the scan.
        most_per_group: the maximum number of split points in any group.
        has_hot_ties: whether rows sharing a single sort key would fill a slice.
    """

    points: DataFrame
    is_hot: Column
    most_per_group: int
    has_hot_ties: bool


def _compute_split_points(sample: DataFrame, spec: _GroupSpec) -> _SplitPoints | None:
    """Choose split points from a sample and materialize them, since every pass and retry must see the same ones."""
    candidates = sample.select(*spec.keys, sort_key(spec.order).alias("_cut"))
    ranked = candidates.withColumn(
        "_rank", row_number().over(Window.partitionBy(*spec.keys).orderBy("_cut"))
    )
    # The choice of split points doesn't affect the result; the limit only bounds the broadcast size.
    selected = ranked.filter(col("_rank") % SAMPLES_PER_SLICE == 0).limit(MAX_SLICES)
    points = materialize(
        selected.groupBy(*spec.keys).agg(
            sort_array(collect_list("_cut")).alias("_cuts")
        )
    )

    key_hash = xxhash64(*spec.keys)
    split_counts = array_size("_cuts"), array_size(array_distinct("_cuts"))
    pushdown_keys = [
        key for key, dtype in points.dtypes if dtype in ("string", "int", "bigint")
    ]
    hot_groups = points.select(key_hash, *split_counts, *pushdown_keys).collect()
    if not hot_groups:
        return None
    hashes, n_splits, n_distinct_splits, *key_values = zip(*hot_groups)
    # The hash selects the exact groups; the per-key filters enable Parquet data skipping.
    is_hot = key_hash.isin(*hashes)
    for key, values in zip(pushdown_keys, key_values):
        is_hot &= col(key).isin(list(set(values) - {None})) | (
            isnull(key) & lit(None in values)
        )
    return _SplitPoints(
        points, is_hot, max(n_splits), has_hot_ties=n_splits != n_distinct_splits
    )


def _scan_whole_groups(
    df: DataFrame, spec: _GroupSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    if spec.of_ties_keep:
        # Repartition by the group keys to avoid a second shuffle between deduplication and the window.
        df = spec.without_ties(df.repartition(*spec.keys))
    window = spec.window()
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_slices(
    df: DataFrame, spec: _GroupSpec, scans: Mapping[str, Scan], splits: _SplitPoints
) -> DataFrame:
    hot_rows = _with_slice_id(spec.without_ties(df.filter(splits.is_hot)), spec, splits)
    carries = materialize(_compute_slice_carries(hot_rows, spec, scans))
    # Check the size before broadcasting: there are few carry rows, but each is as wide as the scanned values.
    if fits_broadcast(carries):
        carries = broadcast(carries)
    if splits.has_hot_ties:
        df = spec.without_ties(df)
    slice_spec = replace(spec, keys=[*spec.keys, "_slice"])
    scanned = _scan_whole_groups(_with_slice_id(df, spec, splits), slice_spec, scans)
    return (
        null_safe_join(scanned, carries, slice_spec.keys, "left")
        .withColumns(
            {
                name: scan.combine(col(name), col("_carry")[name])
                for name, scan in scans.items()
            }
        )
        .drop("_slice", "_carry")
    )


def _with_slice_id(df: DataFrame, spec: _GroupSpec, splits: _SplitPoints) -> DataFrame:
    """Add ``_slice``, the number of the group's split points at or below the row's sort key; null in unsplit groups.

    The binary search is unrolled into plain projections to stay within whole-stage codegen. Its result passes
    through ``explode`` as an optimization barrier; otherwise the optimizer would inline every step into the next.
    """
    slice_id = col("_slice")
    with_splits = null_safe_join(df, broadcast(splits.points), spec.keys, "left")
    sliced = with_splits.withColumns(
        {"_key": sort_key(spec.order), "_slice": when(isnotnull("_cuts"), 0)}
    )
    for power in reversed(range(splits.most_per_group.bit_length())):
        step = 1 << power
        should_advance = get("_cuts", slice_id + (step - 1)) <= col("_key")
        sliced = sliced.withColumn(
            "_slice", when(should_advance, slice_id + step).otherwise(slice_id)
        )
    return sliced.drop("_key", "_cuts").withColumn("_slice", explode(array(slice_id)))


def _compute_slice_carries(
    hot_rows: DataFrame, spec: _GroupSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute the values carried into each slice from the rest of its group; at most ``2 * MAX_SLICES`` rows."""
    partials = hot_rows.groupBy(*spec.keys, "_slice").agg(
        *[
            scan.digest(spec.first, spec.last).alias(name)
            for name, scan in scans.items()
        ]
    )
    slice_window = replace(spec, order=["_slice"]).window()
    carry = struct(
        *[
            scan.carry(col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
    )
    return partials.select(*spec.keys, "_slice", carry.alias("_carry"))
