"""Skew-tolerant window functions for groups of any size.

Spark processes each window partition in one task, so a client with a third of all events would
create a straggler. `OrderedScan` splits skewed groups into contiguous slices, evaluates window
functions within each slice, and adjusts the results using one summary row per slice. The output
matches that of plain windows, the data is shuffled once regardless of the number of steps, and
without skew the plan uses only plain windows. Task count, not task size, grows with the input.

The input is read once for planning and once for the result. If groups are split, it is read a third
time for their summaries, regardless of the number of steps. Only the result reads every column.

    scan = OrderedScan.over(events, ["capture_id"], ["timestamp_ms", "event_id"])
    scan.add(previous_ms=lag("timestamp_ms"), chips=running_sum("bet_chip")).rows
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from handmill.functions.columns import named_exprs, struct_of
from handmill.operators.slicing import Slicing, plan_scan
from handmill.storage.scratch import materialize

_SLICE = "_slice"


class Frame(Enum):
    """Window frame of a running aggregate. Ties are rows equal on the first sort column."""

    UP_TO_ROW = "ORDER BY {forward} ROWS UNBOUNDED PRECEDING"
    BEFORE_ROW = "ORDER BY {forward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Look-ahead frames reverse the sort, as frames ending at UNBOUNDED FOLLOWING are quadratic.
    FROM_ROW = "ORDER BY {backward} ROWS UNBOUNDED PRECEDING"
    AFTER_ROW = "ORDER BY {backward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    THROUGH_TIES = "ORDER BY {head} RANGE UNBOUNDED PRECEDING"
    BEFORE_TIES = "ORDER BY {head} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    WHOLE_GROUP = ""


# Maps a row-level frame to the slice-level frame that covers its rows in other slices.
_FRAME_OVER_SLICES = {
    Frame.UP_TO_ROW: Frame.BEFORE_ROW,
    Frame.FROM_ROW: Frame.AFTER_ROW,
}


@dataclass(frozen=True)
class _Window:
    partition_by: Sequence[str]
    order_by: Sequence[str]

    def over(self, frame: Frame | None = None) -> str:
        partition = (
            f"PARTITION BY {', '.join(self.partition_by)} " if self.partition_by else ""
        )
        order = ("ORDER BY {forward}" if frame is None else frame.value).format(
            forward=", ".join(self.order_by),
            backward=", ".join(f"{column} DESC" for column in self.order_by),
            head=self.order_by[0],
        )
        return f"OVER ({partition}{order})"


class WindowStep(Protocol):
    """A window function that can be computed from per-slice partial results."""

    def summary(self, window: _Window) -> str:
        """Return the aggregate SQL that summarises one slice for use by the others."""

    def carry(self, summary: str, slice_window: _Window) -> str:
        """Return the window SQL over summaries for the value carried in from other slices."""

    def result(self, carry: str, window: _Window) -> str:
        """Return the window SQL over a slice's rows, given its carry (null in unsplit groups)."""


@dataclass(frozen=True)
class _LagLead:
    value: str
    ahead: bool

    @property
    def _function(self) -> str:
        return "lead" if self.ahead else "lag"

    def summary(self, window: _Window) -> str:
        if self.value == window.order_by[0] and not self.ahead:
            # Equivalent to the max_by below, but avoids a sort.
            return f"max({self.value})"
        return f"{'min_by' if self.ahead else 'max_by'}({self.value}, {struct_of(window.order_by)})"

    def carry(self, summary: str, slice_window: _Window) -> str:
        return f"{self._function}({summary}) {slice_window.over()}"

    def result(self, carry: str, window: _Window) -> str:
        return f"{self._function}({self.value}, 1, {carry}) {window.over()}"


@dataclass(frozen=True)
class _Sum:
    value: str
    frame: Frame

    def summary(self, window: _Window) -> str:
        return f"coalesce(sum({self.value}), 0)"

    def carry(self, summary: str, slice_window: _Window) -> str:
        total = f"sum({summary}) {slice_window.over(_FRAME_OVER_SLICES.get(self.frame, self.frame))}"
        includes_current_slice = self.frame in (Frame.THROUGH_TIES, Frame.WHOLE_GROUP)
        return f"{total} - {summary}" if includes_current_slice else total

    def result(self, carry: str, window: _Window) -> str:
        return f"coalesce(sum({self.value}) {window.over(self.frame)}, 0) + coalesce({carry}, 0)"


@dataclass(frozen=True)
class _MinMax:
    function: str
    value: str
    frame: Frame

    def __post_init__(self):
        if self.frame is Frame.THROUGH_TIES:
            raise ValueError("only sums can run through ties")

    def summary(self, window: _Window) -> str:
        return f"{self.function}({self.value})"

    def carry(self, summary: str, slice_window: _Window) -> str:
        frame = _FRAME_OVER_SLICES.get(self.frame, self.frame)
        return f"{self.function}({summary}) {slice_window.over(frame)}"

    def result(self, carry: str, window: _Window) -> str:
        merge_func = "greatest" if self.function == "max" else "least"
        return (
            f"{merge_func}({self.summary(window)} {window.over(self.frame)}, {carry})"
        )


def lag(value: str) -> WindowStep:
    """Return the previous row's value, or null on the first row of a group."""
    return _LagLead(value, ahead=False)


def lead(value: str) -> WindowStep:
    """Return the next row's value, or null on the last row of a group."""
    return _LagLead(value, ahead=True)


def position() -> WindowStep:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return _Sum("1", Frame.UP_TO_ROW)


def running_sum(value: str, frame: Frame = Frame.UP_TO_ROW) -> WindowStep:
    """Return the sum over the frame, or 0 if it has no non-null values."""
    return _Sum(value, frame)


def running_max(value: str, frame: Frame = Frame.UP_TO_ROW) -> WindowStep:
    """Return the maximum non-null value in the frame."""
    return _MinMax("max", value, frame)


def running_min(value: str, frame: Frame = Frame.UP_TO_ROW) -> WindowStep:
    """Return the minimum non-null value in the frame."""
    return _MinMax("min", value, frame)


def group_sum(value: str) -> WindowStep:
    """Return the sum over the whole group on every row."""
    return running_sum(value, Frame.WHOLE_GROUP)


def group_max(value: str) -> WindowStep:
    """Return the group's maximum non-null value on every row."""
    return running_max(value, Frame.WHOLE_GROUP)


def group_min(value: str) -> WindowStep:
    """Return the group's minimum non-null value on every row."""
    return running_min(value, Frame.WHOLE_GROUP)


@dataclass(frozen=True)
class _RowStage:
    """A row-level projection or filter."""

    expressions: dict[str, str]
    condition: str = "true"

    def apply(self, df: DataFrame) -> DataFrame:
        if self.expressions:
            return df.select("*", *named_exprs(**self.expressions))
        return df.where(self.condition)


@dataclass(frozen=True)
class _WindowStage:
    """Steps that share a window specification."""

    steps: dict[str, WindowStep]
    window: _Window

    def carries(self, skewed_df: DataFrame) -> DataFrame:
        """Return every step's carry, with one row per slice of each multi-slice group.

        The result is materialized, so Spark broadcasts it only if its actual size is small.
        """
        keys = self.window.partition_by
        summary_df = skewed_df.groupBy(*keys).agg(
            *named_exprs(_head=f"min({self.window.order_by[0]})"),
            *named_exprs(
                **{name: step.summary(self.window) for name, step in self.steps.items()}
            ),
        )
        slice_window = _Window(
            [key for key in keys if key != _SLICE], ["_head", _SLICE]
        )
        carry_df = summary_df.selectExpr(
            *(f"{key} AS _of_{key}" for key in keys),
            *(
                f"{step.carry(name, slice_window)} AS _carry_{name}"
                for name, step in self.steps.items()
            ),
            f"count(*) {slice_window.over(Frame.WHOLE_GROUP)} AS slices",
        )
        return materialize(carry_df.where("slices > 1").drop("slices"))

    def apply(self, df: DataFrame, carry_df: DataFrame | None = None) -> DataFrame:
        if carry_df is None:
            exprs = {
                name: step.result("NULL", self.window)
                for name, step in self.steps.items()
            }
            return df.select("*", *named_exprs(**exprs))
        join_condition = " AND ".join(
            f"{key} <=> _of_{key}" for key in self.window.partition_by
        )
        adjusted_exprs = {
            name: step.result(f"_carry_{name}", self.window)
            for name, step in self.steps.items()
        }
        joined_df = df.join(carry_df, expr(join_condition), "left")
        return joined_df.select("*", *named_exprs(**adjusted_exprs)).drop(
            *carry_df.columns
        )


@dataclass(frozen=True)
class OrderedScan:
    """Immutable builder that adds window columns to grouped, ordered rows."""

    _source: DataFrame
    _group_by: tuple[str, ...]
    _order_by: tuple[str, ...]
    _slicing: Slicing | None
    _tasks: int | None
    _stages: tuple[_RowStage | _WindowStage, ...] = ()

    @classmethod
    def over(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedScan":
        """Create a scan. `order_by` must be unique within a group; `group_by` may be empty.

        The input is read more than once, so `materialize` it unless it is already stored or cheap
        to recompute. With an empty `group_by`, Spark warns about an unpartitioned window; that
        window contains only one summary row per slice.
        """
        return cls(
            df, tuple(group_by), tuple(order_by), *plan_scan(df, group_by, order_by)
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._result.drop(_SLICE) if self._slicing else self._result

    def derive(self, **expressions: str) -> "OrderedScan":
        """Add columns computed from row-level expressions."""
        return self._then(_RowStage(expressions))

    def where(self, condition: str) -> "OrderedScan":
        """Filter rows by the condition. Later steps see only the matching rows."""
        return self._then(_RowStage({}, condition))

    def add(self, *, within: Sequence[str] = (), **steps: WindowStep) -> "OrderedScan":
        """Add one column per step. `within` lists additional window partition columns."""
        order_by = [column for column in self._order_by if column not in within]
        return self._then(
            _WindowStage(steps, _Window([*self._task_key, *within], order_by))
        )

    def listed(
        self, value: str, output_col: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per group, with its values collected into an array in sort order.

        Slices are sorted separately, but the final array must fit in a single row.
        """

        def collect_sorted(sort_cols: Sequence[str], item: str) -> str:
            return f"sort_array(collect_list({struct_of([*sort_cols, f'{item} AS item'])})).item"

        arrays_df = self._result.groupBy(*self._task_key, *within).agg(
            *named_exprs(**{output_col: collect_sorted(self._order_by, value)})
        )
        if not self._slicing:
            return arrays_df
        return arrays_df.groupBy(*self._group_by, *within).agg(
            *named_exprs(
                **{output_col: f"flatten({collect_sorted([_SLICE], output_col)})"}
            )
        )

    def _then(self, stage: _RowStage | _WindowStage) -> "OrderedScan":
        return replace(self, _stages=(*self._stages, stage))

    @property
    def _task_key(self) -> tuple[str, ...]:
        return (*self._group_by, _SLICE) if self._slicing else self._group_by

    def _shuffled(self, df: DataFrame) -> DataFrame:
        if self._tasks:
            return df.repartition(self._tasks, *self._task_key)
        return df.repartition(*self._task_key)

    @cached_property
    def _result(self) -> DataFrame:
        if not self._slicing:
            df = self._shuffled(self._source) if self._group_by else self._source
            for stage in self._stages:
                df = stage.apply(df)
            return df

        sliced_df = self._slicing.number_slices(self._source, _SLICE)
        df = self._shuffled(sliced_df)
        skewed_df = self._cut_rows(sliced_df)
        is_shuffled = False
        for stage in self._stages:
            if isinstance(stage, _RowStage):
                df = stage.apply(df)
                skewed_df = stage.apply(skewed_df)
                continue
            carry_df = stage.carries(skewed_df)
            if not is_shuffled:
                skewed_df = self._shuffled(skewed_df)
                is_shuffled = True
            df = stage.apply(df, carry_df)
            skewed_df = stage.apply(skewed_df, carry_df)
        return df

    def _cut_rows(self, sliced_df: DataFrame) -> DataFrame:
        """Return the rows of split groups, materialized if multiple stages aggregate them."""
        skewed_df = sliced_df.where(self._slicing.is_cut)
        if sum(isinstance(stage, _WindowStage) for stage in self._stages) < 2:
            return skewed_df
        # Prune columns that no stage's SQL references.
        all_sql = repr(self._stages).lower()
        return materialize(
            skewed_df.select(*(c for c in skewed_df.columns if c.lower() in all_sql))
        )
