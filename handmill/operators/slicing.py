"""Range-partition groups that are too large for one task into contiguous slices."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession

from handmill.functions.columns import flag, is_in, literal, only_if, struct_of
from handmill.session import get_shuffle_partitions

# Minimum planned slice size, since each slice adds overhead when results are combined.
MIN_SLICE_ROWS_SETTING = "spark.handmill.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000

# Approximate maximum rows per task. The task count scales with the input to stay within it.
TASK_ROWS_SETTING = "spark.handmill.rowsPerTask"
_DEFAULT_TASK_ROWS = 200_000

# Multiple slices per task reduce the imbalance from hash-partitioning slices across tasks.
_SLICES_PER_TASK = 8
_MAX_SLICES = 30_000
_SAMPLES_PER_SLICE = 30


@dataclass(frozen=True)
class Slicing:
    """Fixed slice boundaries for the skewed groups of a DataFrame.

    A row's sort key is its group hash followed by its sort columns, and its slice id is the number
    of boundaries at or before that key. Slice ids therefore increase with the sort order. Rows that
    tie on the first sort column either share one slice or occupy slices with no other rows.
    """

    # SQL expressions for whether a row's group is split, and for its sort key.
    is_cut: str
    place: str
    place_type: str
    # Boundary sort keys as JSON, in ascending order.
    cuts: Sequence[str]

    def number_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice id, which is 0 in unsplit groups.

        The binary search is unrolled into one column per result bit to stay within codegen. Each
        step embeds only the boundaries it can reach, so each boundary appears once in the plan.
        """
        exprs = [
            f"cast({only_if(self.is_cut, self.place)} AS {self.place_type}) AS _place"
        ]
        index = "0"
        for bit in reversed(range(len(self.cuts).bit_length())):
            bounds_json = literal(f"[{','.join(self.cuts[2**bit - 1 :: 2 * 2**bit])}]")
            bound = (
                f"get(from_json({bounds_json}, 'array<{self.place_type}>'), {index})"
            )
            exprs.append(
                f"2 * {index} + {flag(f'{bound} <= _place')} AS _from_bit_{bit}"
            )
            index = f"_from_bit_{bit}"
        return df.selectExpr("*", *exprs).selectExpr(
            *df.columns, f"{index} AS {output_col}"
        )


def plan_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> Slicing | None:
    """Return boundaries for groups with at least one task's share of `df`, or None if none has."""
    return plan_scan(df, group_by, order_by)[0]


def plan_scan(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[Slicing | None, int | None]:
    """Return the `plan_slices` boundaries and the number of sort tasks (None lets Spark decide).

    Row counts and boundaries are estimated from a single-pass sample of the group and sort columns.
    The boundaries are embedded as literals, so slice assignment is deterministic across task
    retries. A poor sample can make slices uneven but never affects correctness. The amount of data
    sorted and collected is bounded by the number of slices, not by the number of rows.
    """
    spark = df.sparkSession
    group_hash = f"xxhash64({', '.join(group_by)})" if group_by else "0L"
    sort_key = struct_of(
        [f"{group_hash} AS _group", order_by[0], "0 AS _side", *order_by[1:]]
    )
    fraction = min(_SAMPLES_PER_SLICE / rows_per_slice(spark, 0), 1.0)
    sample = (
        df.selectExpr(f"{sort_key} AS place")
        .select("place.*")
        .sample(fraction, 0)
        .cache()
    )
    try:
        bounds, num_tasks = _plan_from_sample(
            sample, fraction, order_by[0], is_grouped=bool(group_by)
        )
    finally:
        sample.unpersist()
    if not bounds or not bounds.groups:
        return None, num_tasks
    key_type = sample.schema.simpleString()
    return (
        Slicing(is_in(group_hash, bounds.groups), sort_key, key_type, bounds.places),
        num_tasks,
    )


def rows_per_slice(
    spark: SparkSession, row_count: int, num_tasks: int | None = None
) -> int:
    """Return the target slice size for skewed groups, giving at most `_MAX_SLICES` slices."""
    num_slices = min(
        _SLICES_PER_TASK * (num_tasks or get_shuffle_partitions(spark)), _MAX_SLICES
    )
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    return max(row_count // num_slices + 1, min_rows)


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def choose_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return an explicit task count, or None if one task per core is enough.

    AQE coalesces partitions by compressed size, down to about one per core. But sparse rows take
    many times that size in memory, and every sort in a scan holds its own copy.
    """
    required_tasks = ceil(row_count / rows_per_task(spark))
    if required_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_tasks, get_shuffle_partitions(spark))


def _plan_from_sample(
    sample: DataFrame, fraction: float, first_sort_col: str, is_grouped: bool
) -> tuple[Row | None, int | None]:
    sizes = sample.groupBy("_group").count()
    sample_size, max_size = sizes.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    spark = sample.sparkSession
    row_count = int(sample_size / fraction)
    num_tasks = choose_task_count(spark, row_count)
    samples_per_slice = round(fraction * rows_per_slice(spark, row_count, num_tasks))
    if not is_grouped:
        # Without groups, slices are the only source of parallelism, so split even a small table.
        samples_per_slice = min(
            samples_per_slice, sample_size // (2 * _SLICES_PER_TASK) + 1
        )
    if max_size < samples_per_slice * _SLICES_PER_TASK:
        return None, num_tasks
    stride = min(_SAMPLES_PER_SLICE, samples_per_slice)
    return (
        _choose_cuts(
            sample.sample(stride / samples_per_slice, 1), first_sort_col, stride
        ),
        num_tasks,
    )


def _choose_cuts(sample: DataFrame, first_sort_col: str, stride: int) -> Row:
    """Select every `stride`-th sampled row of each large group as a slice boundary.

    A boundary with side -1 sorts before all rows that tie with it. If the tied rows alone exceed a
    slice, the boundary splits them (side 0), and boundaries on sides -1 and 1 isolate them.
    """
    ranked_df = sample.selectExpr(
        "* EXCEPT (_side)",
        f"row_number() OVER (PARTITION BY _group ORDER BY {', '.join(sample.columns)}) AS _rank",
        "count(*) OVER (PARTITION BY _group) AS _sampled",
        f"count(*) OVER (PARTITION BY _group, {first_sort_col}) AS _tied",
    )
    return (
        ranked_df.where(
            f"_sampled >= {stride * _SLICES_PER_TASK} AND _rank % {stride} = 0"
        )
        .selectExpr(
            "*", f"explode(if(_tied > {stride}, array(-1, 0, 1), array(-1))) AS _side"
        )
        .selectExpr(f"sort_array(collect_list({struct_of(sample.columns)})) AS cuts")
        .selectExpr(
            "transform(cuts, cut -> to_json(cut)) AS places",
            "array_distinct(cuts._group) AS groups",
        )
        .first()
    )
