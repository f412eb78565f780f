"""Valid-time interval operators.

Every history table holds rows ``(entity, ..., start, end)`` with both ends inclusive.
The operators here look at the neighbours of a row in the per-entity order
``(start, *rest)``: the previous row, the next row, or running aggregates.

Skew. A single entity may own a large share of all rows (a shared placeholder
record, say). A window ``PARTITION BY entity`` would put that whole history in one
task. Every operator therefore works in two levels:

1. inside groups ``(entity, start)`` - rows sharing one start day, normally one or two;
2. across the distinct start days of an entity - at most one row per calendar day,
   a bound set by the calendar rather than by the data volume.

The two levels are brought together again on ``(entity, start)``, so no task ever holds more than
the rows of one (entity, day) plus the day list of one entity.

This takes several shuffles. Where no entity has many rows (see :func:`large_entities`), ``whole`` brings each
history to one task instead, which needs a single one for all steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrspan.functions.dates import OPEN_END

_UNB = Window.unboundedPreceding


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def _names(entity: str | Sequence[str]) -> list[str]:
    """An entity may be told apart by several columns."""
    return [entity] if isinstance(entity, str) else [*entity]


#: An entity with more rows than this is taken apart by days.
MANY_ROWS = 100_000


def large_entities(df: DataFrame, entity: str, rows: int = MANY_ROWS) -> list:
    """The entities with more than ``rows`` rows, except any that hold less than a thousandth of the table: its share of
    the work is no burden to one task. At most a thousand are returned."""
    frequent = df.stat.freqItems([entity], 0.001).first()[0]
    counts = df.where(F.col(entity).isin([value for value in frequent if value is not None])).groupBy(entity).count()
    return sorted(row[0] for row in counts.where(F.col("count") > rows).collect())


# --------------------------------------------------------------------------- neighbours


def with_next_start(
    df: DataFrame, keys: Sequence[str], start: str, rest: Sequence[str], out: str = "_next_start", then: Callable[[DataFrame], DataFrame] | None = None,
    whole: bool = False,
) -> DataFrame:
    """Add ``out``: the start of the next row in the order ``(start, *rest)`` within ``keys``.

    Null for the last row. Rows tied on ``(start, *rest)`` are ordered arbitrarily but
    consistently, which only matters for rows that are fully equal.

    The last row of each day finds the next day among its like, one per day; the others start on the day of their next row.
    ``then`` is applied to both parts: a join by ``keys`` there needs no further shuffle of the first."""
    keys = list(keys)
    if whole:
        x = df.dropna(subset=[*keys, start]).withColumn(out, F.lead(start).over(Window.partitionBy(*keys).orderBy(start, *rest)))
        return then(x) if then else x
    w_day = Window.partitionBy(*keys, start).orderBy(*rest)
    x = df.dropna(subset=[*keys, start]).withColumn("_last_of_day", F.lead(F.lit(1)).over(w_day).isNull())
    last = x.filter("_last_of_day").withColumn(out, F.lead(start).over(Window.partitionBy(*keys).orderBy(start)))
    parts = [last, x.filter("NOT _last_of_day").withColumn(out, F.col(start))]
    last, others = (then(part) if then else part for part in parts)
    return last.unionByName(others).drop("_last_of_day")


def with_previous(
    df: DataFrame, keys: Sequence[str], start: str, rest: Sequence[str], cols: Sequence[str], prefix: str = "_prev_", whole: bool = False
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the value of the previous row in the
    order ``(start, *rest)`` within ``keys`` (null for the first row), plus ``_has_prev``.

    ``rest`` must make the order total for rows that differ in ``cols``."""
    keys, rest, cols = list(keys), list(rest), list(cols)
    w_day = Window.partitionBy(*keys, start).orderBy(*rest)
    if whole:
        w = Window.partitionBy(*keys).orderBy(start, *rest)
        previous = [F.lag(c).over(w).alias(prefix + c) for c in cols]
        return df.dropna(subset=[*keys, start]).select("*", *previous, F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"))
    order_fields = rest + [c for c in cols if c not in rest]
    last_of_day = (
        df.groupBy(*keys, start)
        .agg(F.max(F.struct(*order_fields)).alias("_day_last"))
        .withColumn("_prev_day_last", F.lag("_day_last").over(Window.partitionBy(*keys).orderBy(start)))
        .drop("_day_last")
    )
    x = df.withColumn("_first_of_day", F.lag(F.lit(1)).over(w_day).isNull())
    for c in cols:
        x = x.withColumn("_lag_" + c, F.lag(c).over(w_day))
    x = x.join(last_of_day, [*keys, start], "inner")
    for c in cols:
        x = x.withColumn(
            prefix + c,
            F.when(F.col("_first_of_day"), F.col("_prev_day_last")[c]).otherwise(F.col("_lag_" + c)),
        )
    x = x.withColumn(
        "_has_prev", ~F.col("_first_of_day") | F.col("_prev_day_last").isNotNull()
    )
    return x.drop("_first_of_day", "_prev_day_last", *["_lag_" + c for c in cols])


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    rest: Sequence[str],
    value: str | Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    whole: bool = False,
) -> DataFrame:
    """Add ``out``: running ``sum`` or ``max`` of ``value`` over the rows before (and with
    ``inclusive``, including) each row in the order ``(start, *rest)`` within ``keys``.

    An exclusive running aggregate is null for the first row."""
    keys, rest = list(keys), list(rest)
    agg = {"sum": F.sum, "max": F.max}[how]
    x = df.withColumn("_v", _c(value))
    frame_end = Window.currentRow if inclusive else -1
    if whole:
        w = Window.partitionBy(*keys).orderBy(start, *rest).rowsBetween(_UNB, frame_end)
        return x.dropna(subset=[*keys, start]).withColumn(out, agg("_v").over(w)).drop("_v")
    w_day = Window.partitionBy(*keys, start).orderBy(*rest).rowsBetween(_UNB, frame_end)
    days = (
        x.groupBy(*keys, start)
        .agg(agg("_v").alias("_day_total"))
        .withColumn(
            "_before_day",
            agg("_day_total").over(Window.partitionBy(*keys).orderBy(start).rowsBetween(_UNB, -1)),
        )
        .drop("_day_total")
    )
    x = x.withColumn("_in_day", agg("_v").over(w_day)).join(days, [*keys, start], "inner")
    if how == "sum":
        res = F.coalesce(F.col("_before_day"), F.lit(0)) + F.coalesce(F.col("_in_day"), F.lit(0))
        if not inclusive:
            res = F.when(F.col("_before_day").isNull() & F.col("_in_day").isNull(), F.lit(None)).otherwise(res)
    else:
        res = F.greatest(F.col("_before_day"), F.col("_in_day"))
    return x.withColumn(out, res).drop("_v", "_in_day", "_before_day")


# --------------------------------------------------------------------------- repairs


def drop_zero_length(df: DataFrame, start: str = "from_date", end: str = "to_date") -> DataFrame:
    """Remove rows whose interval starts and ends on the same day (rows with nulls stay)."""
    return df.filter(F.coalesce(F.col(start) != F.col(end), F.lit(True)))


def default_open_end(df: DataFrame, end: str = "to_date") -> DataFrame:
    """Replace a null end by the open-end sentinel."""
    return df.withColumn(end, F.coalesce(F.col(end), F.lit(OPEN_END)))


def repair_overlaps(
    df: DataFrame,
    entity: str | Sequence[str] = "emp_no",
    start: str = "from_date",
    end: str = "to_date",
    tiebreak: Sequence[str] = (),
    flag: str = "_overlap_fixed",
    then: Callable[[DataFrame], DataFrame] | None = None,
    whole: bool = False,
) -> DataFrame:
    """One-pass overlap repair. For ``then`` see :func:`with_next_start`.

    Per entity, rows ordered by ``(start, end, *tiebreak)``: when the next row starts on
    or before a row's end, that row's end becomes the next start minus one day. Touching
    ends count as an overlap. Equal starts leave an inverted row (end < start), which is
    kept. Adds the boolean column ``flag`` marking rows whose end changed."""
    x = with_next_start(df, _names(entity), start, [end, *tiebreak], out="_nxt", then=then, whole=whole)
    fixed = F.col("_nxt").isNotNull() & (F.col("_nxt") <= F.col(end))
    return (
        x.withColumn(flag, fixed)
        .withColumn(end, F.when(fixed, F.date_sub(F.col("_nxt"), 1)).otherwise(F.col(end)))
        .drop("_nxt")
    )


def merge_adjacent(
    df: DataFrame,
    entity: str | Sequence[str] = "emp_no",
    state: str = "dept_no",
    start: str = "from_date",
    end: str = "to_date",
    whole: bool = False,
) -> DataFrame:
    """Single-pass merge of adjacent same-state intervals.

    Per entity, rows ordered by ``(start, end, state)``; a row continues the previous
    row's island when it has the previous row's state and starts at most one day after
    the previous row's end (previous row only, not the island's running maximum). Each
    island becomes one row ``(entity, state, min start, max end)``."""
    keys = _names(entity)
    x = with_previous(df, keys, start, [end, state], [end, state], whole=whole)
    new_island = (
        ~F.col("_has_prev")
        | (F.col("_prev_" + state) != F.col(state))
        | (F.col(start) > F.date_add(F.col("_prev_" + end), 1))
    )
    x = x.withColumn("_new", new_island.cast("int"))
    x = with_running(x, keys, start, [end, state], "_new", "_island", "sum", inclusive=True, whole=whole)
    return x.groupBy(*keys, "_island").agg(
        F.first(state).alias(state), F.min(start).alias(start), F.max(end).alias(end)
    ).select(*keys, state, start, end)


def merge_to_fixpoint(
    df: DataFrame,
    entity: str = "emp_no",
    state: str = "dept_no",
    start: str = "from_date",
    end: str = "to_date",
) -> DataFrame:
    """Merge same-state intervals until nothing changes.

    Rows ordered by ``(start, end, state)`` are cut into runs of consecutive rows with one
    state; inside a run a row joins the current island when it starts at most one day
    after the largest end seen so far in the island. Equal to repeating
    :func:`merge_adjacent` until its output is stable, computed in one pass."""
    order = [end, state]
    x = with_previous(df, [entity], start, order, [state])
    x = x.withColumn("_run_new", (~F.col("_has_prev") | (F.col("_prev_" + state) != F.col(state))).cast("int"))
    x = with_running(x, [entity], start, order, "_run_new", "_run", "sum", inclusive=True)
    x = with_running(x, [entity, "_run"], start, order, end, "_max_before", "max", inclusive=False)
    x = x.withColumn(
        "_new",
        (F.col("_max_before").isNull() | (F.col(start) > F.date_add(F.col("_max_before"), 1))).cast("int"),
    )
    x = with_running(x, [entity], start, order, "_new", "_island", "sum", inclusive=True)
    return x.groupBy(entity, "_island").agg(
        F.first(state).alias(state), F.min(start).alias(start), F.max(end).alias(end)
    ).select(entity, state, start, end)


def coverage_union(df: DataFrame, keys: Sequence[str], start: str = "from_date", end: str = "to_date") -> DataFrame:
    """Union of the days covered per ``keys``: overlapping or touching intervals
    (gap of at most one day... i.e. consecutive days) become one row ``(*keys, start, end)``."""
    keys = list(keys)
    x = with_running(df, keys, start, [end], end, "_max_before", "max", inclusive=False)
    x = x.withColumn(
        "_new", (F.col("_max_before").isNull() | (F.col(start) > F.date_add(F.col("_max_before"), 1))).cast("int")
    )
    x = with_running(x, keys, start, [end], "_new", "_island", "sum", inclusive=True)
    return x.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).select(*keys, start, end)


# --------------------------------------------------------------------------- selections


def valid_on(df: DataFrame, day: Column, start: str = "from_date", end: str = "to_date") -> DataFrame:
    """Rows whose interval contains ``day`` (both ends inclusive)."""
    return df.filter((F.col(start) <= day) & (F.col(end) >= day))


def open_rows(df: DataFrame, end: str = "to_date") -> DataFrame:
    """Rows of the current state: end equal to the open-end sentinel."""
    return df.filter(F.col(end) == F.lit(OPEN_END))


def latest_per_entity(df: DataFrame, entity: str, order: Sequence[Column]) -> DataFrame:
    """One row per entity: the row with the largest ``struct(*order)``.

    Written as a grouped ``max`` over a struct, which Spark aggregates partially on the
    map side, so an entity with a huge history costs no more than a small one (a
    ``row_number`` window would put the whole history in one task)."""
    cols = df.columns
    picked = df.groupBy(entity).agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))).alias("_best")
    )
    return picked.select(*[F.col("_best._row")[c].alias(c) for c in cols])
