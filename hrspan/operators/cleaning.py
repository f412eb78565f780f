"""Rule-based cleaning of raw tables with a per-rule count of what was removed.

A table is described by a :class:`TableSpec`: its columns, which of them are text,
which interval columns it has and which extra validity rules apply. :func:`apply_rules`
flags every row with one boolean column per rule, so that all rule counts of a table come
out of a single aggregate (:func:`rule_counts`) instead of one job per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrspan.functions.dates import normalise_open_end
from hrspan.functions.text import gender_code, is_blank, standard_name
from hrspan.operators.relational import one_by_one


@dataclass(frozen=True)
class TableSpec:
    """Columns and validity rules of one logical table."""

    name: str
    columns: tuple[str, ...]
    text_columns: tuple[str, ...] = ()
    interval: bool = False
    # extra rules: metric name -> predicate that is True for an invalid row
    rules: dict[str, Column] = field(default_factory=dict, hash=False, compare=False)


def _rules(name: str) -> dict[str, Column]:
    if name == "employees":
        return {
            "invalid.birth_after_hire": F.coalesce(F.col("birth_date") >= F.col("hire_date"), F.lit(False)),
        }
    if name == "salaries":
        return {
            "invalid.date_order": F.coalesce(F.col("from_date") > F.col("to_date"), F.lit(False)),
            "invalid.non_positive_salary": F.coalesce(F.col("salary") <= 0, F.lit(False)),
        }
    if name in ("titles", "dept_emp", "dept_manager"):
        return {"invalid.date_order": F.coalesce(F.col("from_date") > F.col("to_date"), F.lit(False))}
    return {}


def spec(name: str) -> TableSpec:
    """The spec of one of the six workforce tables."""
    from hrspan.sources.catalog import COLUMNS, TEXT_COLUMNS

    return TableSpec(
        name=name,
        columns=tuple(COLUMNS[name]),
        text_columns=tuple(TEXT_COLUMNS[name]),
        interval="to_date" in COLUMNS[name],
        rules=_rules(name),
    )


def dedupe(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once. Spark removes copies map-side before the shuffle,
    so a heavily repeated row costs no more shuffle than a single one."""
    return df.distinct()


def map_open_end(df: DataFrame, spec_: TableSpec) -> DataFrame:
    """Read the export open-end marker as the clean open end."""
    if not spec_.interval:
        return df
    return df.withColumn("to_date", normalise_open_end("to_date"))


def apply_rules(df: DataFrame, spec_: TableSpec) -> DataFrame:
    """Add one boolean column per rule (``missing.<col>`` and the spec's rules) and
    ``_fail`` = any of them. Missing means null, or for text columns empty after
    removing white space at both ends."""
    flags: dict[str, Column] = {}
    for c in spec_.columns:
        miss = F.col(c).isNull()
        if c in spec_.text_columns:
            miss = miss | F.coalesce(is_blank(c), F.lit(False))
        flags[f"missing.{c}"] = miss
    flags.update(spec_.rules)
    out = df.select("*", *[v.alias(k) for k, v in flags.items()])
    fail = F.lit(False)
    for k in flags:
        fail = fail | F.col(f"`{k}`")
    return out.withColumn("_fail", fail)


def rule_metric_names(spec_: TableSpec) -> list[str]:
    return [f"missing.{c}" for c in spec_.columns] + list(spec_.rules)


def rule_counts(flagged: DataFrame, spec_: TableSpec, zero_length: bool, by: Sequence[str] = ()) -> DataFrame:
    """One row in all, or per ``by``: rows_in, every rule count, dropped and (optionally) the number
    of passing rows with a zero-length interval."""
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    for k in rule_metric_names(spec_):
        aggs.append(F.sum(F.col(f"`{k}`").cast("long")).alias(k))
    aggs.append(F.sum(F.col("_fail").cast("long")).alias("dropped"))
    zl = (~F.col("_fail")) & (F.col("from_date") == F.col("to_date")) if zero_length else F.lit(False)
    aggs.append(F.sum(zl.cast("long")).alias("zero_duration_dropped"))
    return flagged.groupBy(*by).agg(*aggs)


def with_kept_rows(flagged: DataFrame, kept: DataFrame, spec_: TableSpec, zero_length: bool, by: Sequence[str] = ()) -> DataFrame:
    """Rows for :func:`rule_counts` that give the same counts as ``flagged`` without finding its distinct rows once more: those
    that break a rule or (optionally) have a zero-length interval, and a row for each one ``kept``, whose values don't count."""
    out = F.col("_fail") | (F.col("from_date") == F.col("to_date")) if zero_length else F.col("_fail")
    values = [F.lit(None).cast(flagged.schema[c].dataType).alias(c) for c in spec_.columns]
    flags = [F.lit(False).alias(name) for name in [*rule_metric_names(spec_), "_fail"]]
    return flagged.filter(out).unionByName(kept.select(*by, *values, *flags))


def passing(flagged: DataFrame, spec_: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Rows that pass every rule, with the flag columns removed."""
    return flagged.filter(~F.col("_fail")).select(*by, *spec_.columns)


def standardise_employees(df: DataFrame) -> DataFrame:
    """Names stripped and title-cased, gender reduced to M/F/U (rows already passed the rules)."""
    return df.withColumn("first_name", standard_name("first_name")).withColumn(
        "last_name", standard_name("last_name")
    ).withColumn("gender", gender_code("gender"))


def flag_orphans(df: DataFrame, keys: DataFrame, entity: str = "emp_no", few: bool = False) -> DataFrame:
    """Add ``_orphan``: True when the row's entity is absent from ``keys``.

    The join is spread by entity. Where ``keys`` are ``few``, they go to the rows instead, so that all rows of one entity
    need not come to one task."""
    k = keys.select(entity).distinct().withColumn("_known", F.lit(True))
    return df.join(F.broadcast(k) if few else one_by_one(k), entity, "left").withColumn("_orphan", F.col("_known").isNull()).drop("_known")


def metrics_long(table: str, wide: DataFrame, names: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Turn metrics side by side, one row in all or per ``by``, into rows ``(table_name, metric, value)``."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return wide.selectExpr(*by, f"stack({len(names)}, {pairs}) AS (metric, value)").select(
        *by, F.lit(table).alias("table_name"), "metric", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")
    )
