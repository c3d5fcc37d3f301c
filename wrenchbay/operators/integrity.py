"""Declared constraints checked as table-wide jobs over the raw exports.

Parquet tables cannot enforce keys, references or NOT NULL, so each check is
an aggregation or an anti join that returns its violations as a DataFrame.

Scale: every check aggregates *before* it joins.  A foreign-key column is
reduced to its distinct values with their row counts (map-side combine, so the
walk-in account's millions of rows become one row per task) and only those
values meet the parent keys.  Checks of several tables are unioned and
aggregated once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions import clean_key, clean_text, fits_money, parse_date, price_problem
from wrenchbay.schema import DATE, ENTITY_TABLES, MONEY, SHOP_TABLES, TABLES

Raw = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(raw: Raw) -> DataFrame:
    """Key values (trimmed, upper case) that are null or on more than one raw row.

    row_count counts the raw rows with the value; distinct_rows counts the
    different rows among them after trimming all text (1 = exact repeats only).
    """
    frames = []
    for spec in ENTITY_TABLES:
        df = raw[spec.name]
        trimmed = [clean_text(c.name).alias(c.name) if c.raw_type.typeName() == "string" else F.col(c.name)
                   for c in spec.columns]
        versions = (
            df.select(clean_key(spec.key).alias("key_value"), *trimmed)
            .groupBy("key_value", *spec.column_names)
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        frames.append(
            versions.groupBy("key_value")
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
            .select(F.lit(spec.name).alias("table_name"), "key_value", "row_count", "distinct_rows")
        )
    return _union(frames)


# The declared references as (child table, child column, parent table, parent column).
REFERENCES = [(spec.name, r.column, r.parent, r.parent_column) for spec in SHOP_TABLES for r in spec.references]


def orphan_references(raw: Raw, references: list[tuple[str, str, str, str]]) -> DataFrame:
    """(child_table, child_column, parent_table, key_value, orphan_rows): references that match no parent key.

    Every table is read once, however many references it has or receives.
    """
    children = []
    for child in dict.fromkeys(r[0] for r in references):
        named = F.array(*[F.struct(F.lit(c).alias("child_column"), F.lit(p).alias("parent_table"), clean_key(c).alias("key_value"))
                          for name, c, p, _ in references if name == child])
        children.append(raw[child].select(F.lit(child).alias("child_table"), F.explode(named).alias("r")).select("child_table", "r.*"))
    counts = _union(children).filter("key_value IS NOT NULL").groupBy(
        "child_table", "child_column", "parent_table", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))
    # Keys pack so well in a shuffle that they pass for a small side, which they are not in memory.
    return counts.join(parent_keys(raw, references).hint("merge"), ["parent_table", "key_value"], "left_anti")


def parent_keys(raw: Raw, references: list[tuple[str, str, str, str]]) -> DataFrame:
    """(parent_table, key_value) for every row of the tables that are referred to."""
    return _union([raw[parent].select(F.lit(parent).alias("parent_table"), clean_key(column).alias("key_value"))
                   for parent, column in dict.fromkeys(r[2:] for r in references)])


def check_foreign_keys(raw: Raw) -> DataFrame:
    """Non-null references (trimmed, upper case) that match no raw parent key."""
    return orphan_references(raw, REFERENCES).select("child_table", "child_column", "key_value", "orphan_rows")


def check_not_null(raw: Raw) -> DataFrame:
    """Null count of every required column; empty or blank text is not null."""
    frames = []
    for spec in ENTITY_TABLES:
        cols = spec.required_columns
        counts = raw[spec.name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "null_count").select(
                F.lit(spec.name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
            )
        )
    return _union(frames)


def _type_problems(spec) -> Column:
    """Array of (column_name, problem, value) for one raw row."""
    items = []
    for c in spec.columns:
        if c.raw_type.typeName() == "string":
            text = clean_text(c.name)
        else:
            text = F.col(c.name).cast("string")
        if c.width is not None:
            items.append(F.when(F.length(text) > c.width, F.struct(
                F.lit(c.name).alias("column_name"), F.lit("too_long").alias("problem"), text.alias("value"))))
        if c.kind == DATE:
            items.append(F.when(text.isNotNull() & parse_date(text).isNull(), F.struct(
                F.lit(c.name).alias("column_name"), F.lit("unparsable").alias("problem"), text.alias("value"))))
        if c.kind == MONEY:
            if c.raw_type.typeName() == "string":
                problem = price_problem(text)
            else:
                problem = F.when(F.col(c.name).isNotNull() & ~fits_money(F.col(c.name)), F.lit("out_of_range"))
            items.append(F.when(problem.isNotNull(), F.struct(
                F.lit(c.name).alias("column_name"), problem.alias("problem"), text.alias("value"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_types(raw: Raw) -> DataFrame:
    """Raw values too long, unparsable as their declared type, or out of range."""
    frames = []
    for spec in ENTITY_TABLES:
        frames.append(
            raw[spec.name]
            .select(F.lit(spec.name).alias("table_name"), F.explode(_type_problems(spec)).alias("p"))
            .select("table_name", "p.column_name", "p.problem", "p.value")
        )
    return (
        _union(frames)
        .groupBy("table_name", "column_name", "problem", "value")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )


def declared_constraints(spark) -> DataFrame:
    """Every declared (table_name, rule, column_name), so zero counts are reported too."""
    rows = []
    for spec in ENTITY_TABLES:
        rows.append((spec.name, "primary_key", spec.key))
        for c in spec.columns:
            if c.required:
                rows.append((spec.name, "not_null", c.name))
            if c.width is not None:
                rows.append((spec.name, "width", c.name))
            if c.kind in (DATE, MONEY):
                rows.append((spec.name, "type", c.name))
    for spec in SHOP_TABLES:
        for ref in spec.references:
            rows.append((spec.name, "foreign_key", ref.column))
    return spark.createDataFrame(rows, "table_name string, rule string, column_name string")


def validate_shop_tables(raw: Raw, max_violations: Mapping[str, int] | int | None = None) -> DataFrame:
    """Violation counts for every declared constraint, zero counts included.

    `max_violations` (one limit for all rules, or a limit per rule) makes the
    run fail when a count exceeds it; the summary is returned either way.
    """
    pk = check_primary_keys(raw).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    pk = pk.select("table_name", F.lit("primary_key").alias("rule"),
                   F.col("table_name").alias("column_name"), "violations")
    key_of = F.create_map(*[x for s in ENTITY_TABLES for x in (F.lit(s.name), F.lit(s.key))])
    pk = pk.withColumn("column_name", key_of[F.col("table_name")])
    fk = (
        check_foreign_keys(raw)
        .groupBy(F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"))
        .agg(F.sum("orphan_rows").alias("violations"))
        .select("table_name", F.lit("foreign_key").alias("rule"), "column_name", "violations")
    )
    nn = check_not_null(raw).select(
        "table_name", F.lit("not_null").alias("rule"), "column_name", F.col("null_count").alias("violations")
    )
    types = (
        check_types(raw)
        .withColumn("rule", F.when(F.col("problem") == "too_long", "width").otherwise("type"))
        .groupBy("table_name", "rule", "column_name")
        .agg(F.sum("bad_rows").alias("violations"))
    )
    found = _union([pk, fk, nn, types])
    spark = next(iter(raw.values())).sparkSession
    summary = (
        declared_constraints(spark)
        .join(found, ["table_name", "rule", "column_name"], "left")
        .select("table_name", "rule", "column_name",
                F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
    )
    if max_violations is not None:
        enforce_limits(summary, max_violations)
    return summary


class ConstraintViolation(RuntimeError):
    pass


def enforce_limits(summary: DataFrame, limits: Mapping[str, int] | int) -> None:
    if isinstance(limits, int):
        limit = F.lit(limits)
    else:
        limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(int(v)))])[F.col("rule")]
    over = summary.filter(limit.isNotNull() & (F.col("violations") > limit)).collect()
    if over:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in over)
        raise ConstraintViolation(f"violations above the limit: {detail}")


def reference_counts(tables: Mapping[str, DataFrame], parent: str, keys: DataFrame | None = None) -> DataFrame:
    """Rows of every child table that refer to each key of `parent`.

    Returns (key, child_table, refs).  Children are reduced to per-key counts
    before anything is joined; `keys` (one column named like the parent key)
    restricts the result to those keys.
    """
    spec = TABLES[parent]
    frames = []
    for child in SHOP_TABLES:
        for ref in child.references:
            if ref.parent != parent:
                continue
            counts = (
                tables[child.name]
                .select(F.col(ref.column).alias(spec.key))
                .filter(F.col(spec.key).isNotNull())
                .groupBy(spec.key)
                .agg(F.count(F.lit(1)).alias("refs"))
                .withColumn("child_table", F.lit(child.name))
            )
            if keys is not None:
                counts = counts.join(keys.select(spec.key).distinct(), spec.key, "left_semi")
            frames.append(counts)
    return _union(frames)


def delete_impact_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per conformed customer: referring rows per child table and whether it may be deleted."""
    tags = {"appointments": "appointment_refs", "vehicles": "vehicle_refs",
            "bills": "bill_refs", "mechanics": "mechanic_refs"}
    refs = _union([
        tables[name].select("customer_id").filter(F.col("customer_id").isNotNull())
        .withColumn("child", F.lit(tag))
        for name, tag in tags.items()
    ])
    per_customer = refs.groupBy("customer_id").agg(
        *[F.count_if(F.col("child") == tag).alias(tag) for tag in tags.values()]
    )
    out = tables["customers"].select("customer_id").join(per_customer, "customer_id", "left")
    counts = [F.coalesce(F.col(tag), F.lit(0)).cast("bigint").alias(tag) for tag in tags.values()]
    out = out.select("customer_id", *counts)
    deletable = reduce(lambda a, b: a & b, [F.col(tag) == 0 for tag in tags.values()])
    return out.withColumn("deletable", deletable)
