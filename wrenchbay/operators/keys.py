"""Finding out about keys from the values alone: mistyped references, and references that nobody declared."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions.parse import clean_key
from wrenchbay.operators.integrity import REFERENCES, orphan_references, parent_keys
from wrenchbay.schema import ENTITY_TABLES
from wrenchbay.session import checkpoint_root

Raw = Mapping[str, DataFrame]

# The storeroom's log refers to these tables too.
ISSUE_REFERENCES = [
    ("part_issues", "service_id", "services", "service_id"), ("part_issues", "mechanic_id", "mechanics", "mechanic_id"),
    ("part_issues", "part_id", "parts", "part_id"),
]

# The keys that so many mistyped ones may stand for, about a hundred short texts each, are sent to every task.
_FEW = 2_000


def _letters(known: DataFrame) -> DataFrame:
    """(parent_table, size, letters): the characters that keys of this length have, with their places."""
    places = known.select("parent_table", "parent_key", F.length("parent_key").alias("size"),
                          F.explode(F.sequence(F.lit(1), F.greatest(F.length("parent_key"), F.lit(1)))).alias("at"))
    found = places.select("parent_table", "size", "at", F.substring("parent_key", F.col("at"), F.lit(1)).alias("letter")).distinct()
    return found.groupBy("parent_table", "size").agg(F.collect_list(F.struct("at", "letter")).alias("letters"))


def _one_mistake_away(typed: DataFrame, letters: DataFrame) -> DataFrame:
    """(parent_table, key_value, parent_key): every text that one typing mistake turns into key_value and that can be a key.

    A replaced or missing character can only be one that some key of the right
    length has at that place.
    """
    text, size = F.col("key_value"), F.length("key_value")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.substring(text, F.lit(start) if isinstance(start, int) else start, F.lit(length) if isinstance(length, int) else length)

    def without(i: Column) -> Column:
        return F.concat(part(1, i - 1), part(i + 1, size))

    def swapped(i: Column) -> Column:
        return F.concat(part(1, i - 1), part(i + 1, 1), part(i, 1), part(i + 2, size))

    places = F.sequence(F.lit(1), size)
    shorter = typed.filter(size > 0).select("parent_table", "key_value", F.explode(F.concat(
        F.transform(places, without), F.transform(F.filter(places, lambda i: i < size), swapped))).alias("parent_key"))
    at = F.col("l.at")
    # One row per table and length of its keys.
    longer = typed.withColumn("size", F.explode(F.array(size, size + 1))).join(F.broadcast(letters), ["parent_table", "size"]).select(
        "parent_table", "key_value", "size", F.explode("letters").alias("l")).select(
        "parent_table", "key_value",
        F.concat(part(1, at - 1), F.col("l.letter"), part(F.when(F.col("size") == size, at + 1).otherwise(at), size)).alias("parent_key"))
    return shorter.unionByName(longer)


def suggest_key_repairs(raw: Raw) -> DataFrame:
    """For every reference without a parent, the parent keys that one typing mistake would turn into it.

    Mistyped keys are few beside the parent keys.  So each of them is spelt in
    all the ways that a mistake may have come from, and those spellings meet the
    parent keys, which stay one row each.  The suggestion is the only candidate;
    of several none is guessed.
    """
    references = REFERENCES + ISSUE_REFERENCES
    orphans = orphan_references(raw, references)
    checkpoint_root(orphans.sparkSession)
    orphans = orphans.checkpoint()
    known = parent_keys(raw, references).filter("key_value IS NOT NULL").withColumnRenamed("key_value", "parent_key")
    spelt = _one_mistake_away(orphans.select("parent_table", "key_value").distinct(), _letters(known))
    if orphans.count() <= _FEW:
        spelt = F.broadcast(spelt)
    else:
        known = known.hint("merge")  # keys pass for a small side, see orphan_references
    found = known.join(spelt, ["parent_table", "parent_key"]).distinct().groupBy("parent_table", "key_value").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("parent_key").alias("parent_key"))
    return orphans.join(found, ["parent_table", "key_value"], "left").select(
        "child_table", "child_column", "key_value", "orphan_rows", F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("parent_key")).alias("suggested_key"))


def find_references(raw: Raw) -> DataFrame:
    """Which text columns hold keys of which tables, and whether the schema says so.

    Every table is read once.  Each different value is reduced to the set of
    columns that hold it, one bit per column, so values are shuffled once and
    only the few different sets are compared.
    """
    columns = [(name, f.name) for name, df in raw.items() for f in df.schema if f.dataType.typeName() == "string"]
    place = {column: divmod(i, 63) for i, column in enumerate(columns)}  # which number, and which of its bits
    values = []
    for name, df in raw.items():
        cells = [F.struct(F.lit(place[t, c][0]).alias("number"), F.lit(1 << place[t, c][1]).cast("bigint").alias("bit"), clean_key(c).alias("value"))
                 for t, c in columns if t == name]
        values.append(df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*"))
    numbers = [f"_{i}" for i in range(len(columns) // 63 + 1)]
    sets = reduce(DataFrame.unionByName, values).filter("value <> ''").groupBy("value").agg(
        *[F.bit_or(F.when(F.col("number") == i, F.col("bit")).otherwise(F.lit(0).cast("bigint"))).alias(n) for i, n in enumerate(numbers)]
    ).groupBy(*numbers).agg(F.count(F.lit(1)).alias("n"))

    def held(column: tuple[str, str]) -> Column:
        number, bit = place[column]
        return F.col(numbers[number]).bitwiseAND(F.lit(1 << bit).cast("bigint")) != 0

    def present(items: list[Column]) -> Column:
        return F.filter(F.array(*items), lambda x: x.isNotNull())

    own = {spec.name: spec.key for spec in ENTITY_TABLES}
    holders = sets.select(
        "n", present([F.when(held(c), F.struct(F.lit(c[0]).alias("table_name"), F.lit(c[1]).alias("column_name"))) for c in columns]).alias("columns"),
        present([F.when(held(k), F.lit(k[0])) for k in own.items()]).alias("keys"))
    matched = holders.select("n", F.explode("columns").alias("c"), "keys").select("n", "c.*", F.explode("keys").alias("key_table")).groupBy(
        "table_name", "column_name", "key_table").agg(F.sum("n").alias("matched_values"))
    totals = holders.select("n", F.explode("columns").alias("c")).groupBy("c.table_name", "c.column_name").agg(F.sum("n").alias("distinct_values"))
    itself = reduce(Column.__or__, [(F.col("table_name") == t) & (F.col("column_name") == k) & (F.col("key_table") == t) for t, k in own.items()])
    declared = reduce(Column.__or__, [
        (F.col("table_name") == t) & (F.col("column_name") == c) & (F.col("key_table") == p) for t, c, p, _ in REFERENCES])
    return matched.filter(~itself).join(totals, ["table_name", "column_name"]).select(
        "table_name", "column_name", "key_table", "distinct_values", "matched_values",
        (F.col("matched_values") / F.col("distinct_values")).alias("coverage"), declared.alias("declared"))
