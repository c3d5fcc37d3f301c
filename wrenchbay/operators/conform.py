"""Give raw rows their declared types and limits, one row per key.

For each raw row the job trims text, upper-cases key columns, parses text
dates and prices, and names the first rule the row breaks (its quarantine
reason).  Entity tables then keep one row per key: identical copies collapse,
and a key whose valid rows disagree is quarantined whole.

Two plans share these rules:

* `kept_rows` (what reports read) shuffles only valid, typed columns.  The
  rows of a key are then reduced to its least and greatest version; a key
  whose least and greatest version agree has exactly one version.
* `label_rows` (what the nightly load writes) keeps every raw row with its
  status and reason, for the quarantine and the row accounting.  One hash
  exchange on the key feeds a window that compares the least and greatest
  valid version and numbers the rows.

The row rules are written as SQL expressions generated from the table spec,
so building a plan costs a few calls into the JVM rather than hundreds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchbay.functions.parse import DATE_TEXT, PRICE_TEXT
from wrenchbay.schema import DATE, MONEY, MONEY_LIMIT, TABLES, Column, Table

KEPT = "kept"
COLLAPSED = "collapsed"
INVALID = "invalid"
CONFLICT = "conflict"

STATUS = "_status"
REASON = "_reason"
RAW = "_raw"


@dataclass
class Conformed:
    """A conformed table and everything needed to account for its raw rows."""

    table: Table
    labelled: DataFrame  # every raw row: typed columns, _status, _reason, _raw
    raw: DataFrame | None = None

    @property
    def kept(self) -> DataFrame:
        if self.raw is not None:
            return kept_rows(self.raw, self.table)
        return self.labelled.filter(F.col(STATUS) == KEPT).select(*self.table.column_names)

    @property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.table, self.labelled)

    def persist(self) -> "Conformed":
        """Keep the labelled rows for several outputs; `kept` then reads them."""
        return Conformed(self.table, self.labelled.persist(StorageLevel.MEMORY_AND_DISK))

    def unpersist(self) -> None:
        self.labelled.unpersist()


def _q(name: str) -> str:
    return f"`{name}`"


def _is_text(c) -> bool:
    return c.raw_type.typeName() == "string"


def _date_sql(text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE '{DATE_TEXT}' "
        f"THEN try_to_date(translate({text}, '/', '-'), 'yyyy-MM-dd') END"
    )


def _price_problem_sql(text: str) -> str:
    wide = f"try_cast({text} AS decimal(38,2))"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL "
        f"WHEN NOT ({text} RLIKE '{PRICE_TEXT}') THEN 'unparsable' "
        f"WHEN {wide} IS NULL OR abs({wide}) > {MONEY_LIMIT} THEN 'out_of_range' END"
    )


def _trimmed_sql(c: Column) -> str:
    if not _is_text(c):
        return _q(c.name)
    return f"upper(trim({_q(c.name)}))" if c.upper else f"trim({_q(c.name)})"


def _cleaned_sql(table: Table) -> list[str]:
    """Step 1: trimmed text (keys upper-cased) next to the raw row."""
    out = [f"{_trimmed_sql(c)} AS {_q('_t_' + c.name)}" for c in table.columns]
    fields = ", ".join(f"'{c.name}', {_q(c.name)}" for c in table.columns)
    out.append(f"named_struct({fields}) AS {RAW}")
    return out


def _typed_sql(table: Table) -> list[str]:
    """Step 2: declared types (dates parsed, prices checked) and price problems."""
    out = []
    for c in table.columns:
        t = _q("_t_" + c.name)
        if c.kind == DATE:
            out.append(f"{_date_sql(t)} AS {_q(c.name)}")
        elif c.kind == MONEY and _is_text(c):
            problem = _q("_p_" + c.name)
            out.append(f"{_price_problem_sql(t)} AS {problem}")
            out.append(f"{t} AS {_q('_text_' + c.name)}")
        else:
            out.append(f"{t} AS {_q(c.name)}")
    out.append(RAW)
    return out


def _priced_sql(table: Table) -> list[str]:
    """Step 3: price texts become decimals where they passed their check."""
    out = []
    for c in table.columns:
        if c.kind == MONEY and _is_text(c):
            p, t = _q("_p_" + c.name), _q("_text_" + c.name)
            out.append(f"CASE WHEN {p} IS NULL THEN try_cast({t} AS decimal(38,2)) END AS {_q(c.name)}")
            out.append(p)
        else:
            out.append(_q(c.name))
    out.append(RAW)
    return out


def _reason_sql(table: Table) -> str:
    """The first rule a row breaks, as text; NULL when it keeps them all."""
    cases = []
    for c in table.columns:
        v, raw = _q(c.name), f"{RAW}.{_q(c.name)}"
        if c.required:
            cases.append((f"{raw} IS NULL", f"{c.name} is null"))
        if c.width is not None:
            cases.append((f"length({v}) > {c.width}", f"{c.name} longer than {c.width}"))
        if c.kind == DATE:
            cases.append((f"{raw} IS NOT NULL AND {v} IS NULL", f"{c.name} is not a valid date"))
        if c.kind == MONEY:
            if _is_text(c):
                p = _q("_p_" + c.name)
                cases.append((f"{p} = 'unparsable'", f"{c.name} is not a valid amount"))
                cases.append((f"{p} = 'out_of_range'", f"{c.name} exceeds 99999.99"))
            else:
                cases.append((f"abs({v}) > {MONEY_LIMIT}", f"{c.name} exceeds 99999.99"))
    if table.key is not None:
        cases.append((f"{_q(table.key)} IS NULL", f"{table.key} is null"))
    whens = " ".join(f"WHEN {cond} THEN '{text}'" for cond, text in cases)
    return f"CASE {whens} END"


def _final_sql(table: Table) -> list[str]:
    out = []
    for c in table.columns:
        if c.kind == MONEY:
            out.append(f"try_cast({_q(c.name)} AS decimal(7,2)) AS {_q(c.name)}")
        else:
            out.append(_q(c.name))
    return out


def typed_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Row-local part of conforming: typed columns, `_reason` (null when the
    row keeps every rule) and the raw row in `_raw`.  Needs no shuffle, so it
    also runs on a stream."""
    typed = raw.selectExpr(*_cleaned_sql(table)).selectExpr(*_typed_sql(table)).selectExpr(*_priced_sql(table))
    return typed.selectExpr(*_final_sql(table), f"{_reason_sql(table)} AS {REASON}", RAW)


def kept_rows(raw: DataFrame, table: Table) -> DataFrame:
    """The conformed rows alone, without labelling the dropped ones."""
    typed = typed_rows(raw, table).filter(F.col(REASON).isNull()).select(*table.column_names)
    if table.key is None:
        return typed
    # Rows go to their key's task once and are sorted by it; of each key only the least and greatest version stay in memory.
    others = [n for n in table.column_names if n != table.key]
    version = F.struct(*others)
    versions = typed.repartition(table.key).groupBy(table.key).agg(F.min(version).alias("_least"), F.max(version).alias("_greatest"))
    return versions.filter("_least <=> _greatest").select(
        *[F.col(n) if n == table.key else F.col(f"_least.{n}").alias(n) for n in table.column_names])


def label_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Every raw row with its typed values, quarantine reason and status."""
    names = table.column_names
    if table.key is not None:  # the raw rows are half as wide to shuffle as those with their typed values
        raw = raw.repartition(F.expr(_trimmed_sql(table.column(table.key))))
    typed = typed_rows(raw, table)

    if table.key is None:
        status = F.when(F.col(REASON).isNull(), F.lit(KEPT)).otherwise(F.lit(INVALID))
        return typed.select(*names, status.alias(STATUS), REASON, RAW)

    valid = F.col(REASON).isNull()
    version = F.when(valid, F.struct(*[F.col(n) for n in names]))
    # Valid rows first; when a key has one version its valid rows are all
    # equal, so which of them is kept does not change the output.
    by_key = Window.partitionBy(table.key).orderBy(F.col(REASON).asc_nulls_first())
    whole_key = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one_version = F.min(version).over(whole_key).eqNullSafe(F.max(version).over(whole_key))
    first = F.row_number().over(by_key) == 1
    status = (
        F.when(~valid, F.lit(INVALID))
        .when(~one_version, F.lit(CONFLICT))
        .when(first, F.lit(KEPT))
        .otherwise(F.lit(COLLAPSED))
    )
    labelled = typed.select(*names, REASON, RAW, status.alias(STATUS))
    conflict_reason = F.lit(f"{table.key} has disagreeing versions")
    return labelled.select(
        *names,
        STATUS,
        F.when(F.col(STATUS) == CONFLICT, conflict_reason).otherwise(F.col(REASON)).alias(REASON),
        RAW,
    )


def conform(raw: DataFrame, table: Table | str) -> Conformed:
    spec = TABLES[table] if isinstance(table, str) else table
    return Conformed(spec, label_rows(raw, spec), raw)


def conform_table(raw: DataFrame, table: Table | str) -> DataFrame:
    """The conformed table alone: declared columns and types, one row per key."""
    spec = TABLES[table] if isinstance(table, str) else table
    return kept_rows(raw, spec)


def quarantine_rows(table: Table, labelled: DataFrame) -> DataFrame:
    """Raw rows that were dropped, as JSON text, with table name and reason."""
    return labelled.filter(F.col(STATUS).isin(INVALID, CONFLICT)).select(
        F.lit(table.name).alias("table_name"),
        F.col(REASON).alias("reason"),
        F.to_json(F.col(RAW)).alias("raw_row"),
    )


def row_accounting(conformed: Conformed) -> DataFrame:
    """One row: rows read, kept, quarantined and collapsed (identical copies)."""
    s = F.col(STATUS)
    return conformed.labelled.agg(
        F.lit(conformed.table.name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(s == KEPT).alias("rows_kept"),
        F.count_if(s.isin(INVALID, CONFLICT)).alias("rows_quarantined"),
        F.count_if(s == COLLAPSED).alias("rows_collapsed"),
    )
