"""The jobs of `wrenchbay.operators.keys` as DuckDB SQL over the raw tables, for testing."""

from __future__ import annotations

from wrenchbay.operators.integrity import REFERENCES
from wrenchbay.operators.keys import ISSUE_REFERENCES
from wrenchbay.schema import ENTITY_TABLES, TABLES

_CHILDREN = " UNION ALL ".join(
    f"SELECT '{t}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, upper(trim({c})) AS key_value FROM {t}"
    for t, c, p, _ in REFERENCES + ISSUE_REFERENCES)
_PARENTS = " UNION ".join(f"SELECT '{s.name}' AS parent_table, upper(trim({s.key})) AS parent_key FROM {s.name}" for s in ENTITY_TABLES)

# Every orphan is compared with every parent key of about its length.
SUGGEST_KEY_REPAIRS_SQL = f"""WITH parents AS ({_PARENTS}),
orphans AS (
  SELECT child_table, child_column, parent_table, key_value, count(*) AS orphan_rows FROM ({_CHILDREN}) c
  WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_table = c.parent_table AND p.parent_key = c.key_value)
  GROUP BY ALL),
found AS (
  SELECT o.parent_table, o.key_value, count(*) AS n, min(p.parent_key) AS parent_key
  FROM (SELECT DISTINCT parent_table, key_value FROM orphans) o
  JOIN parents p ON p.parent_table = o.parent_table AND abs(length(p.parent_key) - length(o.key_value)) <= 1
    AND damerau_levenshtein(o.key_value, p.parent_key) = 1
  GROUP BY ALL)
SELECT o.child_table, o.child_column, o.key_value, o.orphan_rows, coalesce(f.n, 0) AS candidates,
       CASE WHEN f.n = 1 THEN f.parent_key END AS suggested_key
FROM orphans o LEFT JOIN found f USING (parent_table, key_value)"""

_TEXT_COLUMNS = [(t.name, c.name) for t in TABLES.values() for c in t.columns if c.raw_type.typeName() == "string"] + [
    ("change_log", c) for c in ("target_table", "row_key", "op", "column_name", "new_value")] + [
    ("part_issues", c) for c in ("service_id", "mechanic_id", "part_id", "issue_date")]
_DECLARED = ", ".join(f"('{t}', '{c}', '{p}')" for t, c, p, _ in REFERENCES)

FIND_UNDECLARED_REFERENCES_SQL = f"""WITH cells AS ({" UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, upper(trim({c})) AS value FROM {t} WHERE trim({c}) <> ''" for t, c in _TEXT_COLUMNS)}),
keys AS ({" UNION ".join(f"SELECT '{s.name}' AS key_table, '{s.key}' AS key_column, upper(trim({s.key})) AS value FROM {s.name}" for s in ENTITY_TABLES)}),
totals AS (SELECT table_name, column_name, count(*) AS n FROM cells GROUP BY ALL),
matched AS (
  SELECT table_name, column_name, key_table, count(*) AS m FROM cells JOIN keys USING (value)
  WHERE NOT (table_name = key_table AND column_name = key_column) GROUP BY ALL)
SELECT table_name, column_name, key_table, n AS distinct_values, m AS matched_values, m / n AS coverage,
       (table_name, column_name, key_table) IN ({_DECLARED}) AS declared
FROM matched JOIN totals USING (table_name, column_name)"""
