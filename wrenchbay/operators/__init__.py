"""Table-wide operations: conforming, integrity checks, mutations, change logs,
graph grouping and skew-safe ranking."""
