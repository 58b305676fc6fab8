-- The refresh's report: the four not-null checks of the marts and whether each passed (DuckDB SQL).
SELECT model, "column", failures, failures = 0 AS passed FROM mart_not_null_checks
