-- department_counts: DuckDB statement of the same result, over the tables as views.
SELECT trim(coalesce(dept_raw, 'Unknown'), ' ') AS department, count(*) AS patients FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR)
WHERE trim(coalesce(dept_raw, 'Unknown'), ' ') IN ('Orthopedics', 'Cardiology', 'Neurology', 'Psychiatry')
GROUP BY 1
