-- last_hour_department_table: DuckDB statement of the same result, over the tables as views.
WITH targets(position, department) AS (VALUES (1, 'Orthopedics'), (2, 'Cardiology'), (3, 'Neurology'), (4, 'Psychiatry')),
counts AS (SELECT trim(coalesce(dept_raw, 'Unknown'), ' ') AS department, count(*) AS n FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR) GROUP BY 1)
SELECT CAST(t.position AS INTEGER) AS position, t.department, coalesce(c.n, 0) AS patients
FROM targets t LEFT JOIN counts c ON c.department = t.department
ORDER BY t.position
