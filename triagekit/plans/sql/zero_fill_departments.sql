-- zero_fill_departments: DuckDB statement of the same result, over the tables as views.
WITH targets(position, department) AS (VALUES (1, 'Orthopedics'), (2, 'Cardiology'), (3, 'Neurology'), (4, 'Psychiatry')),
counts AS (SELECT coalesce(nullif(trim(dept_raw, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), ''), 'Unknown') AS department, count(*) AS n FROM (SELECT * FROM er_archive) GROUP BY 1)
SELECT CAST(t.position AS INTEGER) AS position, t.department, coalesce(c.n, 0) AS patients
FROM targets t LEFT JOIN counts c ON c.department = t.department
ORDER BY t.position
