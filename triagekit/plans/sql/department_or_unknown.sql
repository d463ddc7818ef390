-- department_or_unknown: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, trim(coalesce(dept_raw, 'Unknown'), ' ') AS department FROM er_archive
