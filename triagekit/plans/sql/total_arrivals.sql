-- total_arrivals: DuckDB statement of the same result, over the tables as views.
SELECT count(*) AS total_arrivals FROM (SELECT * FROM er_archive WHERE stored_at >= (SELECT max(stored_at) FROM er_archive) - INTERVAL 1 HOUR)
