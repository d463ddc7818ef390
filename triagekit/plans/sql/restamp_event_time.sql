-- restamp_event_time: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, '2026-03-01 00:00:00' AS admin_date FROM er_archive
