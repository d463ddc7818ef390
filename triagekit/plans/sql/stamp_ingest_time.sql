-- stamp_ingest_time: DuckDB statement of the same result, over the tables as views.
SELECT doc_id, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS stored_at FROM er_archive
