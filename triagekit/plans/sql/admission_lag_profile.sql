-- admission_lag_profile: DuckDB statement of the same result, over the tables as views.
WITH p AS (
  SELECT stored_at,
    CASE WHEN regexp_matches(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$')
      THEN try(make_timestamp(
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 1) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 2) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 3) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 4) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 5) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$', 6) AS DOUBLE)))
    WHEN regexp_matches(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$')
      THEN try(make_timestamp(
        CAST(regexp_extract(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$', 3) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$', 2) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$', 1) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$', 4) AS INTEGER),
        CAST(regexp_extract(admin_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$', 5) AS INTEGER),
        0.0))
    END AS admin_ts
  FROM er_archive
), l AS (
  SELECT epoch_us(stored_at) - epoch_us(admin_ts) AS lag_us FROM p
), buckets(position, bucket, lo, hi) AS (VALUES
  (1, 'ahead of ingest', NULL, 0), (2, 'under 1 minute', 0, 60), (3, '1 to 10 minutes', 60, 600),
  (4, '10 to 60 minutes', 600, 3600), (5, '1 to 24 hours', 3600, 86400), (6, '1 day or more', 86400, NULL),
  (7, 'unreadable', NULL, NULL)
)
SELECT CAST(b.position AS INTEGER) AS position, b.bucket,
  (SELECT count(*) FROM l WHERE CASE WHEN b.position = 7 THEN lag_us IS NULL
     ELSE lag_us IS NOT NULL AND (b.lo IS NULL OR lag_us >= CAST(b.lo AS BIGINT) * 1000000) AND (b.hi IS NULL OR lag_us < CAST(b.hi AS BIGINT) * 1000000) END) AS rows,
  coalesce((SELECT count(*) FROM l WHERE CASE WHEN b.position = 7 THEN lag_us IS NULL
     ELSE lag_us IS NOT NULL AND (b.lo IS NULL OR lag_us >= CAST(b.lo AS BIGINT) * 1000000) AND (b.hi IS NULL OR lag_us < CAST(b.hi AS BIGINT) * 1000000) END)
     / nullif((SELECT count(*) FROM l), 0), 0.0) AS share
FROM buckets b
