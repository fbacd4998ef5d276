"""Reference SQL for the fetch-log jobs, in DuckDB's dialect.

The manifest expands every (shard, archive day) of the fetch log into its 24
hourly file names; the fetch status joins each expected file with its
attempts and the lines it yielded.
"""

MANIFEST_CTE = """
pairs AS (SELECT DISTINCT split_part(file_name, '/', 1) AS shard, archive_date FROM archive_hours),
grid AS (
  SELECT s.shard, d.archive_date, h.archive_hour
  FROM (SELECT DISTINCT shard FROM pairs) s, (SELECT DISTINCT archive_date FROM pairs) d,
       (SELECT CAST(range AS INTEGER) AS archive_hour FROM range(24)) h
),
manifest AS (
  SELECT shard, archive_date, archive_hour,
         shard || '/' || strftime(archive_date, '%Y-%m-%d') || '-' || archive_hour || '.json.gz' AS file_name
  FROM grid
)"""

HOURLY_MANIFEST_SQL = (
    f"WITH {MANIFEST_CTE}\nSELECT m.shard, m.archive_date, m.archive_hour, m.file_name, "
    "m.file_name IN (SELECT file_name FROM archive_hours WHERE http_status = 200) AS present FROM manifest m"
)

FETCH_STATUS_BY_HOUR_SQL = (
    f"WITH {MANIFEST_CTE},\n"
    "attempts AS (SELECT file_name, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts, "
    "arg_max(http_status, attempt) AS final_status, arg_max(byte_size, attempt) AS byte_size "
    "FROM archive_hours GROUP BY file_name),\n"
    "lines AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT regexp_full_match(line, '\\s*')) "
    "AS nonblank FROM archive_lines GROUP BY file_name)\n"
    "SELECT m.file_name, coalesce(a.attempts, 0) AS attempts, a.final_status, a.byte_size, "
    "coalesce(a.final_status = 200, false) AS fetched, coalesce(l.lines, 0) AS lines, "
    "CASE WHEN NOT coalesce(a.final_status = 200, false) THEN 'missing' "
    "WHEN coalesce(l.nonblank, 0) = 0 THEN 'empty' ELSE 'ok' END AS state "
    "FROM manifest m LEFT JOIN attempts a USING (file_name) LEFT JOIN lines l USING (file_name)"
)
