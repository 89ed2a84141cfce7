"""Reference SQL (DuckDB) of the monitoring queries."""

STALE_SNAPSHOT_READERS_SQL = """
WITH published AS (SELECT DISTINCT * FROM rep_versions WHERE committed_at IS NOT NULL),
reads AS (
  SELECT r.consumer, r.version_id, v.as_of, r.read_at,
         (SELECT max(p.as_of) FROM published p WHERE p.committed_at <= r.read_at) AS newest
  FROM (SELECT DISTINCT * FROM version_reads) r JOIN published v USING (version_id)
)
SELECT consumer, version_id, as_of, count(*) AS stale_reads, min(read_at) AS first_stale_read,
       max(read_at) AS last_stale_read, max(newest) AS newest_as_of
FROM reads WHERE newest > as_of GROUP BY ALL
"""
