WITH commits AS (
  SELECT * FROM lake_commits WHERE table_name = 'persona_mor'
), replays AS (
  SELECT commit_id FROM commits
  WHERE state = 'COMPLETED' AND action = 'deltacommit' AND stream_id IS NOT NULL AND batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY commit_id) > 1
), counted AS (
  SELECT * FROM commits WHERE state = 'COMPLETED' AND commit_id NOT IN (SELECT commit_id FROM replays)
), stored AS (
  SELECT uuid, _commit AS written, 1 AS in_base FROM lake_base
  UNION ALL
  SELECT uuid, CASE WHEN _commit IN (SELECT commit_id FROM counted) THEN _commit END, 0
  FROM (SELECT DISTINCT * FROM lake_changes)
), persons AS (
  SELECT uuid, max(written) AS last_commit, sum(in_base)::BIGINT AS base_rows, sum(1 - in_base)::BIGINT AS log_rows
  FROM stored GROUP BY uuid
)
SELECT * FROM persons
WHERE last_commit < (SELECT min_by(commit_id, instant) FROM counted WHERE instant >= '20260325000000')
