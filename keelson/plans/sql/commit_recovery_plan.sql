WITH commits AS (
  SELECT * FROM lake_commits WHERE table_name = 'persona_mor'
), replays AS (
  SELECT commit_id FROM commits
  WHERE state = 'COMPLETED' AND action = 'deltacommit' AND stream_id IS NOT NULL AND batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY commit_id) > 1
), counted AS (
  SELECT * FROM commits WHERE state = 'COMPLETED' AND commit_id NOT IN (SELECT commit_id FROM replays)
), cur AS (
  SELECT b.* FROM lake_base b
  JOIN (SELECT pt, max(_version) AS v FROM lake_base GROUP BY pt) m
    ON b.pt IS NOT DISTINCT FROM m.pt AND b._version = m.v
), log AS (
  SELECT * FROM lake_changes WHERE _commit IN (SELECT commit_id FROM counted)
), snapshot AS (
  SELECT uuid, name, age, dt, pt, _commit, _seq FROM (
    SELECT uuid, name, age, dt, pt, _commit, _seq FROM cur
    UNION ALL
    SELECT uuid, name, age, dt, pt, _commit, _seq FROM log
  )
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC NULLS LAST, _commit DESC, _seq DESC) = 1
), read_optimized AS (
  SELECT uuid, name, age, dt, pt, _version FROM cur
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC NULLS LAST, _commit DESC, _seq DESC) = 1
)
SELECT commit_id, instant, action AS commit_action,
       CASE WHEN state <> 'COMPLETED' THEN 'rollback' ELSE 'skip' END AS action
FROM commits WHERE commit_id NOT IN (SELECT commit_id FROM counted)
