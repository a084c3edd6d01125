WITH commits AS (
  SELECT * FROM lake_commits WHERE table_name = 'persona_mor'
), replays AS (
  SELECT commit_id FROM commits
  WHERE state = 'COMPLETED' AND action = 'deltacommit' AND stream_id IS NOT NULL AND batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY commit_id) > 1
), counted AS (
  SELECT * FROM commits WHERE state = 'COMPLETED' AND action = 'deltacommit'
    AND commit_id NOT IN (SELECT commit_id FROM replays)
), at_a AS (
  SELECT uuid, name, age, dt, pt FROM (
    SELECT b.uuid, b.name, b.age, b.dt, b.pt, b._commit, b._seq FROM lake_base b
    JOIN (SELECT pt, max(_version) AS v FROM lake_base WHERE _version <= 200 GROUP BY pt) m
      ON b.pt IS NOT DISTINCT FROM m.pt AND b._version = m.v
    UNION ALL
    SELECT uuid, name, age, dt, pt, _commit, _seq FROM lake_changes
    WHERE _commit IN (SELECT commit_id FROM counted WHERE commit_id <= 200)
  )
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC NULLS LAST, _commit DESC, _seq DESC) = 1
), at_b AS (
  SELECT uuid, name, age, dt, pt FROM (
    SELECT b.uuid, b.name, b.age, b.dt, b.pt, b._commit, b._seq FROM lake_base b
    JOIN (SELECT pt, max(_version) AS v FROM lake_base WHERE _version <= 240 GROUP BY pt) m
      ON b.pt IS NOT DISTINCT FROM m.pt AND b._version = m.v
    UNION ALL
    SELECT uuid, name, age, dt, pt, _commit, _seq FROM lake_changes
    WHERE _commit IN (SELECT commit_id FROM counted WHERE commit_id <= 240)
  )
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC NULLS LAST, _commit DESC, _seq DESC) = 1
)
SELECT coalesce(a.uuid, b.uuid) AS uuid,
       CASE WHEN a.uuid IS NULL THEN 'insert' WHEN b.uuid IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.dt AS old_dt, b.dt AS new_dt, a.pt AS old_pt, b.pt AS new_pt,
       a.name AS old_name, b.name AS new_name, a.age AS old_age, b.age AS new_age
FROM at_a a FULL OUTER JOIN at_b b ON a.uuid = b.uuid
WHERE a.uuid IS NULL OR b.uuid IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.age IS DISTINCT FROM b.age
   OR a.dt IS DISTINCT FROM b.dt OR a.pt IS DISTINCT FROM b.pt
