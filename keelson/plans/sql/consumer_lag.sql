WITH bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM feed_messages GROUP BY ALL
), saved AS (
  SELECT group_id, topic, "partition", "offset" AS saved FROM feed_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, "offset" DESC) = 1
), pairs AS (
  SELECT g.group_id, b.* FROM (SELECT DISTINCT group_id FROM feed_offsets) g CROSS JOIN bounds b
), resumed AS (
  SELECT p.group_id, p."partition", p.end_offset,
         CASE WHEN s.saved IS NULL OR s.saved < p.earliest OR s.saved > p.end_offset THEN p.earliest ELSE s.saved END AS resume_offset
  FROM pairs p LEFT JOIN saved s ON s.group_id = p.group_id AND s.topic = p.topic AND s."partition" = p."partition"
)
SELECT group_id, "partition", resume_offset, end_offset, end_offset - resume_offset AS lag FROM resumed
