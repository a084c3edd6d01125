WITH msg AS (
  SELECT * FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), raw AS (
  SELECT "partition", count(*) AS n FROM feed_messages GROUP BY ALL
), scan AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM msg
)
SELECT s."partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       any_value(r.n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE "timestamp" < prev) AS time_regressions,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM scan s JOIN raw r ON s."partition" = r."partition"
GROUP BY s."partition"
