WITH msg AS (
  SELECT * FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), txt AS (
  SELECT *, try(decode(value)) AS t FROM msg
), parts AS (
  SELECT *, CASE WHEN t IS NOT NULL AND t <> '' THEN string_split(rtrim(t, ','), ',') END AS p
  FROM txt
), decoded AS (
  SELECT "partition", "offset", "timestamp", value, t, p,
         p[1] AS uuid, p[2] AS name, p[5] AS pt,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN try_cast(p[4] AS BIGINT) END AS dt
  FROM parts
), good AS (
  SELECT "partition", "offset", "timestamp", uuid, name, age, dt, pt FROM decoded
  WHERE len(p) >= 5 AND uuid <> '' AND age IS NOT NULL AND dt IS NOT NULL
)
SELECT m."partition", CAST(m."timestamp" AS DATE) AS day, count(*) AS messages,
       count(*) - count(g.uuid) AS bad
FROM msg m LEFT JOIN good g ON m."partition" = g."partition" AND m."offset" = g."offset"
GROUP BY ALL
