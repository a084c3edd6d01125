WITH msg AS (
  SELECT * FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), txt AS (
  SELECT try(decode(value)) AS t FROM msg
)
SELECT CAST(CASE WHEN rtrim(t, ',') = '' THEN 0 ELSE len(string_split(rtrim(t, ','), ',')) END AS INTEGER) AS fields,
       count(*) AS messages
FROM txt WHERE t IS NOT NULL
GROUP BY 1
