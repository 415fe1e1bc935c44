WITH w AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM topic_messages)
SELECT "partition", count(*) AS n_messages,
       count(*) FILTER (WHERE "timestamp" < prev) AS n_late,
       max(CASE WHEN "timestamp" < prev THEN epoch_us(prev) - epoch_us("timestamp") END) / 1e6 AS max_lateness_seconds,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM w GROUP BY "partition"
