WITH g AS (
  SELECT value, min({'t': "timestamp", 'p': "partition", 'o': "offset"}) AS f, count(*) AS copies
  FROM topic_messages WHERE value IS NOT NULL GROUP BY value)
SELECT f.p AS "partition", f.o AS "offset", f.t AS "timestamp", value, copies FROM g
