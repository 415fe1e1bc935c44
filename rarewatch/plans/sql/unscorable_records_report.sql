SELECT record_id, n_bad, first_bad FROM (
  SELECT record_id, CAST(CAST(("year" IS NULL) AS INTEGER) + CAST(("day" IS NULL) AS INTEGER) + CAST(("length" IS NULL) AS INTEGER) + CAST(("weight" IS NULL OR isnan("weight")) AS INTEGER) + CAST(("count" IS NULL) AS INTEGER) + CAST(("looped" IS NULL) AS INTEGER) + CAST(("neighbors" IS NULL) AS INTEGER) + CAST(("income" IS NULL OR isnan("income")) AS INTEGER) AS INTEGER) AS n_bad,
         CASE WHEN ("year" IS NULL) THEN 'year' WHEN ("day" IS NULL) THEN 'day' WHEN ("length" IS NULL) THEN 'length' WHEN ("weight" IS NULL OR isnan("weight")) THEN 'weight' WHEN ("count" IS NULL) THEN 'count' WHEN ("looped" IS NULL) THEN 'looped' WHEN ("neighbors" IS NULL) THEN 'neighbors' WHEN ("income" IS NULL OR isnan("income")) THEN 'income' END AS first_bad
  FROM address_days) t
WHERE n_bad > 0
