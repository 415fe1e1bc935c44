SELECT address,
       count(*) AS n_rows,
       count(*) FILTER (WHERE label IS DISTINCT FROM 'white') AS n_threat,
       CAST(min(CASE WHEN year IS NOT NULL AND day IS NOT NULL THEN year * 1000 + day END) // 1000 AS INTEGER) AS first_year,
       CAST(min(CASE WHEN year IS NOT NULL AND day IS NOT NULL THEN year * 1000 + day END) % 1000 AS INTEGER) AS first_day,
       CAST(max(CASE WHEN year IS NOT NULL AND day IS NOT NULL THEN year * 1000 + day END) // 1000 AS INTEGER) AS last_year,
       CAST(max(CASE WHEN year IS NOT NULL AND day IS NOT NULL THEN year * 1000 + day END) % 1000 AS INTEGER) AS last_day,
       sum(CASE WHEN NOT isnan(income) THEN income END) AS total_income,
       count(DISTINCT label) AS n_labels
FROM address_days
WHERE address IS NOT NULL
GROUP BY address
