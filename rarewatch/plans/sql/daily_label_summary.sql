SELECT year, day,
       count(*) AS n_rows,
       count(*) FILTER (WHERE label = 'white') AS n_safe,
       count(*) FILTER (WHERE label IS NOT NULL AND label <> 'white') AS n_threat,
       count(*) FILTER (WHERE label IS NULL) AS n_unlabelled,
       sum(CASE WHEN NOT isnan(income) THEN income END) AS total_income
FROM address_days
GROUP BY year, day
