SELECT address,
       count(*) FILTER (WHERE label = 'white') AS n_safe,
       count(*) FILTER (WHERE label <> 'white') AS n_threat,
       count(DISTINCT CASE WHEN label <> 'white' THEN label END) AS n_families
FROM address_days
WHERE address IS NOT NULL AND label IS NOT NULL
GROUP BY address
HAVING count(*) FILTER (WHERE label = 'white') > 0 AND count(*) FILTER (WHERE label <> 'white') > 0
