WITH c AS (
  SELECT count(*) FILTER (WHERE label IS DISTINCT FROM 'white') AS n_threat,
         count(*) FILTER (WHERE label = 'white') AS n_safe
  FROM address_days)
SELECT n_threat, n_safe, least(1.0, n_threat::DOUBLE / n_safe) AS ratio FROM c
