WITH logs AS (SELECT DISTINCT * FROM model_outputs WHERE len(probability) = 2)
SELECT model, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n_rows,
       avg(probability[2]) AS mean_probability,
       count(*) FILTER (WHERE CAST(CAST(probability[2] AS FLOAT) AS DOUBLE) > 0.3)::DOUBLE / count(*) AS alert_rate
FROM logs GROUP BY model, CAST(timezone('UTC', scored_at) AS DATE)
