SELECT record_id, model, scored_at, CAST(probability[2] AS FLOAT) AS "Certainty",
       CASE WHEN CAST(CAST(probability[2] AS FLOAT) AS DOUBLE) > 0.3 THEN '⚠️ RANSOMWARE' ELSE '✅ SAFE' END AS "Status"
FROM model_outputs
WHERE len(probability) = 2
   OR (probability IS NULL AND model IN (SELECT model FROM model_outputs WHERE len(probability) = 2))
