WITH st AS (SELECT max(std) FILTER (WHERE feature_index = 0) AS s0, max(std) FILTER (WHERE feature_index = 1) AS s1, max(std) FILTER (WHERE feature_index = 2) AS s2, max(std) FILTER (WHERE feature_index = 3) AS s3, max(std) FILTER (WHERE feature_index = 4) AS s4, max(std) FILTER (WHERE feature_index = 5) AS s5, max(std) FILTER (WHERE feature_index = 6) AS s6, max(std) FILTER (WHERE feature_index = 7) AS s7 FROM scaler_stats)
SELECT a.record_id, [CASE WHEN st.s0 = 0 THEN 0.0 ELSE CAST(a."year" AS DOUBLE) / st.s0 END, CASE WHEN st.s1 = 0 THEN 0.0 ELSE CAST(a."day" AS DOUBLE) / st.s1 END, CASE WHEN st.s2 = 0 THEN 0.0 ELSE CAST(a."length" AS DOUBLE) / st.s2 END, CASE WHEN st.s3 = 0 THEN 0.0 ELSE CAST(a."weight" AS DOUBLE) / st.s3 END, CASE WHEN st.s4 = 0 THEN 0.0 ELSE CAST(a."count" AS DOUBLE) / st.s4 END, CASE WHEN st.s5 = 0 THEN 0.0 ELSE CAST(a."looped" AS DOUBLE) / st.s5 END, CASE WHEN st.s6 = 0 THEN 0.0 ELSE CAST(a."neighbors" AS DOUBLE) / st.s6 END, CASE WHEN st.s7 = 0 THEN 0.0 ELSE CAST(a."income" AS DOUBLE) / st.s7 END] AS scaled
FROM address_days a CROSS JOIN st
WHERE NOT (a."year" IS NULL) AND NOT (a."day" IS NULL) AND NOT (a."length" IS NULL) AND NOT (a."weight" IS NULL OR isnan(a."weight")) AND NOT (a."count" IS NULL) AND NOT (a."looped" IS NULL) AND NOT (a."neighbors" IS NULL) AND NOT (a."income" IS NULL OR isnan(a."income"))
