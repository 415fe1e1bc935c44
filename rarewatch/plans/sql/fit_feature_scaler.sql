-- sample standard deviation over scorable rows; 0 below two rows
SELECT 0 AS feature_index, 'year' AS feature, coalesce(stddev_samp(CAST("year" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 1 AS feature_index, 'day' AS feature, coalesce(stddev_samp(CAST("day" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 2 AS feature_index, 'length' AS feature, coalesce(stddev_samp(CAST("length" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 3 AS feature_index, 'weight' AS feature, coalesce(stddev_samp(CAST("weight" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 4 AS feature_index, 'count' AS feature, coalesce(stddev_samp(CAST("count" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 5 AS feature_index, 'looped' AS feature, coalesce(stddev_samp(CAST("looped" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 6 AS feature_index, 'neighbors' AS feature, coalesce(stddev_samp(CAST("neighbors" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
UNION ALL
SELECT 7 AS feature_index, 'income' AS feature, coalesce(stddev_samp(CAST("income" AS DOUBLE)), 0.0) AS std FROM address_days WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
