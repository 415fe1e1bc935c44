SELECT record_id, [CAST("year" AS DOUBLE), CAST("day" AS DOUBLE), CAST("length" AS DOUBLE), CAST("weight" AS DOUBLE), CAST("count" AS DOUBLE), CAST("looped" AS DOUBLE), CAST("neighbors" AS DOUBLE), CAST("income" AS DOUBLE)] AS features
FROM address_days
WHERE NOT ("year" IS NULL) AND NOT ("day" IS NULL) AND NOT ("length" IS NULL) AND NOT ("weight" IS NULL OR isnan("weight")) AND NOT ("count" IS NULL) AND NOT ("looped" IS NULL) AND NOT ("neighbors" IS NULL) AND NOT ("income" IS NULL OR isnan("income"))
