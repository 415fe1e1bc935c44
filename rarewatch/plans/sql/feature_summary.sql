-- one row per model feature, in feature order
SELECT 0 AS feature_index, 'year' AS feature,
       count(CASE WHEN NOT ("year" IS NULL) THEN CAST("year" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "year" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("year" IS NULL) THEN CAST("year" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("year" IS NULL) THEN CAST("year" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("year" IS NULL) THEN CAST("year" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("year" IS NULL) THEN CAST("year" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 1 AS feature_index, 'day' AS feature,
       count(CASE WHEN NOT ("day" IS NULL) THEN CAST("day" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "day" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("day" IS NULL) THEN CAST("day" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("day" IS NULL) THEN CAST("day" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("day" IS NULL) THEN CAST("day" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("day" IS NULL) THEN CAST("day" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 2 AS feature_index, 'length' AS feature,
       count(CASE WHEN NOT ("length" IS NULL) THEN CAST("length" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "length" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("length" IS NULL) THEN CAST("length" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("length" IS NULL) THEN CAST("length" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("length" IS NULL) THEN CAST("length" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("length" IS NULL) THEN CAST("length" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 3 AS feature_index, 'weight' AS feature,
       count(CASE WHEN NOT ("weight" IS NULL OR isnan("weight")) THEN CAST("weight" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "weight" IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan("weight")) AS n_nan,
       min(CASE WHEN NOT ("weight" IS NULL OR isnan("weight")) THEN CAST("weight" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("weight" IS NULL OR isnan("weight")) THEN CAST("weight" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("weight" IS NULL OR isnan("weight")) THEN CAST("weight" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("weight" IS NULL OR isnan("weight")) THEN CAST("weight" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 4 AS feature_index, 'count' AS feature,
       count(CASE WHEN NOT ("count" IS NULL) THEN CAST("count" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "count" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("count" IS NULL) THEN CAST("count" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("count" IS NULL) THEN CAST("count" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("count" IS NULL) THEN CAST("count" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("count" IS NULL) THEN CAST("count" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 5 AS feature_index, 'looped' AS feature,
       count(CASE WHEN NOT ("looped" IS NULL) THEN CAST("looped" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "looped" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("looped" IS NULL) THEN CAST("looped" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("looped" IS NULL) THEN CAST("looped" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("looped" IS NULL) THEN CAST("looped" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("looped" IS NULL) THEN CAST("looped" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 6 AS feature_index, 'neighbors' AS feature,
       count(CASE WHEN NOT ("neighbors" IS NULL) THEN CAST("neighbors" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "neighbors" IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       min(CASE WHEN NOT ("neighbors" IS NULL) THEN CAST("neighbors" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("neighbors" IS NULL) THEN CAST("neighbors" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("neighbors" IS NULL) THEN CAST("neighbors" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("neighbors" IS NULL) THEN CAST("neighbors" AS DOUBLE) END) AS stddev
FROM address_days
UNION ALL
SELECT 7 AS feature_index, 'income' AS feature,
       count(CASE WHEN NOT ("income" IS NULL OR isnan("income")) THEN CAST("income" AS DOUBLE) END) AS n_present,
       count(*) FILTER (WHERE "income" IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan("income")) AS n_nan,
       min(CASE WHEN NOT ("income" IS NULL OR isnan("income")) THEN CAST("income" AS DOUBLE) END) AS "min", max(CASE WHEN NOT ("income" IS NULL OR isnan("income")) THEN CAST("income" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT ("income" IS NULL OR isnan("income")) THEN CAST("income" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT ("income" IS NULL OR isnan("income")) THEN CAST("income" AS DOUBLE) END) AS stddev
FROM address_days
