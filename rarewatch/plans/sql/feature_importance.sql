WITH s AS (
  SELECT tree_id, feature_index, gain * list_sum(class_counts) AS raw FROM forest_nodes WHERE left_child >= 0 AND feature_index IS NOT NULL),
pt AS (SELECT tree_id, feature_index, sum(raw) AS raw FROM s GROUP BY tree_id, feature_index),
tt AS (SELECT tree_id, sum(raw) AS tot FROM pt GROUP BY tree_id),
nf AS (SELECT feature_index, sum(raw / tot) AS total FROM pt JOIN tt USING (tree_id) WHERE tot > 0 GROUP BY feature_index),
j AS (SELECT sc.feature_index, sc.feature, coalesce(nf.total, 0.0) AS total FROM scaler_stats sc LEFT JOIN nf USING (feature_index))
SELECT feature_index, feature, total / (SELECT sum(total) FROM j) AS importance FROM j
