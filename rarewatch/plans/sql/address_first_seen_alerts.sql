WITH RECURSIVE
st AS (SELECT max(std) FILTER (WHERE feature_index = 0) AS s0, max(std) FILTER (WHERE feature_index = 1) AS s1, max(std) FILTER (WHERE feature_index = 2) AS s2, max(std) FILTER (WHERE feature_index = 3) AS s3, max(std) FILTER (WHERE feature_index = 4) AS s4, max(std) FILTER (WHERE feature_index = 5) AS s5, max(std) FILTER (WHERE feature_index = 6) AS s6, max(std) FILTER (WHERE feature_index = 7) AS s7 FROM scaler_stats),
x AS (SELECT a.record_id, [CASE WHEN st.s0 = 0 THEN 0.0 ELSE CAST(a."year" AS DOUBLE) / st.s0 END, CASE WHEN st.s1 = 0 THEN 0.0 ELSE CAST(a."day" AS DOUBLE) / st.s1 END, CASE WHEN st.s2 = 0 THEN 0.0 ELSE CAST(a."length" AS DOUBLE) / st.s2 END, CASE WHEN st.s3 = 0 THEN 0.0 ELSE CAST(a."weight" AS DOUBLE) / st.s3 END, CASE WHEN st.s4 = 0 THEN 0.0 ELSE CAST(a."count" AS DOUBLE) / st.s4 END, CASE WHEN st.s5 = 0 THEN 0.0 ELSE CAST(a."looped" AS DOUBLE) / st.s5 END, CASE WHEN st.s6 = 0 THEN 0.0 ELSE CAST(a."neighbors" AS DOUBLE) / st.s6 END, CASE WHEN st.s7 = 0 THEN 0.0 ELSE CAST(a."income" AS DOUBLE) / st.s7 END] AS sc FROM address_days a CROSS JOIN st WHERE NOT (a."year" IS NULL) AND NOT (a."day" IS NULL) AND NOT (a."length" IS NULL) AND NOT (a."weight" IS NULL OR isnan(a."weight")) AND NOT (a."count" IS NULL) AND NOT (a."looped" IS NULL) AND NOT (a."neighbors" IS NULL) AND NOT (a."income" IS NULL OR isnan(a."income"))),
trees AS (SELECT DISTINCT tree_id FROM forest_nodes),
walk(record_id, sc, tree_id, node_id) AS (
  SELECT x.record_id, x.sc, t.tree_id, 0 FROM x CROSS JOIN trees t
  UNION ALL
  SELECT w.record_id, w.sc, w.tree_id,
         CASE WHEN w.sc[n.feature_index + 1] <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child >= 0),
leaves AS (
  SELECT w.record_id, w.tree_id, n.class_counts[1] / (n.class_counts[1] + n.class_counts[2]) AS safe_share,
         n.class_counts[2] / (n.class_counts[1] + n.class_counts[2]) AS threat_share
  FROM walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child < 0),
scores AS (
  -- trees summed in tree order, as the saved forest adds them
  SELECT record_id, list_sum(list(safe_share ORDER BY tree_id)) AS raw0,
         list_sum(list(threat_share ORDER BY tree_id)) AS raw1, count(*) AS n_trees
  FROM leaves GROUP BY record_id),
alerts AS (
  SELECT a.address, min({'y': a.year, 'd': a.day}) AS first_alert
  FROM scores s JOIN address_days a USING (record_id)
  WHERE a.address IS NOT NULL AND CAST(CAST(raw1 / n_trees AS FLOAT) AS DOUBLE) > 0.3
  GROUP BY a.address),
threats AS (
  SELECT address, min({'y': year, 'd': day}) AS first_threat
  FROM address_days
  WHERE address IS NOT NULL AND label IS NOT NULL AND label <> 'white' AND year IS NOT NULL AND day IS NOT NULL
  GROUP BY address),
j AS (
  SELECT coalesce(al.address, t.address) AS address, al.first_alert, t.first_threat
  FROM alerts al FULL OUTER JOIN threats t ON al.address = t.address)
SELECT address,
       first_alert.y AS first_alert_year, first_alert.d AS first_alert_day,
       first_threat.y AS first_threat_year, first_threat.d AS first_threat_day,
       CAST((make_date(first_threat.y, 1, 1) + (first_threat.d - 1)) - (make_date(first_alert.y, 1, 1) + (first_alert.d - 1)) AS INTEGER) AS lead_days
FROM j
