WITH logs AS (SELECT DISTINCT * FROM model_outputs),
kinds AS (
  SELECT model, CASE WHEN max(len(probability)) = 2 THEN 'binary' WHEN max(len(probability)) > 2 THEN 'multiclass' END AS kind
  FROM logs GROUP BY model),
p AS (
  SELECT l.*, a.address, a.label, k.kind, CASE WHEN a.label = 'white' THEN 0 ELSE 1 END AS truth
  FROM logs l JOIN address_days a USING (record_id) JOIN kinds k USING (model)),
c AS (
  SELECT model, kind,
         CASE WHEN kind = 'binary' THEN CAST(truth AS VARCHAR) ELSE label END AS true_class,
         CASE WHEN kind = 'binary' THEN CAST(CAST(prediction AS INTEGER) AS VARCHAR) ELSE predicted_label END AS predicted_class
  FROM p WHERE prediction IS NOT NULL),
s AS (SELECT model, probability[2] AS score, truth FROM p WHERE kind = 'binary' AND probability IS NOT NULL),
g AS (
  SELECT model, score, count(*) FILTER (WHERE truth = 1) AS pos, count(*) FILTER (WHERE truth = 0) AS neg
  FROM s GROUP BY model, score),
w AS (
  SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS "P"
  FROM g),
pt AS (
  SELECT model, score, tp / "P" AS recall, tp / (tp + fp) AS prec,
         lag(tp / "P") OVER (PARTITION BY model ORDER BY score DESC) AS prev_recall,
         lag(tp / (tp + fp)) OVER (PARTITION BY model ORDER BY score DESC) AS prev_prec,
         "P"
  FROM w)
SELECT model, count(*) AS n_points,
       CASE WHEN max("P") > 0 THEN sum((recall - coalesce(prev_recall, 0)) * (prec + coalesce(prev_prec, prec)) / 2) END AS area
FROM pt GROUP BY model
