WITH matrix AS {{confusion_metrics}},
outcomes AS (
    SELECT 'Normal' AS report_line, tn AS tp, fn AS fp, fp AS fn FROM matrix
    UNION ALL
    SELECT 'Anomaly', tp, fp, fn FROM matrix
), classes AS (SELECT *, tp + fn AS support FROM {{detection_scores}})
SELECT report_line, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT 'accuracy', coalesce(sum(tp) / nullif(sum(support), 0), 0) AS share, share, share,
       sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(COLUMNS('_score') * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT
FROM classes
