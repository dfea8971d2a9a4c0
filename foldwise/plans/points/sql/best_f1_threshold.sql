SELECT threshold, 2 * tp / (2 * tp + fp + fn) AS f1, tp / (tp + fp) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM (${threshold_counts})
ORDER BY f1 DESC, threshold
LIMIT 1
