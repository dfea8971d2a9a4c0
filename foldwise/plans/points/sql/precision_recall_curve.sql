SELECT threshold, tp, fp, tp / (tp + fp) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score
FROM (${threshold_counts})
