SELECT threshold, fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr FROM (${threshold_counts})
