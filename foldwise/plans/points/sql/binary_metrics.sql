SELECT count(*) FILTER (label = 1 AND score > 0) AS tp, count(*) FILTER (label = 0 AND score > 0) AS fp,
       count(*) FILTER (label = 1 AND score <= 0) AS fn, count(*) FILTER (label = 0 AND score <= 0) AS tn,
       (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       avg(if(score > 40, score, ln(1 + exp(score))) - label * score) AS log_loss
FROM (${scores})
