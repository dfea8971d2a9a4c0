SELECT column_name, kind, count(text) AS n_present, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS lowest, quantile_cont(number, 0.25) AS q1, median(number) AS median,
       quantile_cont(number, 0.75) AS q3, max(number) AS highest
FROM (${answer_cells})
GROUP BY column_name, kind
