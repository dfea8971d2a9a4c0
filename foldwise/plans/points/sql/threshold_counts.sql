SELECT DISTINCT score AS threshold,
       (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
       sum(label) OVER () - tp AS fn, sum(1 - label) OVER () - fp AS tn
FROM (${scores})
WINDOW falling AS (ORDER BY score DESC)
