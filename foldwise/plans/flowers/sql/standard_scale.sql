WITH cells AS (
    SELECT id, (generate_subscripts(features, 1) - 1)::INT AS pos, unnest(features) AS x
    FROM flowers
    WHERE label IS NOT NULL AND len(features) = 4 AND len([f FOR f IN features IF isfinite(f)]) = 4
)
SELECT id, pos, avg(x) OVER same AS mean, stddev_pop(x) OVER same AS std,
       if(std > 0, (x - mean) / std, 0) AS scaled, scaled * std + mean AS restored
FROM cells
WINDOW same AS (PARTITION BY pos)
