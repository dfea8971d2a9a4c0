SELECT label, features[1] + 0 AS score
FROM points
WHERE label IN (0, 1) AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])
