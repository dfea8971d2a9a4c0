WITH cells AS (
    SELECT id, label, unnest(pixels) AS pixel, generate_subscripts(pixels, 1) AS position FROM (${valid_faces})
), centres AS (
    SELECT label AS centre_label, position, avg(pixel) AS mean FROM cells GROUP BY ALL
)
SELECT id, centre_label, sqrt(sum((pixel - mean) * (pixel - mean))) AS distance,
       row_number() OVER (PARTITION BY id ORDER BY distance, centre_label) = 1 AS is_nearest
FROM cells JOIN centres USING (position)
GROUP BY id, centre_label
