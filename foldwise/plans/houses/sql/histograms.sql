WITH numbers AS (
    SELECT column_name, finite AS x FROM (${number_cells}) WHERE NOT is_new AND finite IS NOT NULL
), ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor(10 * (x - lo) / (hi - lo)), 9) AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
