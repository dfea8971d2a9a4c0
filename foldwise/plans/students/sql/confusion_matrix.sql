WITH counts AS (
    SELECT walc AS actual, dalc AS predicted, count(*) AS seen
    FROM students WHERE walc IS NOT NULL AND dalc IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT list(actual) AS every FROM (SELECT actual FROM counts UNION SELECT predicted FROM counts)
), cells AS (
    SELECT actual, unnest(every) AS predicted FROM (SELECT unnest(every) AS actual, every FROM classes)
)
SELECT actual, predicted, coalesce(seen, 0) AS n,
       if(actual = predicted, 0, n / sum(seen) OVER (PARTITION BY actual)) AS error_rate
FROM cells LEFT JOIN counts USING (actual, predicted)
