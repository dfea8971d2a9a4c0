WITH raw AS (
    SELECT id, [age, medu, fedu, traveltime, studytime, failures, famrel, freetime, goout, dalc, health,
                absences, g1, g2, g3]::DOUBLE[] AS numbers
    FROM students
), filled AS (
    SELECT id, position, coalesce(number, median(number) OVER (PARTITION BY position), 0) AS number
    FROM (SELECT id, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS position FROM raw)
)
SELECT id, [1] || x || flatten([[x[i] * x[j] FOR j IN range(i, 16)] FOR i IN range(1, 16)]) AS features
FROM (SELECT id, list(number ORDER BY position) AS x FROM filled GROUP BY id)
