WITH valid AS (
    SELECT * FROM students
    WHERE walc BETWEEN 1 AND 5 AND sex IN ('F', 'M') AND pstatus IN ('T', 'A') AND address IN ('U', 'R')
), numbers AS (
    SELECT id, column_name AS feature, number FROM (${answer_cells}) WHERE kind = 'numeric' AND feature != 'walc'
    UNION ALL
    SELECT id, column_name, flag FROM (${yes_no_flags})
), filled AS (
    SELECT id, feature, coalesce(number, median(number) OVER (PARTITION BY feature)) AS x
    FROM numbers SEMI JOIN valid USING (id)
)
SELECT id, feature, coalesce((x - avg(x) OVER same) / nullif(stddev_pop(x) OVER same, 0), 0) AS value
FROM filled
WINDOW same AS (PARTITION BY feature)
UNION ALL
SELECT id, unnest(['pstatus=T', 'pstatus=A', 'address=U', 'address=R', 'sex=F', 'sex=M']),
       unnest([pstatus = 'T', pstatus = 'A', address = 'U', address = 'R', sex = 'F', sex = 'M'])::DOUBLE
FROM valid
