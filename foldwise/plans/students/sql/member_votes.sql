WITH answers AS (
    SELECT id, walc, unnest(['dalc', 'goout', 'famrel']) AS member, unnest([dalc, goout, famrel]) AS answer
    FROM students WHERE walc IS NOT NULL
), models AS (
    SELECT member, answer, walc AS class, count(*) / sum(count(*)) OVER (PARTITION BY member, answer) AS chance
    FROM answers GROUP BY member, answer, walc
), chances AS (
    SELECT id, models.member, class, chance
    FROM answers JOIN models ON answers.member = models.member AND answers.answer IS NOT DISTINCT FROM models.answer
), choices AS (
    SELECT id, first(class ORDER BY chance DESC, class) FILTER (member = 'dalc') AS by_dalc,
           first(class ORDER BY chance DESC, class) FILTER (member = 'goout') AS by_goout,
           first(class ORDER BY chance DESC, class) FILTER (member = 'famrel') AS by_famrel
    FROM chances GROUP BY id
), soft AS (
    SELECT id, class AS soft_vote, sum(chance) / 3 AS soft_probability
    FROM chances GROUP BY id, class
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(soft_probability, 13) DESC, class) = 1
)
SELECT id, by_dalc, by_goout, by_famrel,
       CASE WHEN by_dalc IN (by_goout, by_famrel) THEN by_dalc WHEN by_goout = by_famrel THEN by_goout
            ELSE least(by_dalc, by_goout, by_famrel) END AS hard_vote,
       soft_vote, soft_probability
FROM choices JOIN soft USING (id)
