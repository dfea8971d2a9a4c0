-- The distinct `records` with typed values, or with the first field that cannot be read.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN survived SIMILAR TO ' *[+-]?\d{1,9} *' IS NOT TRUE THEN 'survived'
                WHEN pclass SIMILAR TO ' *[+-]?\d{1,9} *' IS NOT TRUE THEN 'pclass'
                WHEN age != '' AND age NOT SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *' THEN 'age'
                WHEN sib_sp SIMILAR TO ' *[+-]?\d{1,9} *' IS NOT TRUE THEN 'sib_sp'
                WHEN parch SIMILAR TO ' *[+-]?\d{1,9} *' IS NOT TRUE THEN 'parch'
                WHEN fare != '' AND fare NOT SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *' THEN 'fare'
                WHEN embarked NOT IN ('', 'C', 'Q', 'S') THEN 'embarked' END AS bad_column
    FROM records
)
SELECT passenger_id, (try_cast(survived AS INT) != 0)::INT AS survived, try_cast(pclass AS INT) AS pclass,
       CASE sex WHEN 'male' THEN -1 ELSE 1 END AS sex, coalesce(try_cast(age AS DOUBLE), 40) AS age,
       try_cast(sib_sp AS INT) AS sib_sp, try_cast(parch AS INT) AS parch,
       coalesce(try_cast(fare AS DOUBLE), 15) AS fare,
       CASE embarked WHEN 'C' THEN 1 WHEN 'S' THEN 3 ELSE 2 END AS embarked, bad_column
FROM checked
WHERE bad_column IS NULL
UNION ALL BY NAME
SELECT passenger_id, bad_column FROM checked WHERE bad_column IS NOT NULL
