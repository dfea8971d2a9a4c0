WITH fields AS (
    SELECT column_name, CASE WHEN text NOT IN ('', 'NA', 'NaN', 'nan') THEN text END AS field
    FROM (SELECT COLUMNS(*)::TEXT FROM houses) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), places AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE houses)
)
SELECT column_name, ordinal,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count(field) > 0 AND count(try_cast(field AS DOUBLE)) = count(field) THEN 'double'
            ELSE 'string' END AS kind,
       count(field) AS n_present, count(*) - count(field) AS n_missing
FROM fields JOIN places USING (column_name)
GROUP BY column_name, ordinal
