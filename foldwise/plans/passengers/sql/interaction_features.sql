WITH RECURSIVE valid AS (
    SELECT false AS is_new, * FROM (${typed_ingest}) WHERE bad_column IS NULL
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM (${typed_new}) WHERE bad_column IS NULL
), base AS (
    SELECT is_new, passenger_id,
           ['sex', 'age'] || ['pclass=' || c FOR c IN classes] || ['fare', 'sib_sp', 'parch'] AS names,
           [sex, age] || [(pclass = c)::DOUBLE FOR c IN classes] || [fare, sib_sp, parch] AS inputs
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT pclass)) FROM valid WHERE NOT is_new) AS classes FROM valid)
), products AS (
    SELECT *, 0::BIGINT AS last, []::TEXT[] AS factors, 1::DOUBLE AS x FROM base
    UNION ALL
    SELECT is_new, passenger_id, names, inputs, next, factors || [names[next]], x * inputs[next]
    FROM (SELECT *, unnest(generate_series(last + 1, len(names))) AS next FROM products WHERE len(factors) < 3)
), scales AS (
    SELECT factors, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM products WHERE NOT is_new GROUP BY factors HAVING min(x) < max(x)
)
SELECT passenger_id, array_to_string(factors, '*') AS feature, (x - mean) / deviation AS value
FROM products JOIN scales USING (factors)
WHERE is_new
UNION ALL
SELECT passenger_id, 'bias', 1 FROM valid WHERE is_new
