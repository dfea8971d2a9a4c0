WITH sales AS (
    SELECT * FROM (${all_sales}) ANTI JOIN (${validation}) USING (is_new, id)
), numbers AS (
    SELECT is_new, id, column_name AS feature, finite AS x
    FROM (${number_cells})
    WHERE column_name NOT IN (
        'sale_price', 'ms_sub_class', 'three_ssn_porch', 'bsmt_fin_sf2', 'bsmt_half_bath', 'misc_val',
        'yr_sold', 'mo_sold', 'year_remod_add')
    UNION ALL
    SELECT is_new, id, unnest(['sold_months', 'remodeled_ago']), unnest([sold_months, remodeled_ago])
    FROM (${derived_columns})
    UNION ALL
    SELECT is_new, id, column_name, list_position(levels, value) - 1
    FROM (${filled_text}) JOIN (${levels}) USING (column_name)
), filled AS (
    SELECT is_new, id, feature, coalesce(x, median(x) FILTER (NOT is_new) OVER (PARTITION BY feature)) AS x
    FROM numbers SEMI JOIN sales USING (is_new, id)
), scales AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) < max(x) AS varies
    FROM filled WHERE NOT is_new GROUP BY feature
)
SELECT id, feature,
       CASE WHEN feature IN ('exter_qual', 'exter_cond') THEN x
            WHEN varies THEN (x - mean) / deviation ELSE 0 END AS value
FROM filled JOIN scales USING (feature)
WHERE is_new
UNION ALL
SELECT id, column_name || '=' || value, 1 FROM (${indicator_slots}) WHERE slot IS NOT NULL
