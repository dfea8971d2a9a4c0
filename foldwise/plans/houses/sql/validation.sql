WITH sales AS (${all_sales}),
checks AS (
    SELECT is_new, id, column_name, was_missing AS missing,
           if(was_missing, NOT required, list_contains(levels, value)) AS passes
    FROM (${filled_text}) JOIN (${levels}) USING (column_name)
    UNION ALL
    SELECT is_new, id, 'ms_sub_class', ms_sub_class IS NULL, list_contains(${dwelling_codes}, ms_sub_class)
    FROM sales
    UNION ALL
    SELECT is_new, id, 'mo_sold', mo_sold IS NULL, mo_sold BETWEEN 1 AND 12 FROM sales
    UNION ALL
    SELECT is_new, id, 'yr_sold', true, yr_sold IS NOT NULL FROM sales
    UNION ALL
    SELECT false, id, 'sale_price', coalesce(isnan(sale_price), true), isfinite(sale_price) FROM houses
)
SELECT is_new, id, column_name, if(missing, 'missing', 'unknown') AS reason FROM checks WHERE passes IS NOT TRUE
