SELECT is_new, id, ms_sub_class::TEXT AS ms_sub_class,
       CASE WHEN mo_sold BETWEEN 1 AND 12 THEN (yr_sold::BIGINT - 2006) * 12 + mo_sold - 1 END AS sold_months,
       (SELECT max(year_remod_add)::BIGINT FROM houses) - year_remod_add AS remodeled_ago
FROM (${all_sales})
