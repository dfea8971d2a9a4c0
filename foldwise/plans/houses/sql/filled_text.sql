-- Every text cell of `sales`, with gaps filled from the labelled sales among them.
WITH cells AS (
    SELECT is_new, id, column_name, nullif(nullif(cell, ''), 'NA') AS cell
    FROM sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        alley, bldg_type, bsmt_cond, bsmt_exposure, bsmt_qual, central_air, condition1, exter_cond,
        exter_qual, fence, fireplace_qu, foundation, functional, garage_cond, garage_finish, garage_qual,
        garage_type, house_style, kitchen_qual, land_contour, lot_config, lot_shape, mas_vnr_type, ms_zoning,
        neighborhood, pool_qc, roof_style, sale_condition, sale_type, street))
), usual AS (
    SELECT column_name, cell AS most_frequent
    FROM cells
    WHERE NOT is_new AND cell IS NOT NULL AND column_name IN (
        'kitchen_qual', 'functional', 'sale_type', 'ms_zoning', 'bsmt_exposure', 'bsmt_qual', 'bsmt_cond')
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT is_new, id, column_name, cell IS NULL AS was_missing,
       coalesce(cell, most_frequent, if(column_name = 'mas_vnr_type', 'None', 'NA')) AS value
FROM cells LEFT JOIN usual USING (column_name)
