SELECT unnest(columns) AS column_name, levels, required
FROM (VALUES
    (['fireplace_qu', 'garage_qual', 'garage_cond', 'pool_qc', 'kitchen_qual', 'bsmt_qual', 'bsmt_cond'],
     ['NA', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], false),
    (['exter_qual', 'exter_cond'], ['NA', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], true),
    (['alley'], ['NA', 'Grvl', 'Pave'], false),
    (['lot_shape'], ['IR3', 'IR2', 'IR1', 'Reg'], true),
    (['lot_config'], ['Inside', 'Corner', 'CulDSac', 'FR2', 'FR3'], true),
    (['bldg_type'], ['1Fam', '2fmCon', 'Duplex', 'TwnhsE', 'Twnhs'], true),
    (['roof_style'], ['Flat', 'Gable', 'Gambrel', 'Hip', 'Mansard', 'Shed'], true),
    (['foundation'], ['BrkTil', 'CBlock', 'PConc', 'Slab', 'Stone', 'Wood'], true)
) AS declared (columns, levels, required)
