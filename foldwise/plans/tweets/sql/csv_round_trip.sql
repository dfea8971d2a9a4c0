SELECT id, nullif(nullif(keyword, ''), 'NA') AS keyword, nullif(nullif(location, ''), 'NA') AS location,
       nullif(nullif(text, ''), 'NA') AS text, target
FROM tweets
