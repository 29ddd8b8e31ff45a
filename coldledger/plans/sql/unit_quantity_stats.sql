SELECT
    if(quantity_units = 'SET', 'SET', 'other') AS unit_group,
    count(*) AS line_count,
    avg(quantity) AS quantity_mean,
    stddev_samp(quantity) AS quantity_std
FROM dated_lines
WHERE NOT is_car_maker
GROUP BY ALL
