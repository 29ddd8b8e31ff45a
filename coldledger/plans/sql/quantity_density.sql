WITH sample AS (
    SELECT quantity::DOUBLE AS x FROM dated_lines WHERE NOT is_car_maker AND quantity < 5000
), shape AS (
    SELECT min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM sample
    HAVING min(x) < max(x)
), grid AS (
    SELECT i::INT AS point_no, low - 3 * h + i * (high - low + 6 * h) / 199 AS quantity, h
    FROM shape, range(200) points (i)
)
SELECT point_no, quantity, avg(exp(-pow((quantity - x) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
FROM grid, sample
GROUP BY point_no, quantity
