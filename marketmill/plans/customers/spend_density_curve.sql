WITH spends AS (
    SELECT cents / 100 AS spend FROM $person_spend
), grid AS (
    SELECT unnest(range(200))::INT AS point, min(spend) AS low, max(spend) AS high,
           stddev_samp(spend) * pow(count(*), -0.2) AS h
    FROM spends HAVING count(DISTINCT spend) > 1
), curve AS (
    SELECT point, x, h, (SELECT avg(exp(-pow((x - spend) / h, 2) / 2)) FROM spends) / h / sqrt(2 * pi()) AS height
    FROM (SELECT *, low + (high - low) * point / 199 AS x FROM grid)
)
SELECT point, x, if(height < 1e-12, 0, height) AS density, h AS bandwidth FROM curve
