WITH in_force AS (
    SELECT load_date,
           (SELECT max(c.load_date) FROM ${catalogue_dates} c WHERE c.load_date <= d.load_date) AS catalogue_date
    FROM (SELECT DISTINCT load_date FROM batch_records) d
)
SELECT d.load_date, category, count(*) AS line_count, sum(price) AS total_sales
FROM in_force d
JOIN ${dated_catalogues} p ON p.load_date = d.catalogue_date
JOIN ${dated_lines} l ON l.product_id = p.product_id AND l.load_date <= d.load_date
GROUP BY ALL
