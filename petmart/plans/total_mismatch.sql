-- on staged sales
-- Charged totals against quantity times unit price, both exact and rounded
-- half up to cents, per product category.
, checked AS (
    SELECT product_category,
           ROUND(CAST(product_price AS DECIMAL(24, 6)) * sale_quantity, 2) AS expected,
           ROUND(CAST(sale_total_price AS DECIMAL(24, 6)), 2) AS actual
    FROM staged
    WHERE sale_quantity IS NOT NULL AND product_price IS NOT NULL AND sale_total_price IS NOT NULL
)
SELECT product_category,
       COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE actual < expected) AS under_rows,
       COUNT(*) FILTER (WHERE actual > expected) AS over_rows,
       CAST(COALESCE(SUM(expected - actual) FILTER (WHERE actual < expected), 0) AS DOUBLE) AS amount_under
FROM checked
GROUP BY product_category
