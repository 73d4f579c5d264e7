-- on staged sales
-- Dated rows more than 30 days before the latest date loaded ahead of them.
, dated AS (
    SELECT source_row_id, sale_date FROM staged WHERE sale_date IS NOT NULL
),
marked AS (
    SELECT source_row_id, sale_date,
           MAX(sale_date) OVER (ORDER BY source_row_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max_date
    FROM dated
)
SELECT source_row_id, sale_date, running_max_date,
       CAST(running_max_date - sale_date AS INTEGER) AS days_late
FROM marked
WHERE running_max_date IS NOT NULL AND running_max_date - sale_date > 30
