-- on staged sales
-- E-mails that differ only in letter case, split over several customer keys.
SELECT lower(customer_email) AS normalized_email,
       COUNT(DISTINCT customer_email) AS email_variants,
       COUNT(DISTINCT customer_nk) AS natural_keys,
       COUNT(*) AS rows
FROM keyed
WHERE customer_email IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT customer_email) >= 2
