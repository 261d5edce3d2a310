FROM $silver_sales
UNION ALL
SELECT * EXCLUDE (extracted_at), TIMESTAMP '2026-04-01' FROM $cleansed_sales_feed
