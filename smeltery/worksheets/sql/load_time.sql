SELECT extracted_at, (DATE '2026-04-01' - extracted_at::DATE)::INT AS result, count(*) AS row_count
FROM crm_sales_delta
GROUP BY ALL
