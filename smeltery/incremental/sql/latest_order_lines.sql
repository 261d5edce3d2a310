-- The cleansed feed lines that belong to their order's latest delivery, or to no order.
SELECT *
FROM $cleansed_sales_feed
QUALIFY sls_ord_num IS NULL
    OR extracted_at = max(extracted_at) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
