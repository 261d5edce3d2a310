SELECT unnest(['bronze', 'silver']) AS layer, sls_ord_num,
    unnest([sls_price, unit_price]) AS sls_price, sls_quantity,
    unnest([sls_sales, amount]) AS sls_sales
FROM $repaired_lines
WHERE sls_quantity > 1
