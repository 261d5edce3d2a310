WITH RECURSIVE claims AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), reach (cst_id, other_id) AS (
    SELECT cst_id, cst_id FROM claims
    UNION
    SELECT reach.cst_id, far.cst_id
    FROM reach
    JOIN claims AS near ON near.cst_id = reach.other_id
    JOIN claims AS far USING (number)
)
SELECT cst_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
