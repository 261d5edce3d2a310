SELECT sent, stored, if(sent = 'n/a', stored, sent) AS chosen,
    count(DISTINCT cst_id) AS entity_count
FROM $sent_and_stored_statuses
GROUP BY ALL
