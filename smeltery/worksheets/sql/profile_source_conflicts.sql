SELECT sent, stored, count(*) AS match_count FROM $sent_and_stored_statuses GROUP BY ALL
