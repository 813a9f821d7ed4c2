SELECT join_path, count(*) AS orphan_count FROM fact_codes WHERE required AND NOT known GROUP BY join_path
