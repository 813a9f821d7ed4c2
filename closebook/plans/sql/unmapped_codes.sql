SELECT join_path, code, count(*) AS orphan_count, (sum(count(*)) OVER (PARTITION BY join_path))::BIGINT AS path_orphans,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM fact_codes
WHERE NOT known
GROUP BY join_path, code
