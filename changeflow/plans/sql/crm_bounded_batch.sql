WITH c AS (SELECT * FROM crm_changes WHERE updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'),
b AS (SELECT max(updated_at) AS bound FROM (SELECT updated_at FROM c ORDER BY updated_at LIMIT 1000))
SELECT change_id, record_id, updated_at FROM c, b WHERE updated_at <= bound
