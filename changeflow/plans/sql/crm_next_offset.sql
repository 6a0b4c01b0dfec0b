WITH t(object_type) AS (VALUES ('contacts'), ('companies'), ('deals'), ('tickets')),
b AS (SELECT object_type, count(*) AS rows, max(updated_at) AS mx FROM crm_changes
      WHERE updated_at > TIMESTAMPTZ '2025-04-25 00:00:00+00' GROUP BY object_type)
SELECT t.object_type, coalesce(b.rows, 0) AS rows,
  CASE WHEN b.mx IS NULL THEN TIMESTAMPTZ '2025-04-25 00:00:00+00'
       ELSE greatest(TIMESTAMPTZ '2025-04-25 00:00:00+00', least(b.mx, TIMESTAMPTZ '2025-04-28 00:00:00+00')) END AS next_offset
FROM t LEFT JOIN b USING (object_type)
