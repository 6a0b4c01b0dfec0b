WITH valid AS (
  SELECT * FROM crm_changes
  WHERE updated_at IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), ev AS (
  SELECT object_type, record_id, account_id, updated_at, change_id, payload, updated_at AS t, false AS d
    FROM valid WHERE lower(trim(op)) = 'upsert' AND NOT coalesce(archived, false)
  UNION ALL
  SELECT object_type, record_id, account_id, updated_at, change_id, payload, updated_at, true
    FROM valid WHERE lower(trim(op)) = 'delete'
  UNION ALL
  SELECT object_type, record_id, account_id, updated_at, change_id, payload, archived_at, true
    FROM valid WHERE archived AND archived_at IS NOT NULL
  UNION ALL
  SELECT object_type, record_id, account_id, NULL, change_id, NULL, deleted_at, true FROM crm_deletes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_type, record_id ORDER BY t DESC, d DESC, change_id DESC) AS rn
  FROM ev
)
SELECT object_type, record_id, account_id, updated_at, change_id, payload FROM ranked WHERE rn = 1 AND NOT d
