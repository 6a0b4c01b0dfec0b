WITH valid AS (
  SELECT * FROM crm_changes
  WHERE updated_at IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), ev AS (
  SELECT object_type, record_id, change_id, payload, updated_at AS t, false AS d
    FROM valid WHERE lower(trim(op)) = 'upsert' AND NOT coalesce(archived, false)
  UNION ALL SELECT object_type, record_id, change_id, payload, updated_at, true FROM valid WHERE lower(trim(op)) = 'delete'
  UNION ALL SELECT object_type, record_id, change_id, payload, archived_at, true FROM valid WHERE archived AND archived_at IS NOT NULL
  UNION ALL SELECT object_type, record_id, change_id, NULL, deleted_at, true FROM crm_deletes
), counted AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_type, record_id, t ORDER BY d DESC, change_id DESC) AS rn FROM ev)
  WHERE rn = 1
), lagged AS (
  SELECT *, lag(d) OVER w AS pd, lag(payload) OVER w AS pp FROM counted
  WINDOW w AS (PARTITION BY object_type, record_id ORDER BY t)
), marked AS (
  SELECT *, (NOT d AND (pd IS NULL OR pd OR pp IS DISTINCT FROM payload)) AS opens FROM lagged
), fin AS (
  SELECT *, lead(t) OVER (PARTITION BY object_type, record_id ORDER BY t) AS nt FROM marked WHERE opens OR d
)
SELECT object_type, record_id, t AS valid_from, nt AS valid_to, change_id, payload FROM fin WHERE opens
