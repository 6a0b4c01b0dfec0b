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
), versions AS (
  SELECT record_id, t AS a, nt AS b, coalesce(nullif(lower(trim(json_extract_string(payload, '$.properties.dealstage'))), ''), 'unknown') AS stage
  FROM fin WHERE opens AND object_type = 'deals'
), near AS (
  SELECT *, coalesce(lag(b) OVER w = a AND lag(stage) OVER w = stage, false) AS goes_on, CASE WHEN lead(a) OVER w = b THEN lead(stage) OVER w END AS nxt
  FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY a)
), runs AS (
  SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY record_id ORDER BY a) AS run FROM near
), stays AS (
  SELECT record_id, stage, min(a) AS a, CASE WHEN bool_or(b IS NULL) THEN NULL ELSE max(b) END AS b, last(nxt ORDER BY a) AS nxt FROM runs GROUP BY record_id, stage, run
), timed AS (
  SELECT *, CASE WHEN b IS NULL THEN 'open' WHEN nxt IS NOT NULL THEN 'moved' ELSE 'deleted' END AS ending, (epoch_us(b) - epoch_us(a)) / 3.6e9 AS h FROM stays
)
SELECT stage, ending, nxt AS next_stage, count(*) AS stays, count(DISTINCT record_id) AS deals, avg(h) AS mean_hours, median(h) AS median_hours
FROM timed GROUP BY stage, ending, nxt
