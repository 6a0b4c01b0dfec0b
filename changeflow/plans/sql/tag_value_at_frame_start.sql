WITH p AS (SELECT tag_webid, ts, value FROM tag_values
           QUALIFY row_number() OVER (PARTITION BY tag_webid, ts ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1),
q AS (SELECT DISTINCT f.frame_id, t.tag_webid, f.start_time AS query_time FROM event_frames f JOIN tag_points t USING (element_webid))
SELECT q.frame_id, q.tag_webid, q.query_time, p.ts, p.value
FROM q ASOF LEFT JOIN p ON p.tag_webid = q.tag_webid AND q.query_time >= p.ts
