WITH d AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-04-01 00:00:00+00', TIMESTAMPTZ '2025-04-14 00:00:00+00',
                                         INTERVAL 1 DAY)) AS range_start)
SELECT d.range_start, f.frame_id, f.end_time IS NULL AS open
FROM d JOIN event_frames f ON f.start_time < d.range_start + INTERVAL 1 DAY
  AND (f.end_time IS NULL OR f.end_time > d.range_start)
