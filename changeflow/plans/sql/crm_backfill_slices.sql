WITH r AS (SELECT account_id, updated_at FROM crm_changes WHERE updated_at IS NOT NULL),
s AS (SELECT account_id, min(updated_at) AS st FROM r GROUP BY 1),
k AS (SELECT r.account_id, s.st,
        greatest(0, CAST(ceil((epoch_us(r.updated_at) - epoch_us(s.st)) / 604800000000.0) AS BIGINT) - 1) AS k
      FROM r JOIN s USING (account_id) WHERE r.updated_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00')
SELECT account_id, st + k * INTERVAL 7 DAY AS slice_start,
       least(st + (k + 1) * INTERVAL 7 DAY, TIMESTAMPTZ '2025-05-01 00:00:00+00') AS slice_end, count(*) AS rows
FROM k GROUP BY account_id, st, k
