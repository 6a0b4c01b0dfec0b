WITH RECURSIVE snaps AS (SELECT DISTINCT snapshot_no FROM product_snapshots),
ordered AS (SELECT snapshot_no, row_number() OVER (ORDER BY snapshot_no) AS k FROM snaps),
per AS (SELECT product_id, snapshot_no, count(*) AS n, any_value(name) AS name, any_value(price) AS price,
               any_value(category) AS category, any_value(currency) AS currency
        FROM product_snapshots GROUP BY 1, 2),
keys AS (SELECT DISTINCT product_id FROM product_snapshots),
grid AS (SELECT k.product_id, o.snapshot_no, o.k, p.n, p.name, p.price, p.category, p.currency
         FROM keys k CROSS JOIN ordered o LEFT JOIN per p ON p.product_id = k.product_id AND p.snapshot_no = o.snapshot_no),
st AS (
  SELECT product_id, k, snapshot_no,
         CASE WHEN n = 1 THEN true ELSE false END AS present,
         CASE WHEN n = 1 THEN name END AS name, CASE WHEN n = 1 THEN price END AS price,
         CASE WHEN n = 1 THEN category END AS category, CASE WHEN n = 1 THEN currency END AS currency
  FROM grid WHERE k = 1
  UNION ALL
  SELECT g.product_id, g.k, g.snapshot_no,
         CASE WHEN g.n = 1 THEN true WHEN g.n > 1 THEN s.present ELSE false END,
         CASE WHEN g.n = 1 THEN g.name WHEN g.n > 1 THEN s.name END,
         CASE WHEN g.n = 1 THEN g.price WHEN g.n > 1 THEN s.price END,
         CASE WHEN g.n = 1 THEN g.category WHEN g.n > 1 THEN s.category END,
         CASE WHEN g.n = 1 THEN g.currency WHEN g.n > 1 THEN s.currency END
  FROM grid g JOIN st s ON s.product_id = g.product_id AND g.k = s.k + 1
),
d AS (SELECT a.snapshot_no, a.product_id, a.present, a.name, a.price, a.category, a.currency,
             coalesce(b.present, false) AS was, b.name AS bname, b.price AS bprice, b.category AS bcat, b.currency AS bcur
      FROM st a LEFT JOIN st b ON b.product_id = a.product_id AND b.k = a.k - 1)
SELECT snapshot_no, product_id,
       CASE WHEN present AND NOT was THEN 'insert' WHEN was AND NOT present THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN present THEN price END AS price
FROM d
WHERE (present AND NOT was) OR (was AND NOT present)
   OR (present AND was AND (name IS DISTINCT FROM bname OR price IS DISTINCT FROM bprice
                            OR category IS DISTINCT FROM bcat OR currency IS DISTINCT FROM bcur))
