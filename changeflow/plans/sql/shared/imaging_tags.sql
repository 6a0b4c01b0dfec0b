SELECT fetch_id, level, fetched_at, map(list(upper(k)), list(json_extract(body, '$."' || k || '".Value'))) AS t
FROM (SELECT *, unnest(json_keys(body)) AS k FROM (SELECT DISTINCT * FROM dicom_metadata))
GROUP BY 1, 2, 3
