SELECT tag_webid, ts, arg_max(value, (ingested_at, value)) AS value FROM tag_values WHERE value IS NOT NULL AND good GROUP BY 1, 2
