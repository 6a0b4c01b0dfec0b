SELECT 'crm_changes' AS table_name, count(*) AS rows FROM crm_changes
UNION ALL SELECT 'crm_deletes', count(*) FROM crm_deletes
UNION ALL SELECT 'product_snapshots', count(*) FROM product_snapshots
UNION ALL SELECT 'asset_elements', count(*) FROM asset_elements
UNION ALL SELECT 'tag_points', count(*) FROM tag_points
UNION ALL SELECT 'tag_values', count(*) FROM tag_values
UNION ALL SELECT 'event_frames', count(*) FROM event_frames
UNION ALL SELECT 'fhir_bundles', count(*) FROM fhir_bundles
UNION ALL SELECT 'dicom_metadata', count(*) FROM dicom_metadata
UNION ALL SELECT 'survey_responses', count(*) FROM survey_responses
UNION ALL SELECT 'web_hits', count(*) FROM web_hits
UNION ALL SELECT 'channel_messages', count(*) FROM channel_messages
