select 'visitors' as destination, 'cdc' as ingestion_type, 1 as scd_type,
       (select count(*) from (select distinct property_id, user_pseudo_id from web_hits)) as "rows",
       (select max(ingested_at) from web_hits) as last_sequence
union all
select 'price_log', 'append', null, 2 * (select count(*) from product_snapshots), null
union all
select 'survey_versions', 'cdc', 2, (select count(*) from (select distinct survey_id, recorded_at from survey_responses)),
       (select max(recorded_at) from survey_responses)
