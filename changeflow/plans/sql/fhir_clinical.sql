SELECT resource_type, id, coalesce(r->>'$.subject.reference', r->>'$.patient.reference') AS subject_reference,
  coalesce(r->>'$.code.text', r->>'$.code.coding[0].display') AS code_text, r->>'$.clinicalStatus.coding[0].code' AS clinical_status,
  r->>'$.status' AS status, try_cast(r->>'$.onsetDateTime' AS TIMESTAMPTZ) AS onset,
  coalesce(json_extract_string(r, '$.reaction[*].manifestation[*].text'), []) AS manifestations
FROM ({current_resources}) WHERE resource_type IN ('Condition', 'AllergyIntolerance', 'Procedure')
