SELECT id, r->>'$.subject.reference' AS subject_reference, (r->>'$.valueQuantity.value')::DOUBLE AS value,
  try_cast(r->>'$.effectiveDateTime' AS TIMESTAMPTZ) AS effective
FROM ({current_resources})
WHERE resource_type = 'Observation' AND r->>'$.code.coding[0].code' = 'OBS-HRT-02' AND (r->>'$.valueQuantity.value')::DOUBLE > 90
