SELECT id, r->>'$.status' AS status, r->>'$.code.coding[0].code' AS code, r->>'$.code.coding[0].display' AS code_display,
  r->>'$.subject.reference' AS subject_reference, try_cast(r->>'$.effectiveDateTime' AS TIMESTAMPTZ) AS effective,
  (r->>'$.valueQuantity.value')::DOUBLE AS value_quantity, r->>'$.valueQuantity.unit' AS value_unit, r->>'$.valueString' AS value_string,
  r->>'$.valueCodeableConcept.text' AS value_concept,
  list_transform(coalesce(json_extract(r, '$.component[*]'), []), lambda c: {'code': c->>'$.code.coding[0].code',
    'value': (c->>'$.valueQuantity.value')::DOUBLE, 'unit': c->>'$.valueQuantity.unit'}) AS components
FROM ({current_resources}) WHERE resource_type = 'Observation'
