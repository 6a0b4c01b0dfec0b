SELECT id,
  list_filter(json_extract(r, '$.identifier[*]'), lambda x: x->>'$.system' = 'https://fhir.example.org/Id/national-number')[1]->>'$.value' AS national_number,
  list_filter(json_extract(r, '$.extension[*]'), lambda x: x->>'$.url' = 'https://fhir.example.org/StructureDefinition/ethnic-category')[1]
    ->>'$.valueCodeableConcept.coding[0].code' AS ethnic_category
FROM ({current_resources}) WHERE resource_type = 'Patient'
