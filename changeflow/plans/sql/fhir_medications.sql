SELECT resource_type, id, r->>'$.status' AS status, coalesce(r->>'$.subject.reference', r->>'$.patient.reference') AS subject_reference,
  coalesce(r->>'$.medicationCodeableConcept.text', r->>'$.vaccineCode.text') AS medication_text,
  r->>'$.dosageInstruction[0].text' AS first_dose_text, r->>'$.dosageInstruction[0].timing.code.coding[0].code' AS first_timing_code
FROM ({current_resources}) WHERE resource_type IN ('MedicationRequest', 'Immunization')
