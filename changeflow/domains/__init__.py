"""Extractors for domain formats: FHIR R4, DICOM JSON, survey exports, OData, report pages and
historian stream sets. Each is a set of Column builders applied to parsed payloads."""
