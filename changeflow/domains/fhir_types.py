"""FHIR R4 resource types as Spark schemas.

Each schema names elements as FHIR does, so one ``from_json`` types a whole resource in the JVM and reads
only the elements that a query selects. Dates stay text, because FHIR allows partial ones (``2025-04``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODING = "struct<system:string,version:string,code:string,display:string>"
CONCEPT = f"struct<text:string,coding:array<{CODING}>>"
CONCEPTS = f"array<{CONCEPT}>"
REFERENCE = "struct<reference:string,type:string,display:string>"
REFERENCES = f"array<{REFERENCE}>"
PERIOD = "struct<start:string,end:string>"
QUANTITY = "struct<value:double,comparator:string,unit:string,system:string,code:string>"
RANGE = f"struct<low:{QUANTITY},high:{QUANTITY}>"
RATIO = f"struct<numerator:{QUANTITY},denominator:{QUANTITY}>"
IDENTIFIERS = f"array<struct<use:string,type:{CONCEPT},system:string,value:string,period:{PERIOD}>>"
NAMES = f"array<struct<use:string,text:string,family:string,given:array<string>,prefix:array<string>,suffix:array<string>,period:{PERIOD}>>"
TELECOM = f"array<struct<system:string,value:string,use:string,rank:int,period:{PERIOD}>>"
ADDRESS = ("struct<use:string,type:string,text:string,line:array<string>,city:string,district:string,state:string,"
           f"postalCode:string,country:string,period:{PERIOD}>")
NOTES = f"array<struct<authorReference:{REFERENCE},authorString:string,time:string,text:string>>"
ATTACHMENT = "struct<contentType:string,language:string,url:string,size:bigint,hash:string,title:string,creation:string>"
TIMING = (f"struct<event:array<string>,code:{CONCEPT},repeat:struct<boundsPeriod:{PERIOD},count:int,frequency:int,period:double,"
          "periodUnit:string,dayOfWeek:array<string>,timeOfDay:array<string>,`when`:array<string>>>")
DOSAGES = (f"array<struct<sequence:int,text:string,patientInstruction:string,timing:{TIMING},asNeededBoolean:boolean,site:{CONCEPT},"
           f"route:{CONCEPT},method:{CONCEPT},doseAndRate:array<struct<type:{CONCEPT},doseQuantity:{QUANTITY},doseRange:{RANGE},"
           f"rateQuantity:{QUANTITY},rateRatio:{RATIO}>>,maxDosePerPeriod:{RATIO}>>")
RANGES = f"array<struct<low:{QUANTITY},high:{QUANTITY},type:{CONCEPT},text:string>>"
VALUE = f"valueQuantity:{QUANTITY},valueCodeableConcept:{CONCEPT},valueString:string,valueBoolean:boolean,valueInteger:int,valueDateTime:string"

#: The elements of each resource type, as DDL.
RESOURCE_TYPES = {
    "Patient": f"""identifier {IDENTIFIERS}, active boolean, name {NAMES}, telecom {TELECOM}, gender string, birthDate string,
        deceasedBoolean boolean, deceasedDateTime string, address array<{ADDRESS}>, maritalStatus {CONCEPT},
        communication array<struct<language:{CONCEPT},preferred:boolean>>, generalPractitioner {REFERENCES}, managingOrganization {REFERENCE}""",
    "Observation": f"""identifier {IDENTIFIERS}, status string, category {CONCEPTS}, code {CONCEPT}, subject {REFERENCE}, encounter {REFERENCE},
        effectiveDateTime string, effectivePeriod {PERIOD}, issued string, performer {REFERENCES}, {VALUE},
        dataAbsentReason {CONCEPT}, interpretation {CONCEPTS}, note {NOTES}, bodySite {CONCEPT}, method {CONCEPT}, device {REFERENCE},
        referenceRange {RANGES}, component array<struct<code:{CONCEPT},{VALUE},interpretation:{CONCEPTS},referenceRange:{RANGES}>>""",
    "Condition": f"""identifier {IDENTIFIERS}, clinicalStatus {CONCEPT}, verificationStatus {CONCEPT}, category {CONCEPTS}, severity {CONCEPT},
        code {CONCEPT}, bodySite {CONCEPTS}, subject {REFERENCE}, encounter {REFERENCE}, onsetDateTime string, onsetPeriod {PERIOD},
        abatementDateTime string, recordedDate string, recorder {REFERENCE}, asserter {REFERENCE}, note {NOTES}""",
    "AllergyIntolerance": f"""identifier {IDENTIFIERS}, clinicalStatus {CONCEPT}, verificationStatus {CONCEPT}, type string, category array<string>,
        criticality string, code {CONCEPT}, patient {REFERENCE}, onsetDateTime string, recordedDate string, recorder {REFERENCE},
        asserter {REFERENCE}, lastOccurrence string, note {NOTES}, reaction array<struct<substance:{CONCEPT},manifestation:{CONCEPTS},
        description:string,onset:string,severity:string,exposureRoute:{CONCEPT}>>""",
    "Procedure": f"""identifier {IDENTIFIERS}, status string, statusReason {CONCEPT}, category {CONCEPT}, code {CONCEPT}, subject {REFERENCE},
        encounter {REFERENCE}, performedDateTime string, performedPeriod {PERIOD}, performer array<struct<function:{CONCEPT},actor:{REFERENCE},
        onBehalfOf:{REFERENCE}>>, location {REFERENCE}, reasonCode {CONCEPTS}, reasonReference {REFERENCES}, bodySite {CONCEPTS},
        outcome {CONCEPT}, complication {CONCEPTS}, note {NOTES}""",
    "Encounter": f"""identifier {IDENTIFIERS}, status string, class {CODING}, type {CONCEPTS}, serviceType {CONCEPT}, priority {CONCEPT},
        subject {REFERENCE}, participant array<struct<type:{CONCEPTS},period:{PERIOD},individual:{REFERENCE}>>, period {PERIOD},
        reasonCode {CONCEPTS}, diagnosis array<struct<condition:{REFERENCE},`use`:{CONCEPT},rank:int>>,
        hospitalization struct<admitSource:{CONCEPT},dischargeDisposition:{CONCEPT}>,
        location array<struct<location:{REFERENCE},status:string,period:{PERIOD}>>, serviceProvider {REFERENCE}""",
    "MedicationRequest": f"""identifier {IDENTIFIERS}, status string, intent string, category {CONCEPTS}, priority string,
        medicationCodeableConcept {CONCEPT}, medicationReference {REFERENCE}, subject {REFERENCE}, encounter {REFERENCE}, authoredOn string,
        requester {REFERENCE}, reasonCode {CONCEPTS}, note {NOTES}, dosageInstruction {DOSAGES}, dispenseRequest struct<validityPeriod:{PERIOD},
        numberOfRepeatsAllowed:int,quantity:{QUANTITY},expectedSupplyDuration:{QUANTITY},performer:{REFERENCE}>""",
    "Immunization": f"""identifier {IDENTIFIERS}, status string, statusReason {CONCEPT}, vaccineCode {CONCEPT}, patient {REFERENCE},
        encounter {REFERENCE}, occurrenceDateTime string, occurrenceString string, primarySource boolean, location {REFERENCE},
        manufacturer {REFERENCE}, lotNumber string, expirationDate string, site {CONCEPT}, route {CONCEPT}, doseQuantity {QUANTITY},
        performer array<struct<function:{CONCEPT},actor:{REFERENCE}>>, note {NOTES},
        protocolApplied array<struct<series:string,targetDisease:{CONCEPTS},doseNumberPositiveInt:int,doseNumberString:string>>""",
    "DiagnosticReport": f"""identifier {IDENTIFIERS}, basedOn {REFERENCES}, status string, category {CONCEPTS}, code {CONCEPT}, subject {REFERENCE},
        encounter {REFERENCE}, effectiveDateTime string, effectivePeriod {PERIOD}, issued string, performer {REFERENCES}, result {REFERENCES},
        conclusion string, conclusionCode {CONCEPTS}, presentedForm array<{ATTACHMENT}>""",
    "Coverage": f"""identifier {IDENTIFIERS}, status string, type {CONCEPT}, policyHolder {REFERENCE}, subscriber {REFERENCE}, subscriberId string,
        beneficiary {REFERENCE}, dependent string, relationship {CONCEPT}, period {PERIOD}, payor {REFERENCES},
        class array<struct<type:{CONCEPT},value:string,name:string>>, `order` int, network string""",
    "CarePlan": f"""identifier {IDENTIFIERS}, status string, intent string, category {CONCEPTS}, title string, description string,
        subject {REFERENCE}, encounter {REFERENCE}, period {PERIOD}, created string, author {REFERENCE}, careTeam {REFERENCES},
        addresses {REFERENCES}, goal {REFERENCES}, activity array<struct<reference:{REFERENCE},detail:struct<kind:string,code:{CONCEPT},
        status:string,description:string,scheduledPeriod:{PERIOD}>>>, note {NOTES}""",
    "Goal": f"""identifier {IDENTIFIERS}, lifecycleStatus string, achievementStatus {CONCEPT}, category {CONCEPTS}, priority {CONCEPT},
        description {CONCEPT}, subject {REFERENCE}, startDate string, startCodeableConcept {CONCEPT}, target array<struct<measure:{CONCEPT},
        detailQuantity:{QUANTITY},detailRange:{RANGE},detailCodeableConcept:{CONCEPT},detailString:string,detailBoolean:boolean,dueDate:string>>,
        statusDate string, statusReason string, expressedBy {REFERENCE}, addresses {REFERENCES}, note {NOTES}""",
    "Device": f"""identifier {IDENTIFIERS}, status string, statusReason {CONCEPTS}, distinctIdentifier string, manufacturer string,
        manufactureDate string, expirationDate string, lotNumber string, serialNumber string, modelNumber string,
        deviceName array<struct<name:string,type:string>>, udiCarrier array<struct<deviceIdentifier:string,issuer:string,carrierHRF:string>>,
        type {CONCEPT}, version array<struct<type:{CONCEPT},value:string>>, patient {REFERENCE}, owner {REFERENCE}, location {REFERENCE}, note {NOTES}""",
    "DocumentReference": f"""identifier {IDENTIFIERS}, status string, docStatus string, type {CONCEPT}, category {CONCEPTS}, subject {REFERENCE},
        date string, author {REFERENCES}, authenticator {REFERENCE}, custodian {REFERENCE}, relatesTo array<struct<code:string,target:{REFERENCE}>>,
        description string, securityLabel {CONCEPTS}, content array<struct<attachment:{ATTACHMENT},format:{CODING}>>,
        context struct<encounter:{REFERENCES},period:{PERIOD},facilityType:{CONCEPT},practiceSetting:{CONCEPT}>""",
}


def schema_of(resource_type: str) -> T.StructType:
    return T.StructType.fromDDL(RESOURCE_TYPES[resource_type])


def column_name(element: str) -> str:
    """``birthDate`` as ``birth_date``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", element).lower()


def typed_resource(raw_json: Column, resource_type: str) -> Column:
    """The resource as a struct of its own columns. A missing list is ``[]``; another missing element, or one
    of the wrong kind, is null."""
    schema = schema_of(resource_type)
    parsed = F.from_json(raw_json, schema)
    value = lambda f: F.coalesce(parsed[f.name], F.array().cast(f.dataType)) if isinstance(f.dataType, T.ArrayType) else parsed[f.name]
    return F.struct(*[value(f).alias(column_name(f.name)) for f in schema])


def typed_table(current: DataFrame, resource_type: str) -> DataFrame:
    """``id, last_updated`` and the typed columns of the current resources of one type."""
    rows = current.where(F.col("resource_type") == resource_type)
    return rows.select("id", "last_updated", typed_resource(F.col("raw_json"), resource_type).alias("r")).select("id", "last_updated", "r.*")
