"""Schemas and keys of the tables that the library reads and writes."""

# Required columns of every claims delivery, with their target types.
CLAIM_TYPES = {
    "claim_id": "string",
    "member_id": "string",
    "provider_id": "string",
    "service_code": "string",
    "service_date": "date",
    "member_birth_date": "date",
    "provider_specialty": "string",
    "allowed_amount": "double",
    "paid_amount": "double",
    "days_supply": "int",
    "place_of_service": "string",
    "diagnosis_code": "string",
    "procedure_code": "string",
    "claim_status": "string",
    "denial_flag": "int",
    "readmission_30d": "int",
    "adverse_event_flag": "int",
    "referring_provider_id": "string",
    "quality_score_cms": "double",
    "risk_score": "double",
    "clinical_appropriateness": "string",
}
CLAIM_COLUMNS = tuple(CLAIM_TYPES)
ID_COLUMNS = ("claim_id", "member_id", "provider_id", "service_code")
DATE_COLUMNS = tuple(name for name, dtype in CLAIM_TYPES.items() if dtype == "date")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in CLAIM_TYPES.items() if dtype in ("int", "double")
)

# Name of the ingested claims table in lineage records and the schema manifest.
CLAIMS_SOURCE = "raw_claims"

FEATURE_COLUMNS = (
    "feature_id",
    "entity_id",
    "entity_type",
    "feature_name",
    "feature_value",
    "as_of_date",
)
LINEAGE_COLUMNS = ("feature_id", "data_source", "calculation_sql", "last_updated")

ENTITY_KEY = ("entity_type", "entity_id")
# Natural key of an entity's feature across runs; `feature_id` identifies it only within one run.
FEATURE_KEY = (*ENTITY_KEY, "feature_name")

_TYPED_CLAIM = ", ".join(f"{name} {dtype}" for name, dtype in CLAIM_TYPES.items())
_TEXT_CLAIM = ", ".join(f"{name} string" for name in CLAIM_COLUMNS)

# Streaming sources require explicit schemas.
CLAIMS_SCHEMA = f"{_TYPED_CLAIM}, received_at timestamp_ntz"
ADJUSTMENTS_SCHEMA = f"adjustment_id bigint, is_void boolean, {CLAIMS_SCHEMA}"
SUBMISSIONS_SCHEMA = (
    f"submission_id bigint, batch_id bigint, {_TEXT_CLAIM}, "
    "remark string, received_at timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "request_id bigint, entity_type string, entity_id string, feature_name string, "
    "requested_at timestamp_ntz"
)
