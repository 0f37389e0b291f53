"""Input schemas, declared as ordered mappings of column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Fields of the three source CSV datasets, in the column order that senders must use.
CLAIM_FIELDS = {
    "claim_id": "string",
    "member_id": "string",
    "provider_id": "string",
    "diagnosis": "string",
    "claim_date": "string",
    "amount": "double",
    "paid_amt": "double",
    "status": "string",
    "adjudicated_date": "string",
}
MEMBER_FIELDS = {
    "member_id": "string",
    "member_name": "string",
    "age": "int",
    "gender": "string",
    "state": "string",
    "join_date": "string",
}
PROVIDER_FIELDS = {
    "provider_id": "string",
    "provider_name": "string",
    "speciality": "string",
    "city": "string",
    "state": "string",
    "join_date": "string",
}
DATASET_FIELDS = {
    "claims": CLAIM_FIELDS,
    "members": MEMBER_FIELDS,
    "providers": PROVIDER_FIELDS,
}

RAW_CLAIMS_SCHEMA = {**CLAIM_FIELDS, "landed_ts": "timestamp_ntz"}

LANDING_LINES_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "dataset": "string",
    "landed_ts": "timestamp_ntz",
    "line": "string",
}

CLAIM_LOADS_SCHEMA = {
    "claim_id": "string",
    "member_id": "bigint",
    "provider_id": "bigint",
    "diagnosis": "string",
    "claim_ts": "timestamp_ntz",
    "amount": "double",
    "paid_amt": "double",
    "status": "string",
    "adjudicated_ts": "timestamp_ntz",
    "ingestion_ts": "timestamp_ntz",
}
MEMBER_LOADS_SCHEMA = {
    "member_id": "bigint",
    "member_name": "string",
    "age": "int",
    "gender": "string",
    "state": "string",
    "join_ts": "timestamp_ntz",
    "ingestion_ts": "timestamp_ntz",
}
PROVIDER_LOADS_SCHEMA = {
    "provider_id": "bigint",
    "provider_name": "string",
    "speciality": "string",
    "city": "string",
    "state": "string",
    "join_ts": "timestamp_ntz",
    "ingestion_ts": "timestamp_ntz",
}

# Termination notices: coverage or a contract ends at ``end_ts``. The latest notice for an ID
# supersedes earlier ones, and a null ``end_ts`` cancels the termination.
_TERMINATION_FIELDS = {"end_ts": "timestamp_ntz", "ingestion_ts": "timestamp_ntz"}
MEMBER_TERMINATIONS_SCHEMA = {"member_id": "bigint", **_TERMINATION_FIELDS}
PROVIDER_TERMINATIONS_SCHEMA = {"provider_id": "bigint", **_TERMINATION_FIELDS}


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
