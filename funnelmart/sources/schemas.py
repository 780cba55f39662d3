"""Declared schemas of the raw tables. Timestamps are in UTC, stored without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table or declared column is missing, or a column has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


MATCHING_SCHEMAS = {
    "job_changes": _build_schema(
        table_id=LONG,
        job_id=LONG,
        changed_table=TEXT,
        changed_column=TEXT,
        old_value=TEXT,
        new_value=TEXT,
        time_changed=TIME,
    ),
    "job_matches": _build_schema(
        id=LONG,
        job_id=LONG,
        developer_id=LONG,
        source=TEXT,
        confidence=DOUBLE,
        created_ts=TIME,
        is_deleted=LONG,
    ),
    "jobs": _build_schema(
        id=LONG,
        company=TEXT,
        customer_category=TEXT,
        created_date=TIME,
        job_value=DOUBLE,
        max_acceptable_rate=DOUBLE,
        vertical_eng_leader_id=LONG,
        opportunity_owner_id=LONG,
        talent_ops_id=LONG,
        is_deleted=LONG,
    ),
    "legacy_packets": _build_schema(id=LONG, is_deleted=LONG),
    "interactive_packets": _build_schema(
        id=LONG, job_id=LONG, status_id=LONG, created_date=TIME
    ),
    "packet_developers": _build_schema(
        packet_id=LONG,
        packet_kind=TEXT,
        developer_id=LONG,
        customer_feedback=LONG,
        customer_feedback_last_updated=TIME,
    ),
    "interview_requests": _build_schema(
        id=LONG, job_id=LONG, developer_id=LONG, created_date=TIME, is_deleted=LONG
    ),
    "staff_users": _build_schema(id=LONG, full_name=TEXT),
}

CRM_SCHEMAS = {
    "accounts": _build_schema(
        id=TEXT, name=TEXT, customer_category__c=TEXT, region__c=TEXT
    ),
    "opportunities": _build_schema(
        id=TEXT,
        accountid=TEXT,
        name=TEXT,
        name__c=TEXT,
        leadsource=TEXT,
        stagename=TEXT,
        lost_stage__c=TEXT,
        createddate=TIME,
        closedate=TIME,
        project_start_date__c=TIME,
        date_lost__c=TIME,
        customer_bill_rate__c=DOUBLE,
        cost_per_hour__c=DOUBLE,
        matching_system_job_link__c=TEXT,
        matching_system_developer_link__c=TEXT,
        workspace_match_id__c=TEXT,
        workspace_user_id__c=TEXT,
        vertical_eng_leader__c=TEXT,
        opp_lost_reason__c=TEXT,
        opp_lost_reason_elaboration__c=TEXT,
        aborted_reason__c=TEXT,
        aborted_reason_elaboration__c=TEXT,
        isdeleted=BOOLEAN,
    ),
    "opportunity_history": _build_schema(
        opportunityid=TEXT, stagename=TEXT, createddate=TIME
    ),
    "opportunity_geo": _build_schema(
        opportunityid=TEXT, location=TEXT, location_ori=TEXT
    ),
}

SCHEMAS = {
    **MATCHING_SCHEMAS,
    **CRM_SCHEMAS,
    "events": _build_schema(user_id=LONG, ts=TIME, event_type=TEXT),
}

# Joins assume that id is unique in these tables.
TABLES_WITH_UNIQUE_ID = (
    "job_matches",
    "jobs",
    "legacy_packets",
    "interactive_packets",
    "interview_requests",
    "staff_users",
    "accounts",
)


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type.

    Extra columns and column name case are ignored. ``TimestampType`` is accepted in place of
    ``TimestampNTZType``, since Parquet stores both as UTC.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        dtype = actual_types.get(field.name)
        if dtype is None:
            errors.append(f"{field.name} is missing")
        elif dtype != field.dataType and (dtype, field.dataType) != (
            TimestampType(),
            TIME,
        ):
            errors.append(
                f"{field.name} is {dtype.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
