"""Explicit schemas for the service's tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
TIME = TimestampType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


TENANT_SCHEMA = schema(tenant=TEXT, created_at=TIME)
TASK_SCHEMA = schema(
    tenant=TEXT,
    id=TEXT,
    typ=TEXT,
    state=TEXT,
    created_at=TIME,
    not_before=TIME,
    inactive_since=TIME,
)
QUEUE_SCHEMA = schema(
    tenant=TEXT,
    task_id=TEXT,
    task_created_at=TIME,
    not_before=TIME,
    queued_at=TIME,
    is_running=BOOLEAN,
    retries=SMALLINT,
)
RUN_SCHEMA = schema(
    tenant=TEXT, id=BIGINT, task=TEXT, started_at=TIME, finished_at=TIME, state=TEXT
)
AUDIT_ENTRY_SCHEMA = schema(
    tenant=TEXT,
    id=TEXT,
    operation=TEXT,
    executed_at=TIME,
    userid=TEXT,
    app=TEXT,
    row_data=TEXT,
)
LEGACY_TASK_SCHEMA = schema(
    tenant=TEXT,
    id=TEXT,
    typ=TEXT,
    state=TEXT,
    created_at=TIME,
    deleted_at=TIME,
    not_before=TIME,
)
CALL_SCHEMA = schema(request_key=TEXT, tenant=TEXT, received_at=TIME)
CREATE_CALL_SCHEMA = schema(CALL_SCHEMA, request_id=TEXT, body=TEXT)
ID_CALL_SCHEMA = schema(CALL_SCHEMA, http_method=TEXT, raw_id=TEXT)
LIST_CALL_SCHEMA = schema(CALL_SCHEMA, typ=TEXT, state=TEXT, anchor=TEXT, per_page=TEXT)
LOG_LINE_SCHEMA = schema(
    tenant=TEXT,
    int_id=TEXT,
    instance_name=TEXT,
    logged_at=TIME,
    log_level=TEXT,
    message=TEXT,
    http_method=TEXT,
    uri=TEXT,
    request_id=TEXT,
    user_agent=TEXT,
    latency_ms=BIGINT,
    http_status=INT,
    error_text=TEXT,
)
DUMP_LINE_SCHEMA = schema(
    line_id=BIGINT, tenant=TEXT, target_table=TEXT, line_text=TEXT
)
