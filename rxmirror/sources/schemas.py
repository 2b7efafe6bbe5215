"""Table schemas for each pipeline stage, from the portal to the main table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, MapType, StructField, StructType

from rxmirror.layout import BIGINT, INT, TEXT, TIME, RecordLayout


def columns(**types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    return StructType([column for schema in schemas for column in schema])


CURSORS = columns(job_name=TEXT, last_crawl_time=TIME)
RUNS = columns(
    run_id=BIGINT, job_name=TEXT, started_at=TIME, ended_at=TIME, total_count=BIGINT
)
FETCHES = columns(
    fetch_id=BIGINT,
    run_id=BIGINT,
    skip_count=BIGINT,
    fetched_at=TIME,
    http_status=INT,
    elapsed_ms=INT,
    body=TEXT,
)
MESSAGES = columns(message_id=BIGINT, sent_at=TIME, payload=BinaryType())
MESSAGES_WITH_HEADERS = concat_schemas(MESSAGES, columns(headers=MapType(TEXT, TEXT)))

# Sort key for the arrival order of staged rows. Rows in the same micro-batch share an
# ``arrival_id``, and rows that didn't come from a topic have no ``message_id``.
ARRIVAL_COLUMNS = ["arrival_id", "message_id", "pos"]


def arrival_columns(staged_df: DataFrame) -> list[str]:
    return [column for column in ARRIVAL_COLUMNS if column in staged_df.columns]


def archive_schema(layout: RecordLayout) -> StructType:
    """Return the archive schema: record id, run id and page offset, then the raw item fields."""
    return concat_schemas(
        columns(record_id=BIGINT, run_id=BIGINT, skip_count=BIGINT),
        layout.item_schema(str.lower),
    )


def staging_schema(layout: RecordLayout) -> StructType:
    """Return the staging schema: ingestion metadata, then the record fields."""
    return concat_schemas(
        columns(arrival_id=BIGINT, batch_id=BIGINT, staged_at=TIME),
        layout.stored_schema,
    )


def main_schema(layout: RecordLayout) -> StructType:
    """Return the main table schema, with the key column first."""
    return StructType(
        sorted(layout.stored_schema, key=lambda column: column.name != layout.key)
    )
