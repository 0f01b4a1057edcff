"""Column names and Spark types of the records shared between jobs."""

from collections.abc import Mapping

# The raw campaign record, with columns in source file order.
RECORD_SCHEMA = {
    "campaign_id": "bigint",
    "company": "string",
    "campaign_type": "string",
    "target_audience": "string",
    "duration": "string",
    "channel_used": "string",
    "conversion_rate": "double",
    "acquisition_cost": "string",
    "roi": "double",
    "location": "string",
    "language": "string",
    "clicks": "int",
    "impressions": "int",
    "engagement_score": "int",
    "customer_segment": "string",
    "date": "string",
}

# The streaming variant of the record, where the two rates are 32-bit floats.
STREAM_RECORD_SCHEMA = {**RECORD_SCHEMA, "conversion_rate": "float", "roi": "float"}

FACT_SCHEMA = {
    "campaign_id": "bigint",
    "campaign_type_id": "bigint",
    "company_id": "bigint",
    "audience_id": "bigint",
    "duration": "int",
    "channel_id": "bigint",
    "conversion_rate": "double",
    "acquisition_cost": "decimal(18,2)",
    "roi": "double",
    "location": "string",
    "language_id": "bigint",
    "clicks": "int",
    "impressions": "int",
    "engagement_score": "int",
    "customer_segment_id": "bigint",
    "date": "date",
}

NUMERIC_FIELDS = tuple(
    name for name, dtype in RECORD_SCHEMA.items() if dtype != "string"
)

# Measures that must be non-null and non-negative for a report to be valid.
MEASURES = ("conversion_rate", "roi", "clicks", "impressions", "engagement_score")


def ddl(columns: Mapping[str, str]) -> str:
    """Render a name-to-type mapping as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
