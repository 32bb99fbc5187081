"""Every job that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from obsflow.plans import export, export_sql, messages, messages_sql, yearly_files, yearly_files_sql

from .compare import assert_same_rows

CASES = [
    ("typed_observations", messages.typed_observations, messages_sql.TYPED_OBSERVATIONS),
    ("valid_rows_strict", messages.valid_rows_strict, messages_sql.VALID_ROWS_STRICT),
    ("valid_rows_lenient", messages.valid_rows_lenient, messages_sql.VALID_ROWS_LENIENT),
    ("records_per_year", messages.records_per_year, messages_sql.RECORDS_PER_YEAR),
    ("state_year_summary_exact", messages.state_year_summary_exact, messages_sql.STATE_YEAR_SUMMARY_EXACT),
    ("state_year_summary_lenient", messages.state_year_summary_lenient, messages_sql.STATE_YEAR_SUMMARY_LENIENT),
    ("station_year_summary", messages.station_year_summary, messages_sql.STATION_YEAR_SUMMARY),
    ("partition_message_counts", messages.partition_message_counts, messages_sql.PARTITION_MESSAGE_COUNTS),
    ("resend_delays", messages.resend_delays, messages_sql.RESEND_DELAYS),
    ("topic_offset_range", messages.topic_offset_range, messages_sql.TOPIC_OFFSET_RANGE),
    ("count_partition_messages", messages.count_partition_messages, messages_sql.COUNT_PARTITION_MESSAGES),
    ("filter_drop_counts", messages.filter_drop_counts, messages_sql.FILTER_DROP_COUNTS),
    ("routing_check", messages.routing_check, messages_sql.ROUTING_CHECK),
    ("malformed_messages", messages.malformed_messages, messages_sql.MALFORMED_MESSAGES),
    ("partition_inventory", messages.partition_inventory, messages_sql.PARTITION_INVENTORY),
    ("resent_payloads", messages.resent_payloads, messages_sql.RESENT_PAYLOADS),
    ("infer_raw_types", export.infer_raw_types, export_sql.INFER_RAW_TYPES),
    ("rows_per_year", export.rows_per_year, export_sql.ROWS_PER_YEAR),
    ("distinct_years", export.distinct_years, export_sql.DISTINCT_YEARS),
    ("export_prepared_csv", export.export_prepared_csv, export_sql.PREPARED_ROWS),
    ("null_profile", export.null_profile, export_sql.NULL_PROFILE),
    ("distinct_profile", export.distinct_profile, export_sql.DISTINCT_PROFILE),
    ("rows_on_day", export.rows_on_day, export_sql.ROWS_ON_DAY),
    ("split_raw_by_year", export.split_raw_by_year, export_sql.SPLIT_RAW_BY_YEAR),
    ("marker_profile", export.marker_profile, export_sql.MARKER_PROFILE),
    ("duplicate_station_hours", export.duplicate_station_hours, export_sql.DUPLICATE_STATION_HOURS),
    ("station_year_coverage", export.station_year_coverage, export_sql.STATION_YEAR_COVERAGE),
    ("station_attribute_conflicts", export.station_attribute_conflicts,
     export_sql.STATION_ATTRIBUTE_CONFLICTS),
    ("ingest_reconciliation", yearly_files.ingest_reconciliation, yearly_files_sql.INGEST_RECONCILIATION),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), folder, sql, ordered=(name == "rows_per_year"))
