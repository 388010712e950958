"""Database change feeds: envelope reading and payload extraction.

Each envelope is ``database, table, type, ts, data``, with the whole changed
row as JSON text in ``data`` (times inside are epoch seconds).  The payload is
parsed with one ``from_json`` against a fixed schema, so upstream columns the
warehouse does not know are ignored instead of breaking the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORKORDER_DDL = (
    "workorder_id string, vin string, alarm_record_id string, user_id string, "
    "alarm_trigger_time bigint, create_time bigint, assign_time bigint, "
    "contact_user_time bigint, rescue_arrive_time bigint, close_time bigint, "
    "status string, priority string, handle_result string, feedback_score int, "
    "is_resolved int, operator_id string, rescue_team_id string, lat double, lon double")

COMPLAINT_DDL = (
    "complaint_id string, user_id string, vin string, complaint_type string, "
    "complaint_channel string, severity_level string, submit_time bigint, "
    "accept_time bigint, verify_time bigint, resolve_time bigint, close_time bigint, "
    "callback_time bigint, status string, is_quality_issue int, resolution_type string, "
    "compensation_amount double, user_satisfaction int, is_escalated int, "
    "handler_id string, department string, province string, city string, "
    "description string")

ACCIDENT_DDL = (
    "report_id string, vin string, accident_time bigint, location string, "
    "accident_level string, road_condition string, weather string, description string, "
    "is_fire int, casualties int")

MAINTENANCE_DDL = (
    "order_id string, vin string, repair_start_time bigint, repair_end_time bigint, "
    "mileage double, repair_parts_list string, cost double, dealer_id string")

# Source table of each business feed and the payload field that keys its rows.
RECORD_KEYS = {
    "alarm_workorder": "workorder_id",
    "safety_complaint": "complaint_id",
    "accident_report": "report_id",
    "maintenance_order": "order_id",
}

ENVELOPE_COLUMNS = ["database", "table", "type", "ts", "data"]


def change_rank(type_col: Column) -> Column:
    """Tie order of changes at one instant: inserts, then updates, then deletes."""
    return (F.when(type_col == "delete", 2).when(type_col == "update", 1).otherwise(0))


def extract_changes(feed: DataFrame, table: str, payload_ddl: str,
                    types: Sequence[str] = ("insert", "update")) -> DataFrame:
    """Typed changes of one source table.

    Keeps envelopes of ``table`` whose type is exactly one of ``types`` (so
    deletes and bootstrap rows are ignored by default), counts repeated
    envelopes once and parses the payload into column ``p``.
    """
    schema = StructType.fromDDL(payload_ddl)
    f = (feed.where((F.col("table") == table) & F.col("type").isin(*types))
         .select(*ENVELOPE_COLUMNS).dropDuplicates(ENVELOPE_COLUMNS))
    return f.withColumn("p", F.from_json("data", schema))


def latest_change_order() -> list[Column]:
    """Newest envelope first: by ts, then update over insert, then data text."""
    return [F.col("ts"), change_rank(F.col("type")), F.col("data")]
