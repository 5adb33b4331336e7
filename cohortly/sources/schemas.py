"""Declared schemas of the four raw tables, as a collector delivers them."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APP_USERS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("signup_date", DateType()),
        StructField("country", StringType()),
        StructField("plan_type", StringType()),
        StructField("email", StringType()),
    ]
)

EVENT_LOG = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_name", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

PAYMENTS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("user_id", StringType()),
        StructField("transaction_timestamp", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("status", StringType()),
    ]
)

EXPERIMENT_ASSIGNMENTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("experiment_name", StringType()),
        StructField("variant", StringType()),
        StructField("assigned_at", TimestampNTZType()),
    ]
)

SESSIONIZED_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_name", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("session_id", StringType()),
    ]
)

RAW_TABLES: dict[str, StructType] = {
    "app_users": APP_USERS,
    "event_log": EVENT_LOG,
    "payments": PAYMENTS,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS,
}
