"""Declared schemas of the campaign's input tables.

Every input is read with its schema and cast once at entry; nothing downstream
re-infers a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(
    ("member_id", S), ("province", I), ("birth_ymd", I), ("status", S),
    ("valid_from_ymd", I), ("valid_to_ymd", I), ("regime", S), ("updated_ts", TS),
)

COVERAGE = _schema(("member_id", S), ("coverage_code", S), ("start_ymd", I))

SIGNALS = _schema(("target_id", S), ("signal_id", S), ("inactive", I), ("created_ts", TS))

MAILBOX = _schema(
    ("document_id", L), ("recipient_id", S), ("org", S), ("is_read", I), ("channel", S),
    ("received_ts", TS), ("read_ts", TS), ("doc_name", S), ("notify_status", S), ("loaded_ts", TS),
)

POPULATION_CELLS = _schema(
    ("pop_folder", S), ("pop_file", S), ("sheet_no", I), ("sheet_name", S), ("row_no", I),
    ("col_no", I), ("cell_type", S), ("text_value", S), ("number_value", D),
)

REGION_PROVINCES = _schema(("province", I), ("province_code", S), ("region", S))

REMINDER_OUTCOMES = _schema(("outcome_id", L), ("member_id", S), ("kind", S), ("channel", S), ("outcome_ts", TS))

TABLES: dict[str, T.StructType] = {
    "members": MEMBERS,
    "coverage": COVERAGE,
    "signals": SIGNALS,
    "mailbox": MAILBOX,
    "population_cells": POPULATION_CELLS,
    "region_provinces": REGION_PROVINCES,
    "reminder_outcomes": REMINDER_OUTCOMES,
}
