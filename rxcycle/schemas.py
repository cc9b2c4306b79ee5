"""Declared schemas and column orders of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Fields 1-12 of a claim record, plus the joined remainder of longer records.
CLAIM_FIELDS = [f"c{i:02d}" for i in range(1, 13)]
CLAIM_TEXT_FIELDS = CLAIM_FIELDS + ["rest"]

# Claim lines in raw form: every field is text; position is the only link.
CLAIM_LINES = StructType(
    [StructField("source_file", StringType(), False),
     StructField("pharmacy_code", StringType(), False),
     StructField("payer", StringType(), False),
     StructField("loaded_at", TimestampNTZType(), False),
     StructField("line_no", LongType(), False),
     StructField("c00", StringType(), False)]
    + [StructField(c, StringType(), True) for c in CLAIM_TEXT_FIELDS])

# The ten-column refill sheet layout, led by the pharmacy that owns the row.
SCHEDULE_COLUMNS = ["pharmacy_code", "name", "mark", "hospital", "medicine", "nextDate",
                    "total_amount", "mark2", "exp", "standard", "czDate"]
SCHEDULE = StructType([
    StructField("pharmacy_code", StringType()),
    StructField("name", StringType()),
    StructField("mark", StringType()),
    StructField("hospital", StringType()),
    StructField("medicine", StringType()),
    StructField("nextDate", DateType()),
    StructField("total_amount", DoubleType()),
    StructField("mark2", StringType()),
    StructField("exp", DateType()),
    StructField("standard", StringType()),
    StructField("czDate", DateType()),
])
# The same layout as written to the sheet: dates and amounts as text.
SHEET_TEXT = StructType([StructField(c, StringType()) for c in SCHEDULE_COLUMNS])

# The sheet history as exported: a row number in sheet order, dates as text.
HISTORY_COLUMNS = ["row_no"] + SCHEDULE_COLUMNS
HISTORY = StructType(
    [StructField("row_no", LongType())]
    + [StructField(c, DoubleType() if c == "total_amount" else StringType())
       for c in SCHEDULE_COLUMNS])

# Items of the keyed schedule store; (pharmacy_code, tableKey, nextDate) is the key.
STORE_COLUMNS = ["tableKey", "nextDate", "pharmacy_code", "name", "hospital", "medicine",
                 "total_amount", "expiry", "czDate"]
STORE_KEY = ["pharmacy_code", "tableKey", "nextDate"]
STORE = StructType([
    StructField("tableKey", StringType()),
    StructField("nextDate", StringType()),
    StructField("pharmacy_code", StringType()),
    StructField("name", StringType()),
    StructField("hospital", StringType()),
    StructField("medicine", StringType()),
    StructField("total_amount", DecimalType(18, 2)),
    StructField("expiry", StringType()),
    StructField("czDate", StringType()),
])
# Attributes of an exported store item in export order; total_amount is a number.
ITEM_ATTRIBUTES = ["pharmacy_code", "tableKey", "nextDate", "name", "hospital", "medicine",
                   "total_amount", "expiry", "czDate"]
NUMBER_ATTRIBUTES = {"total_amount"}
