"""Small hand-built readings for the tests (made up for the tests, not real devices)."""

from __future__ import annotations

from cellwatch.schemas import READING_SCHEMA

# Columns: DeviceID, CustomerID, Timestamp, Region, Signal, Drop, Speed,
# ComplaintType, Satisfaction, ComplaintID. Each row probes one rule.
GOLDEN = [
    ("Device_1", "Customer_1", "2024-01-31 23:59:59", "East", -120.0, 1.0, 20.0, "Network Issue", 2.0, 1.0),
    ("Device_1", "Customer_1", "2024-02-01 00:00:00", "North", -60.0, 0.0, 100.0, "Other", 8.0, 1.0),
    ("Device_2", "Customer_2", "2024-02-01 12:00:00", "East", -100.0, 10.0, 50.0, "Network Issue", 3.0, 2.0),
    ("Device_2", "Customer_2", "2024-02-01 12:00:00", "East", -100.0, 10.0, 50.0, "Network Issue", 3.0, 2.0),
    ("Device_2", "Customer_2", "2024-02-01 13:00:00", "West", -80.0, 0.2, 60.0, "Billing Issue", 9.0, None),
    ("Device_3", "Customer_3", "2024-02-01 14:00:00", "South", -120.01, 0.2, 60.0, "Other", 8.0, 3.0),
    ("Device_3", "Customer_3", "2024-02-01 14:00:00", "South", -80.0, 10.01, 60.0, "Other", 8.0, 4.0),
    ("Device_3", "Customer_3", "2024-02-01 14:00:00", "South", -80.0, 0.2, 19.99, "Other", 8.0, 5.0),
    ("Device_3", None, "2024-02-01 14:00:00", "South", -80.0, 0.2, 60.0, "Other", 8.0, 6.0),
    ("Device_3", "Customer_3", "not-a-time", "South", -80.0, 0.2, 60.0, "Other", 8.0, 7.0),
    ("Device_3", "Customer_3", "2024-02-01 14:00:00", "South", 50.0, 0.2, 10.0, None, 8.0, 8.0),
]

# Odd rows: NaN measures, malformed times, padded and cased text, empty strings.
ODD = [
    ("Device_4", "Customer_4", "2024-02-02 10:00:00", "East", float("nan"), 0.1, 50.0, "Other", 8.0, 9.0),
    ("Device_4", "Customer_4", "2024-2-02 10:00:00", "East", -70.0, 0.1, 50.0, "Other", 8.0, 10.0),
    ("Device_4", "Customer_4", "2024-02-02T10:00:00", "East", -70.0, 0.1, 50.0, "Other", 8.0, 11.0),
    ("Device_4", "Customer_4", "2024-02-30 10:00:00", "East", -70.0, 0.1, 50.0, "Other", 8.0, 12.0),
    ("Device_4", "Customer_4", " 2024-02-02 10:00:00", "East", -70.0, 0.1, 50.0, "Other", 8.0, 13.0),
    ("Device_4", "Customer_4", "2024-02-02 10:00:00", " East ", -70.0, 0.1, 50.0, "other", 8.0, None),
    ("Device_4", "", "2024-02-02 10:00:00", "East ", -70.0, 0.1, 50.0, "Other", float("nan"), 14.0),
    ("Device_4", "", "2024-02-02 10:00:00", "East ", -70.0, 0.1, 50.0, "Other", 7.5, 5.0e7),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)
