"""Payload decoding, strict time parsing and JSON encoding."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from cellwatch.functions.codec import encode_record, id_text
from cellwatch.functions.time import parse_timestamp
from cellwatch.operators.decode import bronze_decode, distinct_messages, select_topic
from cellwatch.operators.quality import silver_clean
from cellwatch.schemas import READING_SCHEMA
from cellwatch.sinks.topic import publish_frame

# Made-up payloads for the tests: valid, typed wrong, truncated, cased wrong.
PAYLOADS = [
    '{"DeviceID": "Device_1", "SignalStrength": -70, "ComplaintID": 1000001, "Extra": 1}',
    '{"DeviceID": 17, "SignalStrength": "-70.5", "CallDropRate": NaN}',
    '{"deviceid": "Device_2", "SignalStrength": -80.25}',
    '{"DeviceID": "Device_3", "Signal',
    None,
]


def _messages(spark, payloads, topic="telemetry.readings"):
    rows = [(None, None if p is None else bytearray(p.encode()), topic, 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_decode_rules(spark):
    out = bronze_decode(_messages(spark, PAYLOADS)).collect()
    assert out[0].DeviceID == "Device_1" and out[0].SignalStrength == -70.0 and out[0].ComplaintID == 1000001.0
    assert out[1].DeviceID == "17" and out[1].SignalStrength is None and math.isnan(out[1].CallDropRate)
    assert out[2].DeviceID is None and out[2].SignalStrength == -80.25
    assert all(v is None for v in out[3]) and all(v is None for v in out[4])


def test_decode_edges(spark):
    # Made-up payloads: quoted numbers, text after the object, number text, JSON inside a string.
    inner = r'{\"SignalStrength\": \"NaN\", \"DeviceID\": 5}'
    texts = [
        '{"SignalStrength": "NaN", "CallDropRate": "Infinity", "Region": 1.50}',
        '{"DeviceID": "Device_1"} junk',
        '{"DeviceID": "Device_1"} {"DeviceID": "Device_2"}',
        f'{{"Region": "{inner}", "SignalStrength": -7.5, "Extra": {{"a": [1]}}}} ',
    ]
    out = bronze_decode(_messages(spark, texts)).collect()
    assert (out[0].SignalStrength, out[0].CallDropRate, out[0].Region) == (None, None, "1.50")
    assert all(v is None for v in [*out[1], *out[2]])
    assert out[3].Region == inner.replace("\\", "") and out[3].SignalStrength == -7.5


def test_filters_do_not_parse_again(spark, capsys):
    decoded = bronze_decode(_messages(spark, PAYLOADS))
    parses = []
    for rows in (decoded, silver_clean(decoded)):
        rows.explain()
        parses.append(capsys.readouterr().out.count("from_json"))
    assert parses[0] == parses[1] > 0


def test_distinct_messages_and_topic(spark):
    msgs = _messages(spark, PAYLOADS[:2]).unionByName(_messages(spark, PAYLOADS[:1]))
    msgs = msgs.unionByName(_messages(spark, PAYLOADS[:1], topic="other"))
    kept = distinct_messages(select_topic(msgs, "telemetry.readings"))
    assert kept.count() == 2


def test_strict_time(spark):
    texts = ["2025-03-01 00:00:00", "2025-3-01 00:00:00", "2025-03-01T00:00:00", "2025-02-30 00:00:00",
             "2025-03-01 00:00:00 UTC", "1742570323", "", None, "2025-03-01 00:00:00.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] is not None and all(g is None for g in got[1:])


def test_id_text_never_scientific(spark):
    df = spark.createDataFrame([(1000123.0,), (50000240.0,), (None,), (float("nan"),), (2.5,)], "x double")
    assert [r[0] for r in df.select(id_text("x")).collect()] == ["1000123.0", "50000240.0", None, None, "2.5"]


def test_publish_round_trip(spark):
    rows = [("D", "C", "2025-03-01 00:00:00", "East", float("nan"), 0.5, None, "Other", 7.0, 5e7)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    msg = publish_frame(df).first()
    assert msg.key is None
    obj = json.loads(msg.value)
    assert list(obj) == [f.name for f in READING_SCHEMA]
    assert obj["SignalStrength"] is None and obj["DataTransferSpeed"] is None
    back = df.sparkSession.createDataFrame([(msg.value,)], "v string").select(
        F.from_json("v", READING_SCHEMA).alias("r")).select("r.*").first()
    assert back.ComplaintID == 5e7 and back.SignalStrength is None and back.Region == "East"


def test_encode_record_keeps_nulls(spark):
    df = spark.createDataFrame([(None, float("nan"))], "a string, b double")
    assert json.loads(df.select(encode_record(df)).first()[0]) == {"a": None, "b": None}
