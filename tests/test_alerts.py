"""Silence alerts of made-up rides, raised while a silence lasts and corrected by late rides."""

from __future__ import annotations

import datetime as dt

from ridewise.functions.rides import MESSAGE_SCHEMA, valid_rides
from ridewise.streaming import alerts
from ridewise.streaming.sinks import message_stream

RIDE = '{{"vendorId":{},"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9}}'


def test_alerts_are_raised_once_and_corrected(spark, tmp_path):
    offsets = iter(range(100))

    def arrive(*rides: tuple[int, int]) -> tuple[list, list]:
        rows = [(None, bytearray(RIDE.format(v).encode()), "t", 0, next(offsets), dt.datetime(2021, 3, 1, 10, m)) for v, m in rides]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "m.parquet"))
        stream = valid_rides(message_stream(spark, str(tmp_path), "m.parquet"))
        alerts.raise_alerts(stream, str(tmp_path / "o"), str(tmp_path / "c"))
        written = spark.read.parquet(str(tmp_path / "o/alerts"))
        last = written.where(f"batch_id = {next(batches)}").collect()
        return [(r.vendor_id, r.silent_from.minute, r.resumed_at and r.resumed_at.minute) for r in alerts.read_alerts(spark, str(tmp_path / "o")).collect()], last

    batches = iter(range(100))
    assert arrive((1, 0), (2, 0), (2, 15)) == ([], [])  # exactly the gap is no silence
    found, written = arrive((2, 16))
    assert found == [(1, 0, None)] and len(written) == 1
    assert arrive((2, 20)) == ([(1, 0, None)], [])  # the silence goes on, its alert isn't raised again
    found, written = arrive((1, 40), (2, 30), (2, 40))
    assert found == [(1, 0, 40)] and len(written) == 1
    found, _ = arrive((1, 10))  # a late ride
    assert found == [(1, 10, 40)]
    found, written = arrive((1, 25))
    assert found == [] and written[0].alert_at is None
