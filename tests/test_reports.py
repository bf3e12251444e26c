"""The live report job: one report for each arrival batch, whatever the micro-batches."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from tickstream.operators import messages as M
from tickstream.sources.broker import Broker
from tickstream.streaming.reports import BatchReports, start_report_job

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
SCHEMA = "msg_id long, topic string, value string, arrival_time timestamp"


def leg(number):
    """A made-up trade message with the four weights."""
    weights = {"exchange": 0.1 * (number % 3), "party": 0.2, "country": 0.01 * (number % 7), "currency": 0.5}
    return json.dumps({"trade_date": "2026-03-02"} | {f"{name}_weight": str(w) for name, w in weights.items()})


class Feed:
    """A message folder that a report job reads as it grows."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.sent = spark, str(folder), 0

    def send(self, *seconds, value=leg):
        rows = []
        for second in seconds:
            self.sent += 1
            rows.append((self.sent, "trades", value(self.sent), T0 + dt.timedelta(seconds=second)))
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/in")

    def run(self, finish=False):
        """What a job finds that starts with nothing but its folders."""
        reports = BatchReports(self.spark, f"{self.folder}/job", Broker(f"{self.folder}/topics"))
        stream = self.spark.readStream.schema(SCHEMA).parquet(f"{self.folder}/in")
        start_report_job(stream, reports, f"{self.folder}/checkpoint").awaitTermination()
        if finish:
            reports.finish()
        return reports

    def reported(self, reports):
        """Received messages of each batch by its second; every batch needs exactly one report."""
        rows = reports.summary().collect()
        told = M.read_reports(reports.broker.read(self.spark, M.REPORT_TOPIC)).collect()
        assert sorted(r.batch_time for r in told) == sorted(r.batch_time for r in rows if r.vectors)
        found = {(r.batch_time - T0).seconds: r.received for r in rows}
        assert len(found) == len(rows)
        return found


def test_one_report_for_a_batch_in_two_parts(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send(0, 1, 4.9, 5, 6)
    assert feed.reported(feed.run()) == {0: 3}
    feed.send(7, 9.9)
    assert feed.reported(feed.run()) == {0: 3}
    feed.send(10, 3)  # the second one is late: its batch is reported already
    reports = feed.run()
    assert feed.reported(reports) == {0: 3, 5: 4}
    late = spark.read.parquet(f"{reports.root}/late").collect()
    assert [(r.batch_time, r["count"]) for r in late] == [(T0, 1)]
    reports.finish()
    reports.finish()
    assert feed.reported(reports) == {0: 3, 5: 4, 10: 1}
    feed.send(21, 22)
    assert feed.reported(feed.run(finish=True)) == {0: 3, 5: 4, 10: 1, 20: 2}
    assert spark.read.parquet(f"{reports.root}/archive").count() == feed.sent


def test_a_repeated_micro_batch_replaces_its_output(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send(0, 1, 5, 12)
    messages = spark.read.schema(SCHEMA).parquet(f"{tmp_path}/in")
    for _ in range(2):  # as after a failure before the micro-batch was committed
        reports = BatchReports(spark, f"{tmp_path}/job", Broker(f"{tmp_path}/topics"))
        reports(messages, 0)
    reports.finish()
    assert feed.reported(reports) == {0: 2, 5: 1, 10: 1}


def test_messages_without_vectors_give_no_report(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send(0, 1, value=lambda number: "Initialise")
    feed.send(6)
    assert feed.reported(feed.run(finish=True)) == {0: 2, 5: 1}


def test_kafka_is_asked_for_by_format(spark):
    broker = Broker(fmt="kafka", options={"kafka.bootstrap.servers": "nowhere:9092"})
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        broker.publish(spark.createDataFrame([("x",)], "value string"), "trades")
