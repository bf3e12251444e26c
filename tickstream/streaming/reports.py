"""The live report job: one report for every arrival batch of the trade topic.

Messages arrive in micro-batches that cut across the 5-second arrival batches.  The
job holds the messages of an arrival batch back until a later one has begun, and then
counts, summarises, clusters and reports it once, as a whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions.jsonfields import FEATURE_NAMES, FEATURE_WEIGHTS
from tickstream.operators import clustering as C
from tickstream.operators import messages as M
from tickstream.operators import stats as S
from tickstream.plans.clusters import cluster_report
from tickstream.sources.broker import Broker
from tickstream.streaming.jobs import overwrite_batch, start

WEIGHTS = ", ".join(f"{name}: string" for name in FEATURE_WEIGHTS)
HELD = f"msg_id long, batch_time timestamp, is_object boolean, t struct<{WEIGHTS}>, micro_batch long"
SUMMARY = ("batch_time timestamp, received long, vectors long, "
           + ", ".join(f"{stat}_{name} double" for stat in ("mean", "var") for name in FEATURE_NAMES))
BATCH_MICROS = M.BATCH_SECONDS * 1_000_000


class BatchReports:
    """Reports arrival batches once they are closed; called with every micro-batch.

    Under ``root``: ``archive`` holds the typed trade legs, ``summary`` one row per
    reported batch, ``held-0`` and ``held-1`` by turns the messages that wait (and
    ``parsed-0`` and ``parsed-1`` those that have just come, and ``vectors`` the vectors
    of those reported last).
    Reports go to the broker's report topic.  All output belongs to a part, two for
    each micro-batch: one that ended normally, and one for ``finish``.  A repeated
    micro-batch replaces its own parts, so a restart neither skips nor repeats a batch.

    An arrival batch is closed when a message arrives ``grace`` seconds or more after
    its end.  Messages that come later still are archived and counted in ``late``, and
    do not change the report.
    """

    def __init__(self, spark: SparkSession, root: str, broker: Broker, grace: float = 0.0,
                 k: int = C.K, max_iter: int = C.MAX_ITER, seed: int = C.SAMPLE_SEED):
        self.spark, self.root, self.broker = spark, root, broker
        self.grace, self.k, self.max_iter, self.seed = int(grace * 1_000_000), k, max_iter, seed
        self.closed_until = None
        for name, schema in (("summary", SUMMARY), ("held-0", HELD), ("held-1", HELD)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}")
        broker.publish(spark.createDataFrame([], "value string"), M.REPORT_TOPIC, -1)

    def summary(self) -> DataFrame:
        """Counts and feature moments of every reported batch."""
        return self.spark.read.schema(f"{SUMMARY}, part long").parquet(f"{self.root}/summary")

    def _reported_until(self, part: int) -> int:
        """End of the last batch that an earlier part reported, in microseconds."""
        last = self.summary().filter(F.col("part") < part).agg(F.max(F.unix_micros("batch_time"))).first()[0]
        return -1 if last is None else last + BATCH_MICROS

    def _held(self, micro_batch: int) -> DataFrame:
        return self.spark.read.schema(HELD).parquet(f"{self.root}/held-{micro_batch % 2}")

    def _publish(self, closed: DataFrame, part: int) -> None:
        """Cluster closed batches and publish their reports."""
        # The fit and each part of the report read the stored vectors, whose numbers are checked once.
        vectors = M.vectors_from_parsed(closed, keep=FEATURE_WEIGHTS)
        vectors.write.mode("overwrite").parquet(f"{self.root}/vectors")
        vectors = self.spark.read.schema(vectors.schema).parquet(f"{self.root}/vectors")
        centres = C.fit_batches(vectors.select("batch_time", "features"), self.k, self.max_iter)
        self.broker.publish(cluster_report(vectors, centres, self.seed), M.REPORT_TOPIC, part)

    def _note(self, closed: DataFrame, part: int) -> None:
        """Write the summary of closed batches, which marks them as reported."""
        S.summary_from_parsed(closed).write.mode("overwrite").parquet(f"{self.root}/summary/part={part}")

    def __call__(self, messages: DataFrame, micro_batch: int) -> None:
        part, start_of_batch = 2 * micro_batch, F.unix_micros("batch_time")
        if self.closed_until is None:
            self.closed_until = self._reported_until(part)
        # Every output reads the parsed table, in a session that may re-plan its joins as it runs.
        path = f"{self.root}/parsed-{micro_batch % 2}"
        parsed = M.parsed_legs(messages)
        parsed.write.mode("overwrite").parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)
        arrived = F.unix_micros("arrival_time")
        first, newest = parsed.agg(F.min(arrived), F.max(arrived)).first()
        closing = self.closed_until
        if newest is not None:
            closing = max(closing, (newest - self.grace) // BATCH_MICROS * BATCH_MICROS)
        fresh = parsed.select("msg_id", "batch_time", "is_object", F.struct(
            *(F.col("t")[name].alias(name) for name in FEATURE_WEIGHTS)).alias("t"))
        waiting = self._held(micro_batch - 1).drop("micro_batch").union(fresh) \
            .filter(start_of_batch >= self.closed_until)
        steps = [
            lambda: overwrite_batch(M.archive_from_parsed(parsed), f"{self.root}/archive", micro_batch,
                                    ("trade_date",)),
            lambda: waiting.filter(start_of_batch >= closing).withColumn("micro_batch", F.lit(micro_batch))
            .write.mode("overwrite").parquet(f"{self.root}/held-{micro_batch % 2}")]
        if closing > self.closed_until:
            closed = waiting.filter(start_of_batch < closing)
            steps += [lambda: self._publish(closed, part), lambda: self._note(closed, part)]
        if first is not None and first < self.closed_until:
            steps.append(lambda: overwrite_batch(
                fresh.filter(start_of_batch < self.closed_until).groupBy("batch_time").count(),
                f"{self.root}/late", micro_batch))
        # The outputs do not depend on each other, so their small jobs run side by side.
        with ThreadPoolExecutor(len(steps)) as pool:
            for done in [pool.submit(step) for step in steps]:
                done.result()
        self.closed_until = closing

    def finish(self) -> None:
        """Report the batches that are still open, when no more messages will come for them."""
        both = self._held(0).union(self._held(1))
        last = both.agg(F.max("micro_batch")).first()[0]
        if last is None:
            return
        part = 2 * last + 1
        waiting = both.filter((F.col("micro_batch") == last)
                              & (F.unix_micros("batch_time") >= self._reported_until(part)))
        if not waiting.isEmpty():
            self._publish(waiting, part)
            self._note(waiting, part)
        self.closed_until = None


def start_report_job(stream: DataFrame, reports: BatchReports, checkpoint: str, available_now: bool = True,
                     interval: str = "5 seconds") -> StreamingQuery:
    """Feed the trade topic to the reports, micro-batch by micro-batch."""
    writer = M.on_topic(stream).writeStream.foreachBatch(reports).option("checkpointLocation", checkpoint)
    return start(writer, available_now, interval)
