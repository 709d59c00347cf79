"""Alerts on customers whose payments fail again and again, from the order stream.

Two steps keep state per key. The first remembers the ids of known orders and passes on
the first record of each. The second remembers, per customer, the failures that may still
become part of an alert, fewer than an alert needs; a timer forgets them in time. Both sort
the records of a micro-batch by arrival, so cuts and restarts change no alert.

These rules follow one event after another, which no built-in aggregate can express. So
they are small Python processors; Spark keeps and restores their state.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shopstream.operators.parse import ARRIVAL_ORDER, parse_lenient
from shopstream.streaming.live_orders import ROCKSDB_PROVIDER

FAILURES = 3
HOURS = 24

# times are whole microseconds inside the processors, so no time zone plays a part there
_ORDER = ("order_id string, customer_id string, payment_status string, total_amount double, arrived bigint, "
          "broker_ts timestamp, topic_partition int, topic_offset bigint")
_RAISED = "customer_id string, order_id string, alert_at bigint, first_failed_at bigint, order_ids array<string>, amount double"
ALERT = "customer_id string, order_id string, alert_at timestamp, first_failed_at timestamp, order_ids array<string>, amount double"


def _by_arrival(rows: Iterable[Row]) -> list[Row]:
    return sorted(rows, key=lambda row: (row.arrived, row.topic_partition, row.topic_offset))


class FirstRecords(StatefulProcessor):
    """Passes on the first record of each order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "known boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        if not self.known.exists():
            self.known.update((True,))
            yield _by_arrival(rows)[0]

    def close(self) -> None:
        pass


class RepeatedFailures(StatefulProcessor):
    """Raises an alert when a customer's failed orders reach ``failures`` within ``hours``."""

    def __init__(self, failures: int = FAILURES, hours: float = HOURS) -> None:
        self.failures, self.span = failures, round(hours * 3_600_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "order_id string, failed_at bigint, amount double")

    def _keep(self, open_: list[tuple]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if open_:
            self.open.put(open_)
            # timers count milliseconds; this one is late rather than early, as a failure counts to its very end
            self.handle.registerTimer((open_[0][1] + self.span) // 1000 + 1)
        else:
            self.open.clear()

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        open_ = [tuple(row) for row in self.open.get()]
        for row in _by_arrival(rows):
            open_ = [o for o in open_ if row.arrived - o[1] <= self.span]
            open_.append((row.order_id, row.arrived, row.total_amount))
            if len(open_) == self.failures:
                amount = math.fsum(o[2] for o in open_ if o[2] is not None)
                yield Row(customer_id=key[0], order_id=row.order_id, alert_at=row.arrived, first_failed_at=open_[0][1],
                          order_ids=[o[0] for o in open_], amount=amount)
                open_ = []
        self._keep(open_)

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        end = expiredTimerInfo.getExpiryTimeInMs() * 1000
        self._keep([o for o in map(tuple, self.open.get()) if o[1] + self.span >= end])
        return iter(())

    def close(self) -> None:
        pass


def payment_alerts(topic: DataFrame, failures: int = FAILURES, hours: float = HOURS, lateness: str = "1 hour") -> DataFrame:
    """The stream of alerts. Records more than ``lateness`` behind the newest arrival are too late to count."""
    orders = parse_lenient(topic).select("order_id", "customer_id", "payment_status", "total_amount", F.unix_micros("broker_ts").alias("arrived"), *ARRIVAL_ORDER)
    first = orders.withWatermark("broker_ts", lateness).groupBy("order_id").transformWithState(
        FirstRecords(), _ORDER, "append", "eventTime", eventTimeColumnName="broker_ts")
    failed = first.where((F.col("payment_status") == "failed") & F.col("customer_id").isNotNull())
    raised = failed.groupBy("customer_id").transformWithState(RepeatedFailures(failures, hours), _RAISED, "append", "eventTime")
    return raised.withColumns({time: F.timestamp_micros(time) for time in ("alert_at", "first_failed_at")})


def start_payment_alerts(topic: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of alerts into a Parquet table; state is kept in RocksDB, as its timers require."""
    topic.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = payment_alerts(topic).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_payment_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(ALERT).parquet(out_path)
