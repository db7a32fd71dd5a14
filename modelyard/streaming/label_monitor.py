"""Monitor each scored batch once, as soon as a stream of late labels completes it.

All arrivals are appended to one log. A batch is complete at the earliest time by which each of
its predictions had a readable label; what arrives after that never changes its result. Labels
may be delivered out of order: a batch is decided only when the feed has gone on for ``lateness``
beyond that time, or has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelyard.operators import curves
from modelyard.operators.late_labels import LINEAGE, readable_label
from modelyard.sources.lake import Lake, stored, temporary_tables
from modelyard.spec import KEY, LABEL, PREDICTION, PROBABILITY

BATCH = ["environment", "batch_id"]
RESULT = ["completed_ts", "accuracy", "f1", "roc_auc"]
HISTORIES = {
    "label_log": f"environment string, batch_id string, {KEY} string, arrived_ts timestamp, {LABEL} int",
    "monitored_batches": "environment string, batch_id string, completed_ts timestamp, accuracy double, f1 double, roc_auc double",
    "overdue_batches": "environment string, batch_id string, scored_ts timestamp, reported_at timestamp",
}


class LabelMonitor:
    """Keeps in ``lake`` the histories ``label_log``, ``monitored_batches`` and ``overdue_batches``,
    each of the last two with one row per batch at most, also across restarts.

    ``predictions`` are read when the monitor is made: batches scored later are taken up by the
    next one. Batches of several scoring runs or with a repeated customer are refused."""

    def __init__(
        self, lake: Lake, predictions: DataFrame, lateness: dt.timedelta = dt.timedelta(days=7),
        overdue_after: dt.timedelta = dt.timedelta(days=45),
    ):
        self.lake, self.lateness, self.overdue_after = lake, lateness, overdue_after
        self.predictions = predictions.distinct().withColumnsRenamed({"_environment": "environment", "_batch_id": "batch_id"})
        rows = F.count(F.lit(1))
        self.batches = stored(self.predictions.groupBy(*BATCH).agg(
            rows.alias("predictions"),
            ((F.count_distinct(F.struct(*LINEAGE)) > 1) | (F.count_distinct(KEY) < rows)).alias("refused"),
            F.max("_scored_ts").alias("scored_ts"),
        ))

    def start(self, arrivals: DataFrame, **trigger) -> StreamingQuery:
        """Start the stream of ``arrivals`` (environment, batch_id, customerID, Churn, arrived_ts), by
        default to take in what is there and stop; a restart goes on where the last run ended."""
        return (
            arrivals.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.lake.root}/label_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start()
        )

    def take_in(self, arrivals: DataFrame, _batch: int) -> None:
        """Log some arrivals and decide what they complete. Taken in twice, they change nothing."""
        self.lake.append_history(arrivals.withColumn(LABEL, readable_label("Churn")).select(*BATCH, KEY, "arrived_ts", LABEL), "label_log")
        self.decide(self.lateness)

    def _history(self, name: str) -> DataFrame:
        return self.lake.read_history(name, StructType.fromDDL(HISTORIES[name]))

    def _latest(self) -> dt.datetime | None:
        return self._history("label_log").agg(F.max("arrived_ts")).first()[0]

    def decide(self, lateness: dt.timedelta) -> None:
        """Monitor the batches that were complete ``lateness`` before the newest arrival, and
        report those that are overdue."""
        latest = self._latest()
        if latest is None:
            return
        now = F.lit(latest)
        labels = self._history("label_log").filter(F.col(LABEL).isNotNull())
        with temporary_tables(self.lake.spark):
            undecided = stored(self.batches.filter(~F.col("refused")).join(self._history("monitored_batches"), BATCH, "left_anti"))
            first = labels.join(undecided, BATCH, "left_semi").groupBy(*BATCH, KEY).agg(F.min("arrived_ts").alias("first_ts"))
            complete = stored(
                self.predictions.select(*BATCH, KEY).join(first, [*BATCH, KEY])
                .groupBy(*BATCH).agg(F.count(F.lit(1)).alias("labelled"), F.max("first_ts").alias("completed_ts"))
                .join(undecided, BATCH).filter("labelled = predictions").select(*BATCH, "completed_ts")
            )
            due = complete.filter(F.col("completed_ts") <= now - F.lit(lateness))
            if not due.isEmpty():
                self.lake.append_history(self._measured(due, labels), "monitored_batches")
            late = undecided.filter(now > F.col("scored_ts") + F.lit(self.overdue_after)).join(complete, BATCH, "left_anti")
            known = self._history("overdue_batches")
            new = stored(late.join(known, BATCH, "left_anti").select(*BATCH, "scored_ts", now.alias("reported_at")))
            if not new.isEmpty():
                self.lake.append_history(new, "overdue_batches")

    def _measured(self, due: DataFrame, labels: DataFrame) -> DataFrame:
        """Quality of the stored decisions against the labels known when a batch was complete."""
        known = (
            labels.join(due, BATCH).filter("arrived_ts <= completed_ts")
            .groupBy(*BATCH, KEY).agg(F.max(F.struct("arrived_ts", LABEL))[LABEL].alias(LABEL))
        )
        rows = stored(self.predictions.select(*BATCH, KEY, PROBABILITY, PREDICTION).join(known, [*BATCH, KEY]))
        decisions = curves.threshold_metrics(curves.confusion_counts(rows, BATCH, PREDICTION, LABEL), BATCH)
        ranks = curves.ranking_metrics(rows, BATCH, PROBABILITY, LABEL)
        return due.join(decisions, BATCH).join(ranks, BATCH).select(*BATCH, *RESULT)

    def finish(self) -> None:
        """Decide what is complete now that the feed has ended."""
        self.decide(dt.timedelta(0))

    def report(self) -> DataFrame:
        """Each batch with its status: refused, monitored, overdue or waiting."""
        overdue = F.lit(self._latest()).cast("timestamp") > F.col("scored_ts") + F.lit(self.overdue_after)
        status = (
            F.when(F.col("refused"), "refused").when(F.col("completed_ts").isNotNull(), "monitored")
            .when(overdue, "overdue").otherwise("waiting")
        )
        return self.batches.join(self._history("monitored_batches"), BATCH, "left").select(
            *BATCH, "predictions", status.alias("status"), *RESULT
        )
