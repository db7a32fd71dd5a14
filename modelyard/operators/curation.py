"""Silver and Gold over the ledger batches that a report needs.

:class:`Curation` wires the contract operators together: batch lines -> normalised values
-> copies of repeated keys -> batch status -> accepted Silver rows -> Gold features.
:meth:`Curation.only` narrows the ledger first, so that lines of other batches are never
joined. What several steps read is written once per curation to the shared folder; nothing
is kept for the session, so a new report sees new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.features import bucketize, guarded_ratio, indicator_columns, rounded_delta
from modelyard.operators import contract as C
from modelyard.operators.ledger import batch_attributes, batch_files
from modelyard.operators.sizing import bounded_broadcast
from modelyard.sources.lake import stored
from modelyard.spec import FLAG_SPECS, LABEL, REQUIRED_RAW_COLUMNS

SILVER_COLUMNS = (
    "customerID",
    "SeniorCitizen",
    "tenure",
    "Contract",
    "InternetService",
    "PaymentMethod",
    "TechSupport",
    "PaperlessBilling",
    "MonthlyCharges",
    "TotalCharges",
    LABEL,
    "_batch_id",
    "_job_run_id",
    "_ingest_ts",
    "_source_file",
)

GOLD_COLUMNS = (
    "customerID",
    "tenure_bucket",
    "SeniorCitizen",
    "tenure",
    "MonthlyCharges",
    "TotalCharges",
    "avg_monthly_spend",
    "spend_delta",
    "is_month_to_month",
    "is_fiber",
    "is_echeck",
    "has_tech_support",
    "is_paperless",
    LABEL,
    "_batch_id",
    "_job_run_id",
    "_source_file",
    "_ingest_ts",
)

# Source fields the indicator flags read; a NULL in any of them rejects a Gold batch.
FLAG_SOURCES = tuple(dict.fromkeys(src for _, src, _ in FLAG_SPECS))

#: Words of 64 bits in the set of repeated keys; some ten million keys fit before many others are compared with them.
WORDS = 1 << 21
#: Lines whose keys one task counts.
TASK_LINES = 500_000


def _key_hash() -> Column:
    return F.xxhash64("batch_id", "customerID")


def _word(key_hash: str) -> Column:
    return F.pmod(F.shiftright(key_hash, 18), F.lit(WORDS))


def _bits(key_hash: str) -> Column:
    """The key's three bits in its word. Other keys seldom have all three of them set."""
    one = F.lit(1).cast("bigint")
    a, b, c = (F.call_function("shiftleft", one, F.pmod(F.shiftright(key_hash, at), F.lit(64)).cast("int")) for at in (0, 6, 12))
    return a.bitwiseOR(b).bitwiseOR(c)


def gold_features(silver: DataFrame) -> DataFrame:
    """Derive the feature table from Silver rows (any number of batches), narrow only."""
    return (
        silver.withColumn("tenure_bucket", bucketize("tenure"))
        .withColumn("avg_monthly_spend", guarded_ratio("TotalCharges", "tenure"))
        .withColumn("spend_delta", rounded_delta("MonthlyCharges", "avg_monthly_spend"))
        .withColumns(indicator_columns())
        .select(*[c for c in GOLD_COLUMNS if c in silver.columns or c not in SILVER_COLUMNS])
    )


class Curation:
    """Silver/Gold plan over all batches named in the ledger."""

    def __init__(
        self,
        landed: DataFrame,
        rows: DataFrame,
        ledger: DataFrame,
        required: Sequence[str] = REQUIRED_RAW_COLUMNS,
    ):
        self.landed = landed
        self.rows = rows
        self.ledger = ledger
        self.required = tuple(required)

    def only(self, environment: str | None = None, input_role: str | None = None, batch_id: str | None = None) -> "Curation":
        """The same over the batches with a ledger entry that matches. A batch keeps all of
        its entries, so its files and attributes don't change."""
        entries = self.ledger
        for column, value in (("environment", environment), ("input_role", input_role), ("batch_id", batch_id)):
            if value is not None:
                entries = entries.filter(F.col(column) == value)
        ledger = self.ledger.join(entries.select("batch_id").distinct(), "batch_id", "left_semi").select(*self.ledger.columns)
        return Curation(self.landed, self.rows, ledger, self.required)

    @classmethod
    def from_bronze(
        cls,
        bronze: DataFrame,
        manifest: DataFrame,
        attributes: DataFrame,
        required: Sequence[str] = REQUIRED_RAW_COLUMNS,
    ) -> "Curation":
        """Curate a stored Bronze batch: ``manifest`` lists its files (batch_id, file_id,
        file_path and header) and ``attributes`` its one ledger summary row."""
        cur = cls(manifest, None, None, required)
        cur.__dict__["files"] = manifest.select("batch_id", "file_id", "file_path", F.col("file_path").alias("file_order"))
        cur.__dict__["lines"] = bronze.select(
            F.col("_batch_id").alias("batch_id"),
            "_file_id",
            F.col("_source_file").alias("file_path"),
            F.col("_source_file").alias("file_order"),
            *REQUIRED_RAW_COLUMNS,
        ).withColumnRenamed("_file_id", "file_id")
        cur.__dict__["attributes"] = attributes
        return cur

    @cached_property
    def files(self) -> DataFrame:
        """(batch_id, file_id, file_path, file_order) of every listed file version in a
        ledger batch. ``file_order`` is a number that orders files as their paths do; it
        comes from a distributed sort. The table is stored, so that joins with the lines
        are planned by its real size."""
        files = batch_files(self.landed, self.ledger)
        order = files.select("file_path").distinct().orderBy("file_path").select(
            "file_path", F.monotonically_increasing_id().alias("file_order")
        )
        return stored(files.join(order, "file_path").select("batch_id", "file_id", "file_path", "file_order"))

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of every ledger batch with batch_id, file_id, file_path and
        file_order; a file version in two batches contributes its lines to both."""
        return self.rows.select("file_id", *REQUIRED_RAW_COLUMNS).join(self.files, "file_id", "inner")

    @cached_property
    def norm(self) -> DataFrame:
        return C.normalize(self.lines)

    @cached_property
    def attributes(self) -> DataFrame:
        return batch_attributes(self.ledger)

    @cached_property
    def repeated(self) -> DataFrame:
        """A bit set of the keys (batch_id, raw customerID) that have more than one line, as
        (word, bits) rows: at most :data:`WORDS`, however many keys there are.

        Nearly all keys are different, so counting them before the shuffle would only fill the
        memory of the tasks that read. There are as many tasks as the number of lines needs."""
        tasks = 1 + (self.lines if self.rows is None else self.rows).count() // TASK_LINES
        hashes = self.lines.filter("customerID IS NOT NULL").select(_key_hash().alias("_hash")).repartition(tasks, "_hash")
        keys = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
        return stored(keys.groupBy(_word("_hash").alias("word")).agg(F.bit_or(_bits("_hash")).alias("bits")))

    def _lines_where(self, repeated: bool) -> DataFrame:
        """Normalised lines whose key is in the bit set or NULL, or the others. All lines of a key
        are on the same side. A few keys without copies are taken for repeated ones, too."""
        words = bounded_broadcast(self.repeated.withColumnRenamed("word", "_word"))
        lines = self.lines.withColumn("_hash", _key_hash())
        held = F.coalesce(F.col("bits").bitwiseAND(_bits("_hash")) == _bits("_hash"), F.lit(False)) | F.col("customerID").isNull()
        found = lines.join(words, _word("_hash") == F.col("_word"), "left").filter(held if repeated else ~held)
        return C.normalize(found.drop("_hash", "_word", "bits"))

    @cached_property
    def summary(self) -> DataFrame:
        """Per key that may be repeated, stored: conflicts and the kept copy both read it."""
        return stored(C.key_summary(C.key_payloads(self._lines_where(repeated=True), order="file_order"), order="file_order"))

    @cached_property
    def deduplicated(self) -> DataFrame:
        """One row per (batch, raw customerID) with the kept copy's values and its file. Lines
        without copies are kept where they are read; only copies are brought together."""
        paths = self.files.select("file_order", F.col("file_path").alias("source_file")).distinct()
        kept = C.deduplicated(self.summary).join(paths, "file_order", "inner").drop("file_order")
        alone = self._lines_where(repeated=False).withColumnRenamed("file_path", "source_file")
        return alone.select(*kept.columns).union(kept)

    @cached_property
    def conflicts(self) -> DataFrame:
        return C.conflicting_duplicates(self.summary)

    @cached_property
    def status(self) -> DataFrame:
        """One row per batch: what its checks counted and whether it is accepted."""
        return stored(
            C.batch_status(
                self.attributes,
                C.rule_counts(self.norm),
                C.schema_failures(self.landed, self.files, self.required),
                self.conflicts,
            )
        )

    @cached_property
    def silver(self) -> DataFrame:
        accepted = self.status.filter("passed").select("batch_id", "job_run_id", "ingested_ts")
        return self.deduplicated.join(accepted, "batch_id", "inner").select(
            "customerID",
            "SeniorCitizen",
            "tenure",
            "Contract",
            "InternetService",
            "PaymentMethod",
            "TechSupport",
            "PaperlessBilling",
            "MonthlyCharges",
            "TotalCharges",
            F.when(F.col("Churn") == "Yes", 1).otherwise(0).alias(LABEL),
            F.col("batch_id").alias("_batch_id"),
            F.col("job_run_id").alias("_job_run_id"),
            F.col("ingested_ts").alias("_ingest_ts"),
            F.col("source_file").alias("_source_file"),
        )

    @cached_property
    def features(self) -> DataFrame:
        """Gold rows of accepted batches without a NULL indicator source field, for one reader.
        Within an accepted batch all copies of a key agree, so a kept row has a NULL field exactly
        when some line of the batch has one; the line count comes from the status."""
        clean = self.status.filter("passed AND null_flag_lines = 0").select(F.col("batch_id").alias("_batch_id"))
        return gold_features(self.silver.join(clean, "_batch_id", "left_semi"))

    @cached_property
    def gold(self) -> DataFrame:
        """The same rows, stored for several readers."""
        return stored(self.features)
