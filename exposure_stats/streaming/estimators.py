"""Streaming estimators over the reading register.

The register is read with Structured Streaming as a growing folder of parquet files, in file
order. A streaming aggregation keeps, per ``(building_id, town_id)``, the same partial state as
the batch plan (:mod:`exposure_stats.operators.groups`): counts, sums and maxima of corrected
readings passing the row rules, and whether the group holds an after-remediation reading.
Rules that look beyond the row are applied when the result is read: remediation per building
(so an after-remediation reading that arrives late still removes the building's earlier
ordinary readings) and the known-town rule per town.

Each micro-batch writes its updated groups to ``<state>/updates/batch_id=<n>`` with overwrite,
so a batch replayed after a failure replaces its own output; together with the query's
checkpoint under ``<state>/checkpoint`` a restart neither loses nor double counts rows. The
current state of a group is its row in the latest batch that updated it; :func:`compact_state`
writes that state as a snapshot, so reads need not go through the whole history. State is one
entry per (building, town) pair, so it grows with the building stock, not with time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions import rules as R
from exposure_stats.operators import distribution as D
from exposure_stats.operators import groups as G
from exposure_stats.operators.eligibility import attach_lookups
from exposure_stats.operators.floors import attach_mean_floor, corrected_value, missing_floor_error
from exposure_stats.plans import audits as A


# What the log-normal fit needs to know of a reading besides its value.
_READING_LOG = ("building_id", "town_id", "canton", "measurement_type")
_READING_LOG_SCHEMA = "building_id long, town_id long, canton string, measurement_type string"

# Files taken per micro-batch: bounds the work of one batch when a backlog of deliveries waits.
STREAM_FILES_PER_TRIGGER = 64

# Spark skips files that are older than this, counted back from the newest one. Deliveries may be
# dated long ago, so the limit lies beyond the life of any register.
STREAM_FILE_AGE = "36500d"


def read_register_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The register as an unbounded stream of parquet files under ``path``.

    ``path`` is a folder of parquet files (subfolders included), or a single parquet file (then
    its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(S.READINGS_SCHEMA).option("maxFileAge", STREAM_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    # New files may arrive in subfolders (one per delivery); all are read, in file order.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one parquet file rather than a folder of them."""
    files = spark.read.schema(S.READINGS_SCHEMA).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def _update_log_writer(state: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/updates/batch_id={batch_id}")

    return write


def run_group_stream(
    groups: DataFrame, state: str, *, available_now: bool = True, name: str | None = None
):
    """Start the streaming aggregation ``groups`` with its update log and checkpoint.

    With ``available_now`` the query processes every file present and then stops; this
    call waits for it. Otherwise the running query is returned.
    """
    writer = (
        groups.writeStream.outputMode("update")
        .foreachBatch(_update_log_writer(state))
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_value_stream(
    spark: SparkSession,
    readings_path: str,
    floors: DataFrame,
    state: str,
    *,
    cutoff: _dt.date | None = None,
    max_files_per_trigger: int | None = STREAM_FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Stream the register into per-(building, town) sums of corrected readings."""
    stream = read_register_stream(spark, readings_path, max_files_per_trigger)
    groups = G.value_groups(stream, floors, cutoff=cutoff)
    return run_group_stream(groups, state, available_now=available_now)


def run_reading_stream(
    spark: SparkSession,
    readings_path: str,
    floors: DataFrame,
    state: str,
    *,
    max_files_per_trigger: int | None = STREAM_FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Stream the register into a log of the corrected readings that may count.

    How many readings lie within limits that follow from all of them cannot be told from sums, so
    every reading that passes the row rules is kept, in a few narrow columns, with the
    after-remediation readings that decide about others. Nothing is held in the state store.
    """
    rows = attach_mean_floor(read_register_stream(spark, readings_path, max_files_per_trigger), floors)
    log = rows.select(*_READING_LOG, R.all_of(R.row_local_rules().values()).alias("passes"),
                      corrected_value().alias("corrected"))
    kept = log.where(F.col("passes") | F.coalesce(R.is_after_remediation(), F.lit(False)))
    return run_group_stream(kept, state, available_now=available_now)


def run_rule_stream(
    spark: SparkSession,
    readings_path: str,
    state: str,
    *,
    max_files_per_trigger: int | None = STREAM_FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Stream the register into per-(building, town) rule failure counts."""
    stream = read_register_stream(spark, readings_path, max_files_per_trigger)
    groups = G.rule_groups(stream, audit_cutoff=S.CUTOFF_2004)
    return run_group_stream(groups, state, available_now=available_now)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_groups(spark: SparkSession, state: str) -> DataFrame:
    """The latest state of every group: the newest snapshot (see :func:`compact_state`) and the
    micro-batches written after it, each group taken from the latest batch that updated it."""
    updates = spark.read.parquet(f"{state}/updates")
    snapshots = _read_if_present(spark, f"{state}/snapshots")
    if snapshots is not None:
        last = snapshots.agg(F.max("snapshot_id")).first()[0]
        base = snapshots.where(F.col("snapshot_id") == last).drop("snapshot_id")
        updates = updates.where(F.col("batch_id") > last).unionByName(
            base.withColumn("batch_id", F.lit(last).cast(updates.schema["batch_id"].dataType))
        )
    keys = list(G.BUILDING_KEYS)
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_state")
    )
    return latest.select(*keys, *[F.col("_state")[c].alias(c) for c in values])


def compact_state(spark: SparkSession, state: str) -> int:
    """Write the current state as a snapshot tagged with the last batch id it includes.

    Later reads start from the snapshot and only read the batches written after it, so the
    cost of reading no longer grows with the stream's history. Earlier batch folders stay in
    place. Writing the same snapshot again replaces it, so an interrupted compaction can be
    rerun. Returns the batch id of the snapshot.
    """
    last = spark.read.parquet(f"{state}/updates").agg(F.max("batch_id")).first()[0]
    current_groups(spark, state).write.mode("overwrite").parquet(
        f"{state}/snapshots/snapshot_id={last}"
    )
    return int(last)


def national_mean_from_state(spark: SparkSession, state: str, populations: DataFrame) -> DataFrame:
    """``national_mean`` and ``covered_population`` over the stream's current state."""
    groups = current_groups(spark, state)
    towns = G.town_values(G.building_values(groups, "mean"), populations)
    return G.population_weighted_mean(towns).drop("_matched", "_any_bad")


def rule_impact_from_state(spark: SparkSession, state: str, populations: DataFrame) -> DataFrame:
    """Per-rule failure counts and shares over the stream's current state."""
    totals = A.rule_totals_from_groups(current_groups(spark, state), populations)
    return A.rule_impact_from_totals(totals)


def lognormal_summary_from_state(spark: SparkSession, state: str, populations: DataFrame) -> DataFrame:
    """The log-normal fit and its coverage over all readings streamed so far.

    The rules that look at a building's or town's other rows are applied here, so it does not matter
    in which order rows arrived. An eligible reading without a mean floor fails the job.
    """
    log = _read_if_present(spark, f"{state}/updates")
    if log is None:  # nothing has arrived yet
        log = spark.createDataFrame([], f"{_READING_LOG_SCHEMA}, passes boolean, corrected double")
    flagged = attach_lookups(log, populations).where(F.col("passes"))
    eligible = flagged.where(R.known_town(F.col("_town_known")) & R.not_superseded(F.col("_remediated")))
    value = F.when(F.col("corrected").isNull(), missing_floor_error()).otherwise(F.col("corrected"))
    return D.lognormal_summary(D.log_concentrations(eligible.select(value.cast("double").alias("corrected"))))
