"""The upstream change feed as a lasting state: followed as a stream, applied in daily
batches, and turned into a history.

The state keeps the catalog as it was at the start and, for every path that changed, the
change that won so far, deletes included.  The winner is the one with the highest version,
so changes may come in any order, late or twice, and a deleted path is not brought back by
an older change.  New winners are appended to the state, and folded together once several
sets have gathered.  Each set is published together with the position it leads to.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubflow.functions.time import utc_day
from hubflow.operators.store import TableStore
from hubflow.plans.catalog import mirror_batch_backlog, mirror_sync_state, winning_changes
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan, table_stream

START = "starting_repositories"
WINNERS = "winning_changes"
CHANGE_COLUMNS = ["change_id", "repo_path", "version", "op", "repo_type", "downloads", "description"]
SETS = 16


def start_mirror(store: TableStore, repos: DataFrame) -> None:
    """Keep the repositories that the state starts from, unless there is a state."""
    if START not in store.tables():
        store.commit({START: repos.select("repo_id", "path", "repo_type", "downloads", "description")})


def apply_changes(store: TableStore, changes: DataFrame, position: dict) -> None:
    """Add the winners among ``changes`` to the state and publish them with ``position``."""
    winners = winning_changes(changes.select(CHANGE_COLUMNS)).select(CHANGE_COLUMNS)
    sets = len(store.manifest()["tables"].get(WINNERS, []))
    if sets < SETS:
        store.commit(appends={WINNERS: winners}, meta=position)
    else:
        store.commit({WINNERS: winning_changes(store.read(WINNERS).unionByName(winners)).select(CHANGE_COLUMNS)}, meta=position)


def mirror_catalog(store: TableStore, prefix: str = "MIR_") -> DataFrame:
    """The mirrored catalog in its present state; see ``catalog.mirror_sync_state``."""
    start = store.read(START)
    changes = store.read(WINNERS) if WINNERS in store.tables() else start.sparkSession.createDataFrame(
        [], "change_id long, repo_path string, version long, op string, repo_type string, downloads long, description string")
    return mirror_sync_state(start, winning_changes(changes), prefix)


def mirror_sync_stream(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """The mirrored catalog after following the change feed as a stream to its present end.

    With the same ``out`` a later call goes on where the last one stopped.  A batch that
    is already part of the state is not applied again.
    """
    out = out or work_dir(spark, "mirror_sync_stream")
    store = TableStore(spark, f"{out}/store")
    start_mirror(store, table_scan(spark, folder, "repositories"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        last = store.meta().get("stream_position", {})
        if stream is None or last.get("stream") != stream or batch_id > last["batch"]:
            apply_changes(store, batch, {"stream_position": {"stream": stream, "batch": batch_id}})

    schema = table_scan(spark, folder, "mirror_changes").schema
    table = table_stream(spark, folder, "mirror_changes", schema, files_per_batch)
    table.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return mirror_catalog(store)


def apply_pending_batches(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply the daily batches of the feed that the store's ledger lacks, and describe them.

    The ledger takes in their names in the same commit as their changes, so a
    failure leaves neither.  All pending days are applied at once.
    """
    done = store.meta().get("ledger", [])
    ledger = changes.sparkSession.createDataFrame([(name,) for name in done], "name string")
    backlog = mirror_batch_backlog(changes, ledger)
    names = sorted(row["batch_name"] for row in backlog.select("batch_name").collect())
    if names:
        days = [name.removeprefix("mirror-") for name in names]
        pending = changes.where(utc_day("received_at").isin([F.lit(day).cast("date") for day in days]))
        apply_changes(store, pending, {"ledger": sorted({*done, *names})})
    return backlog


def mirror_periods(changes: DataFrame) -> DataFrame:
    """Every change that was ever in force, and from when to when.

    At any moment the change with the highest version so far is in force, whenever it
    arrived.  Each path's days are searched apart from each other, and only their highest
    versions are compared across days, so that a path with very many changes is no one
    task's work.
    """
    rank = F.struct("version", "change_id")
    row = F.struct("change_id", "op", "version", "repo_type", "downloads", "license", "description")
    # Of the changes made at one moment only the highest can be in force.
    moments = changes.groupBy("repo_path", "changed_at").agg(F.max_by(row, rank).alias("c")).select(
        "repo_path", "changed_at", utc_day("changed_at").alias("day"), "c.*")
    by_path, by_day = Window.partitionBy("repo_path").orderBy("day"), Window.partitionBy("repo_path", "day").orderBy("changed_at")
    so_far = (Window.unboundedPreceding, -1)

    highest = moments.groupBy("repo_path", "day").agg(F.max(rank).alias("top"))
    earlier = highest.select("repo_path", "day", F.max("top").over(by_path.rowsBetween(*so_far)).alias("before"))
    level = moments.join(earlier, ["repo_path", "day"]).withColumn("before", F.greatest("before", F.max(rank).over(by_day.rowsBetween(*so_far))))
    valid = level.where(F.col("before").isNull() | (rank > F.col("before")))

    first = valid.groupBy("repo_path", "day").agg(F.min("changed_at").alias("begins"))
    later = first.select("repo_path", "day", F.lead("begins").over(by_path).alias("next_day"))
    return valid.join(later, ["repo_path", "day"]).select(
        "change_id", "repo_path", "version", "op", "repo_type", "downloads", "license", "description",
        F.col("changed_at").alias("valid_from"), F.coalesce(F.lead("changed_at").over(by_day), F.col("next_day")).alias("valid_to"))


def mirror_history(spark: SparkSession, folder: str) -> DataFrame:
    """The states of every mirrored repository with the time each was valid; a deleted one has none."""
    return mirror_periods(table_scan(spark, folder, "mirror_changes")).where(F.col("op") == "upsert").drop("op")


# --------------------------------------------------------------------------- licences
def license_key(name: Column | str) -> Column:
    """Licence names that differ only in the case of ASCII letters have one key."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def upstream_licenses(changes: DataFrame) -> DataFrame:
    """The licence that upstream now states per path, and since when: repo_path, upstream_license, since.

    Only upserts that name a licence count; deleted paths have none.  The last change of
    every licence tells where the current one's unbroken run begins, so a path's changes
    are aggregated and never put in order.
    """
    order = F.struct("version", "change_id")
    key = F.when(F.col("op") == "upsert", license_key("license"))
    by_last = Window.partitionBy("repo_path").orderBy(F.col("last").desc())
    current = (changes.where(key.isNotNull()).groupBy("repo_path", key.alias("key")).agg(F.max(order).alias("last"))
               .select("repo_path", "key", F.lead("last").over(by_last).alias("before"), F.row_number().over(by_last).alias("place"))
               .where("place = 1"))
    in_run = (key == F.col("key")) & (F.col("before").isNull() | (order > F.col("before")))
    return (changes.join(current, "repo_path").groupBy("repo_path")
            .agg(F.max_by("op", order).alias("op"),
                 F.max_by("license", F.when(in_run, order)).alias("upstream_license"),
                 F.min_by("changed_at", F.when(in_run, order)).alias("since"))
            .where(F.col("op") != "delete").drop("op"))


def license_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mirrored assets whose stored licence is missing or differs from the one upstream states."""
    upstream = upstream_licenses(table_scan(spark, folder, "mirror_changes")).withColumnRenamed("repo_path", "path")
    repos = table_scan(spark, folder, "repositories").select("repo_id", "path").join(upstream, "path")
    assets = table_scan(spark, folder, "repo_assets").select(
        "asset_id", F.col("repository_id").alias("repo_id"), F.col("license").alias("stored_license"))
    return (assets.join(repos, "repo_id")
            .where(~license_key("stored_license").eqNullSafe(license_key("upstream_license")))
            .select("asset_id", "repo_id", "path", "stored_license", "upstream_license", "since"))
