"""Catalog maintenance: purging mirrored content, applying the mirror feed,
storage and integrity reports, snapshots and truncation.

The catalog is users -> namespaces -> repositories -> (assets, files).  Every
job reads the tables as they are and, when it changes them, publishes new
versions of all changed tables in one commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubflow.functions.time import utc_day
from hubflow.operators.components import connected_components
from hubflow.operators.mutate import delete_where, is_true, semi_join_delete
from hubflow.operators.numbering import assign_ids, page_rows
from hubflow.operators.store import TableStore
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

CATALOG_TABLES = ["hub_users", "hub_namespaces", "repositories", "repo_assets", "repo_files"]
PURGE_TABLES = CATALOG_TABLES + ["mirror_changes"]

# Parent links of the catalog: (child table, child column, parent table, parent column).
CATALOG_REFERENCES = [
    ("hub_namespaces", "user_id", "hub_users", "user_id"),
    ("repositories", "namespace_id", "hub_namespaces", "namespace_id"),
    ("repo_assets", "repository_id", "repositories", "repo_id"),
    ("repo_files", "repository_id", "repositories", "repo_id"),
]


def _store(spark: SparkSession, job: str, root: str | None) -> TableStore:
    return TableStore(spark, root or work_dir(spark, job))


def _row_counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- purge
def mirrored_namespace(prefix: str) -> Column:
    """True for namespaces that a purge of mirrored content deletes."""
    return is_true(F.col("mirrored")) & F.col("path").startswith(prefix)


def mirrored_repository(prefix: str, source: str) -> Column:
    """True for repositories that a purge of mirrored content deletes."""
    return is_true((F.col("source") == source) & F.col("path").startswith(prefix))


def remaining_users(users: DataFrame, namespaces: DataFrame, prefix: str) -> DataFrame:
    """The accounts that a purge of mirrored content keeps."""
    return semi_join_delete(users, namespaces.where(mirrored_namespace(prefix)), ("user_id", "user_id"),
                            pred=F.col("username").startswith(prefix))


def purge_mirrored(tables: dict[str, DataFrame], prefix: str, source: str) -> dict[str, DataFrame]:
    """The surviving rows of each table after purging mirrored content.

    All key sets come from the input state: a user goes when the name starts
    with ``prefix`` and the user owns a mirrored namespace with that prefix;
    namespaces, repositories and their children go by their own tests.  A row
    whose test is NULL stays.
    """
    repos = tables["repositories"]
    purged_repos = repos.where(mirrored_repository(prefix, source))
    return {
        "hub_users": remaining_users(tables["hub_users"], tables["hub_namespaces"], prefix),
        "hub_namespaces": delete_where(tables["hub_namespaces"], mirrored_namespace(prefix)),
        "repositories": delete_where(repos, mirrored_repository(prefix, source)),
        "repo_assets": semi_join_delete(tables["repo_assets"], purged_repos, ("repository_id", "repo_id")),
        "repo_files": semi_join_delete(tables["repo_files"], purged_repos, ("repository_id", "repo_id")),
        "mirror_changes": delete_where(tables["mirror_changes"]),
    }


def mirror_purge(spark: SparkSession, folder: str, prefix: str = "MIR_", source: str = "upstream",
                 store_root: str | None = None) -> DataFrame:
    """Purge mirrored content and report deleted and kept rows per table and in total.

    The six surviving tables are written as new versions and published together
    in one commit, so a failure leaves the previous state in place.
    """
    tables = {name: table_scan(spark, folder, name) for name in PURGE_TABLES}
    store = _store(spark, "mirror_purge", store_root)
    store.commit(purge_mirrored(tables, prefix, source), meta={"job": "mirror_purge", "prefix": prefix, "source": source})
    before = _row_counts(tables, "rows_before")
    after = _row_counts({name: store.read(name) for name in PURGE_TABLES}, "kept_rows")
    per_table = before.join(after, "table_name").select(
        "table_name", (F.col("rows_before") - F.col("kept_rows")).alias("deleted_rows"), "kept_rows")
    total = per_table.agg(F.lit("total").alias("table_name"), F.sum("deleted_rows").alias("deleted_rows"),
                          F.sum("kept_rows").alias("kept_rows"))
    return per_table.unionByName(total)


def reclaimable_content(files: DataFrame, purged_repos: DataFrame) -> DataFrame:
    """Contents whose every file goes with ``purged_repos``: sha, files, size_bytes.

    Any other file protects its content, also one that belongs to no repository.
    """
    going = purged_repos.select(F.col("repo_id").alias("repository_id"), F.lit(True).alias("_goes"))
    return (files.join(going, "repository_id", "left").groupBy("sha")
            .agg(F.count(F.lit(1)).alias("files"), F.min_by("size_bytes", "file_id").alias("size_bytes"), F.count_if(F.col("_goes").isNull()).alias("_stay"))
            .where("_stay = 0").drop("_stay"))


def purge_reclaimable_content(spark: SparkSession, folder: str, prefix: str = "MIR_", source: str = "upstream") -> DataFrame:
    """Stored contents that no file needs any more after a purge of mirrored repositories."""
    repos = table_scan(spark, folder, "repositories").where(mirrored_repository(prefix, source))
    return reclaimable_content(table_scan(spark, folder, "repo_files"), repos)


def stranded_repositories(users: DataFrame, namespaces: DataFrame, repos: DataFrame, prefix: str, source: str) -> DataFrame:
    """Repositories that a purge keeps while it deletes their namespace or its owner: with a ``reason``.

    References that lead nowhere before the purge strand nothing.
    """
    staying = repos.where(~mirrored_repository(prefix, source)).select("repo_id", "namespace_id", "path", "private")
    homes = namespaces.select("namespace_id", "user_id", mirrored_namespace(prefix).alias("_deleted"))
    # Only accounts with the prefix can go, so the rest of the accounts never meet the namespaces.
    named = users.where(F.col("username").startswith(prefix))
    owners = (named.join(namespaces.where(mirrored_namespace(prefix)), "user_id", "left_semi")
              .select("user_id", F.lit("owner").alias("_owner")))
    reasons = homes.join(owners, "user_id", "left").select(
        "namespace_id", F.when(F.col("_deleted"), F.lit("namespace")).otherwise(F.col("_owner")).alias("reason"))
    return staying.join(reasons.where("reason is not null"), "namespace_id").drop("namespace_id")


def purge_stranded_repositories(spark: SparkSession, folder: str, prefix: str = "MIR_", source: str = "upstream") -> DataFrame:
    """Repositories to move before a purge of mirrored content, with the files and bytes they hold."""
    users, namespaces, repos = (table_scan(spark, folder, name) for name in ("hub_users", "hub_namespaces", "repositories"))
    held = table_scan(spark, folder, "repo_files").groupBy(F.col("repository_id").alias("repo_id")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("size_bytes"))
    return (stranded_repositories(users, namespaces, repos, prefix, source).join(held, "repo_id", "left")
            .select("repo_id", "path", "private", "reason", F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("size_bytes", F.lit(0)).alias("size_bytes")))


# --------------------------------------------------------------------------- mirror feed
def winning_changes(changes: DataFrame, cursor=None) -> DataFrame:
    """The winning change per repo_path: highest version, ties to the larger change_id."""
    if cursor is not None:
        changes = changes.where(F.col("received_at") > F.lit(cursor).cast("timestamp"))
    cols = [c for c in changes.columns if c != "repo_path"]
    return (changes.groupBy("repo_path")
            .agg(F.max_by(F.struct(*cols), F.struct("version", "change_id")).alias("w"))
            .select("repo_path", "w.*"))


def mirrored_catalog(repos: DataFrame, prefix: str = "MIR_") -> DataFrame:
    """The mirrored part of the catalog: one row per path, the smallest repo_id on repeats."""
    return (repos.where(F.col("path").startswith(prefix))
            .groupBy("path")
            .agg(F.min_by(F.struct("repo_type", "downloads", "description"), F.col("repo_id")).alias("c"))
            .select(F.col("path").alias("repo_path"), "c.*"))


def mirror_sync_state(repos: DataFrame, winners: DataFrame, prefix: str = "MIR_") -> DataFrame:
    """The mirrored catalog after applying the winning changes."""
    cur = mirrored_catalog(repos, prefix).withColumn("_here", F.lit(True)).alias("c")
    w = winners.select("repo_path", "op", "version", "repo_type", "downloads", "description").alias("w")
    known = repos.select(F.col("path").alias("repo_path"), F.lit(True).alias("_known")).distinct()
    joined = cur.join(w, "repo_path", "full_outer").join(known, "repo_path", "left")
    return joined.where(F.coalesce(F.col("w.op"), F.lit("upsert")) != "delete").select(
        "repo_path",
        F.coalesce(F.col("w.repo_type"), F.col("c.repo_type")).alias("repo_type"),
        F.coalesce(F.col("w.downloads"), F.col("c.downloads")).alias("downloads"),
        F.coalesce(F.col("w.description"), F.col("c.description")).alias("description"),
        F.col("w.version").alias("applied_version"),
        F.col("_known").isNull().alias("is_new"),
    )


def mirror_sync_apply(spark: SparkSession, folder: str, cursor=None, prefix: str = "MIR_",
                      store_root: str | None = None) -> DataFrame:
    """Apply the change feed (changes received after ``cursor``) to the mirrored catalog.

    The new catalog and the cursor reached (the latest received_at applied) are
    committed together.
    """
    repos = table_scan(spark, folder, "repositories")
    changes = table_scan(spark, folder, "mirror_changes")
    if cursor is not None:
        changes = changes.where(F.col("received_at") > F.lit(cursor).cast("timestamp"))
    winners = winning_changes(changes)
    reached = changes.agg(F.max("received_at").alias("m")).first()["m"]
    store = _store(spark, "mirror_sync_apply", store_root)
    store.commit({"mirror_catalog": mirror_sync_state(repos, winners, prefix)},
                 meta={"cursor": reached.isoformat() if reached is not None else None if cursor is None else str(cursor)})
    return store.read("mirror_catalog")


def mirror_new_repo_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for repository paths first seen in the feed, after the largest existing id.

    New paths are numbered in binary order of repo_path without gaps; the
    numbering is distributed (range buckets plus bucket offsets).
    """
    repos = table_scan(spark, folder, "repositories")
    winners = winning_changes(table_scan(spark, folder, "mirror_changes"))
    existing = repos.select(F.col("path").alias("repo_path")).distinct()
    new_paths = winners.where(F.col("op") == "upsert").select("repo_path").join(existing, "repo_path", "left_anti")
    high = repos.agg(F.max("repo_id").alias("m")).first()["m"]
    return assign_ids(new_paths, ["repo_path"], high, id_col="repo_id").select("repo_path", "repo_id")


# --------------------------------------------------------------------------- storage
def repo_size_admission(spark: SparkSession, folder: str, repo_cap: int = 536_870_912_000,
                        plain_file_cap: int = 52_428_800, capped_types: Sequence[str] = ("model", "dataset")) -> DataFrame:
    """Flag repositories over the mirror size cap and count large files kept outside LFS."""
    files = table_scan(spark, folder, "repo_files")
    repos = table_scan(spark, folder, "repositories").select("repo_id", "repo_type")
    per_repo = files.where(F.col("repository_id").isNotNull()).groupBy("repository_id").agg(
        F.sum("size_bytes").alias("total_bytes"),
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(~is_true(F.col("lfs")) & (F.col("size_bytes") > plain_file_cap)).alias("oversize_plain_files"),
    )
    out = per_repo.join(repos, per_repo["repository_id"] == repos["repo_id"])
    over = F.col("repo_type").isin(*capped_types) & (F.col("total_bytes") > repo_cap)
    return out.select(
        "repo_id", "repo_type", "total_bytes", "file_count", "oversize_plain_files",
        is_true(over).alias("over_cap"),
        (~is_true(over) & (F.col("oversize_plain_files") == 0)).alias("admitted"),
    )


def repo_storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Storage per namespace, with bytes of distinct content counted once per namespace."""
    files = table_scan(spark, folder, "repo_files")
    repos = table_scan(spark, folder, "repositories").select("repo_id", "namespace_id")
    namespaces = table_scan(spark, folder, "hub_namespaces").select("namespace_id", "path")
    # Pre-aggregate files per (repository, content) before any join.
    per_repo_sha = files.where(F.col("repository_id").isNotNull()).groupBy("repository_id", "sha").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes"),
        F.sum(F.when(is_true(F.col("lfs")), F.col("size_bytes")).otherwise(0)).alias("lfs"),
        F.max("size_bytes").alias("size"),
    )
    located = (per_repo_sha.join(repos, per_repo_sha["repository_id"] == repos["repo_id"])
               .join(namespaces, "namespace_id"))
    per_sha = located.groupBy("namespace_id", "path", "sha").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.sum("lfs").alias("lfs"), F.max("size").alias("size"))
    sizes = per_sha.groupBy("namespace_id", "path").agg(
        F.sum("n").alias("file_count"), F.sum("bytes").alias("total_bytes"),
        F.sum("lfs").alias("lfs_bytes"), F.sum("size").alias("unique_bytes"))
    repo_counts = located.select("namespace_id", "repository_id").distinct().groupBy("namespace_id").agg(
        F.count(F.lit(1)).alias("repo_count"))
    return sizes.join(repo_counts, "namespace_id").select(
        "namespace_id", "path", "repo_count", F.col("file_count").cast("long"), F.col("total_bytes").cast("long"),
        F.col("lfs_bytes").cast("long"), F.col("unique_bytes").cast("long"))


def file_content_dedup(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """One keeper per content hash (smallest file_id) and the bytes the copies take."""
    files = table_scan(spark, folder, "repo_files")
    return files.groupBy("sha").agg(
        F.min("file_id").alias("keeper_file_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("size_bytes", "file_id").alias("size_bytes"),
        F.sum("size_bytes").alias("_total"),
    ).select("sha", "keeper_file_id", "copies", "size_bytes",
             (F.col("_total") - F.col("size_bytes")).alias("saved_bytes"))


def shared_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of repositories that hold files of identical content."""
    files = table_scan(spark, folder, "repo_files").select("repository_id", "sha")
    repos = table_scan(spark, folder, "repositories").select(F.col("repo_id").alias("repository_id"))
    members = files.join(repos, "repository_id", "left_semi")
    groups = connected_components(members, "repository_id", "sha")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("repository_id").alias("repo_id"), F.col("component").alias("group_id"), "group_size")


def top_downloaded_repos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most downloaded public repositories per type (ties by repo_id).

    ``row_number() <= k`` lets Spark limit each group before the shuffle.
    """
    repos = table_scan(spark, folder, "repositories").where(F.col("private") == F.lit(False))
    w = Window.partitionBy("repo_type").orderBy(F.col("downloads").desc(), F.col("repo_id").asc())
    return (repos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("repo_type", "rank", "repo_id", "path", "downloads"))


def orphan_references(spark: SparkSession, folder: str, references=CATALOG_REFERENCES) -> DataFrame:
    """Per catalog link: child rows, NULL references and references to no parent."""
    parts = []
    for child, col, parent, pcol in references:
        c = table_scan(spark, folder, child).select(F.col(col).alias("ref"))
        p = table_scan(spark, folder, parent).select(F.col(pcol).alias("ref")).distinct().withColumn("_found", F.lit(True))
        checked = c.join(p, "ref", "left")
        parts.append(checked.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("ref").isNull()).alias("null_refs"),
            F.count_if(F.col("ref").isNotNull() & F.col("_found").isNull()).alias("dangling_refs"),
        ).select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ID_COLUMNS = [
    ("hub_users", "user_id"), ("hub_namespaces", "namespace_id"), ("repositories", "repo_id"),
    ("repo_assets", "asset_id"), ("repo_files", "file_id"), ("mirror_changes", "change_id"),
    ("model_requests", "record_id"), ("usage_events", "event_id"), ("resource_specs", "resource_id"),
]


def id_high_water(spark: SparkSession, folder: str, tables=ID_COLUMNS) -> DataFrame:
    """The largest id and the row count of each table (NULL id for an empty table)."""
    parts = [table_scan(spark, folder, name).agg(
        F.max(col).cast("long").alias("max_id"), F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(name).alias("table_name"), F.lit(col).alias("id_column"), "max_id", "rows")
        for name, col in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_page_rows(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Pages of ``size`` repositories in (path, repo_id) order."""
    repos = table_scan(spark, folder, "repositories").select("repo_id", "path")
    return page_rows(repos, ["path", "repo_id"], size).select("repo_id", "page", "position_in_page")


# --------------------------------------------------------------------------- snapshots
def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, suffix: str) -> DataFrame:
    """Copy each table to ``<root>/<name>_<suffix>`` unless that snapshot exists."""
    rows = []
    for name, df in tables.items():
        snap = f"{name}_{suffix}"
        path = f"{root.rstrip('/')}/{snap}"
        if _exists(spark, path):
            rows.append((name, snap, False, 0))
            continue
        df.write.mode("ignore").parquet(path)
        rows.append((name, snap, True, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, snapshot_name string, created boolean, rows_copied long")


def catalog_snapshot(spark: SparkSession, folder: str, suffix: str = "20261201", snapshot_root: str | None = None,
                     tables: Sequence[str] = CATALOG_TABLES) -> DataFrame:
    """Dated snapshots of the catalog tables; existing snapshots are left untouched."""
    root = snapshot_root or work_dir(spark, "catalog_snapshot")
    return snapshot_tables(spark, {t: table_scan(spark, folder, t) for t in tables}, root, suffix)


def reference_closure(roots: Sequence[str], references=CATALOG_REFERENCES) -> list[str]:
    """The roots plus every table that references a table in the closure."""
    closure = list(dict.fromkeys(roots))
    grew = True
    while grew:
        grew = False
        for child, _, parent, _ in references:
            if parent in closure and child not in closure:
                closure.append(child)
                grew = True
    return closure


def truncate_cascade(spark: SparkSession, folder: str, roots: Sequence[str] = ("repositories",),
                     store_root: str | None = None, references=CATALOG_REFERENCES) -> DataFrame:
    """Empty the roots and every table referencing them, keeping schemas.

    The whole closure is snapshotted first, then truncated in one commit.
    """
    tables = {t: table_scan(spark, folder, t) for t in CATALOG_TABLES}
    closure = reference_closure(roots, references)
    store = _store(spark, "truncate_cascade", store_root)
    store.commit({f"{t}_before_truncate": tables[t] for t in closure}, meta={"snapshot_of": closure})
    store.commit({t: tables[t].limit(0) for t in closure}, meta={"truncated": closure})
    after = {t: (store.read(t) if t in closure else tables[t]) for t in CATALOG_TABLES}
    before = _row_counts(tables, "rows_before")
    after_counts = _row_counts(after, "rows_after")
    return before.join(after_counts, "table_name").select(
        "table_name", F.col("table_name").isin(*closure).alias("in_closure"), "rows_before", "rows_after")


def mirror_batch_backlog(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed batches (one per UTC day of received_at) that the ledger does not list.

    ``ledger`` has a ``name`` column of applied batch names.
    """
    batches = changes.withColumn("batch_name", F.concat(F.lit("mirror-"), F.date_format(utc_day("received_at"), "yyyy-MM-dd")))
    per_batch = batches.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    done = ledger.select(F.col("name").alias("batch_name")).distinct()
    return per_batch.join(done, "batch_name", "left_anti")


# --------------------------------------------------------------------------- account rows
def copy_from_row(spark: SparkSession, folder: str, donor_name: str = "MIR_mirror", recipient_prefix: str = "MIRX",
                  columns: Sequence[str] = ("email", "nickname")) -> DataFrame:
    """Copy profile columns from one donor account to recipient accounts that differ.

    A comparison with NULL on either side is no difference, so a missing donor
    changes nothing.
    """
    users = table_scan(spark, folder, "hub_users")
    donor = users.where(F.col("username") == donor_name).orderBy("user_id").limit(1).select(*columns).collect()
    recipients = users.where(F.col("username").startswith(recipient_prefix))
    if not donor:
        return recipients.select("user_id", *columns, F.lit(False).alias("copied"))
    values = {c: F.lit(donor[0][c]).cast(users.schema[c].dataType) for c in columns}
    differs = F.lit(False)
    for c in columns:
        differs = differs | is_true(F.col(c) != values[c])
    return recipients.select(
        "user_id", *[F.when(differs, values[c]).otherwise(F.col(c)).alias(c) for c in columns],
        differs.alias("copied"))


def upsert_repair(users: DataFrame, incoming: DataFrame, now, overwrite: Sequence[str] = ("email",),
                  fill: Sequence[str] = ("nickname", "role_mask"),
                  defaults: dict | None = None, order: str = "seq") -> DataFrame:
    """Register or repair accounts by exact username.

    Existing rows get ``overwrite`` columns from the incoming row and ``fill``
    columns only where they are NULL; absent usernames are inserted after the
    largest user_id with ``defaults`` for NULL values and ``created_at = now``.
    Returns one row per account having an incoming username.
    """
    defaults = defaults or {"nickname": "", "role_mask": "personal_user"}
    inc = incoming.alias("i")
    matched = users.alias("u").join(inc, F.col("u.username") == F.col("i.username"))
    updated = matched.select(
        F.col("u.user_id").alias("user_id"), F.col("u.username").alias("username"),
        *[F.col(f"i.{c}").alias(c) for c in overwrite],
        *[F.coalesce(F.col(f"u.{c}"), F.col(f"i.{c}")).alias(c) for c in fill],
        F.col("u.created_at").alias("created_at"), F.lit("updated").alias("action"))
    new = incoming.join(users.select("username"), "username", "left_anti")
    high = users.agg(F.max("user_id").alias("m")).first()["m"]
    inserted = assign_ids(new, [order], high, id_col="user_id").select(
        "user_id", "username", *overwrite,
        *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in fill],
        F.lit(now).cast("timestamp").alias("created_at"), F.lit("inserted").alias("action"))
    return updated.unionByName(inserted)


def insert_accounts(store: TableStore, inserts: DataFrame, batch: int, name: str = "root", role: str = "admin",
                    order: str = "seq") -> DataFrame:
    """Insert a numbered batch of accounts and obey the rule for the first account called ``name``.

    Once, on the first such insert, every account of that name gets ``role``.
    That the rule has fired and the number of the batch are published with the
    accounts, so a batch that comes again changes nothing.  Returns the inserted
    accounts as the store now holds them.
    """
    done = store.meta()
    if batch > done.get("accounts_batch", -1):
        named = F.col("username") == name
        first = None if done.get("first_account_promoted") else inserts.where(named).agg(F.min(order)).first()[0]
        rows, meta = inserts.drop(order), {"accounts_batch": batch}
        if first is None:
            store.commit(appends={"hub_users": rows}, meta=meta)
        else:
            promoted = F.when(named, F.lit(role)).otherwise(F.col("role_mask"))
            rows = inserts.withColumn("role_mask", F.when(F.col(order) <= first, promoted).otherwise(F.col("role_mask"))).drop(order)
            users = store.read("hub_users").withColumn("role_mask", promoted)
            store.commit({"hub_users": users.unionByName(rows, allowMissingColumns=True)}, meta={**meta, "first_account_promoted": True})
    return store.read("hub_users").join(inserts.select("user_id"), "user_id", "left_semi")
