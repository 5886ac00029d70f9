"""Model traffic: feature routing, conversation and daily summaries, approximate
distinct users and latency quantiles, trace projection, dictionary scans,
chunking for checkers, the moderation chain and activity sessions.

Messages are archived at least once, so every job first keeps one row per
record_id.  Grouping by conversation or (model, day) uses partial aggregation;
sketches (HyperLogLog, quantile summaries) merge map-side so that a hot model
or day ships one bounded sketch per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from hubflow.functions.text import earliest_term
from hubflow.functions.time import utc_day
from hubflow.operators.numbering import global_position
from hubflow.operators.text_models import Model, found_terms, model_scores
from hubflow.plans.catalog import remaining_users
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan, table_stream
from hubflow.streaming.event_days import DAY, EventDays
from hubflow.streaming.micro_batches import batch_folder, run_until_caught_up

# Feature routing settings: (feature, model, rank, id); feature '' is the default.
FEATURE_SETTINGS = [
    ("chat", "hub-chat-large", 1, 1),
    ("chat", "hub-chat-small", 2, 2),
    ("code_review", "hub-coder-7b", 1, 3),
    ("", "tiny-router", 1, 4),
    ("", "hub-chat-small", 1, 5),
]

# Moderation dictionaries: the fixed stage's terms, then the changeable stage's defaults.
FIXED_TERMS = ["trash", "clown", "idiot", "scum", "worthless"]
CUSTOM_TERMS = ["moron", "pathetic", "loser", "stupid", "disgusting"]
SCAN_TERMS = FIXED_TERMS + CUSTOM_TERMS

TRACE_PREVIEW_CHARS = 256
CHUNK_CHARS = 2000
SESSION_GAP_MINUTES = 60


def messages_once(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record_id (copies of an archived message are equal rows)."""
    df = table_scan(spark, folder, "model_requests")
    if columns:
        df = df.select(*dict.fromkeys(["record_id", *columns]))
    return df.dropDuplicates(["record_id"])


def latency_seconds(latency: Column | str) -> Column:
    """Latency text like '0.412s' as seconds; NULL when unreadable."""
    col = F.col(latency) if isinstance(latency, str) else latency
    return F.regexp_replace(col, "s$", "").try_cast("double")


# --------------------------------------------------------------------------- routing
def chosen_models(settings: Sequence[tuple]) -> dict[str, str]:
    """Per feature, the model of the setting with the lowest (rank, id)."""
    best: dict[str, tuple] = {}
    for feature, model, rank, sid in settings:
        if feature not in best or (rank, sid) < best[feature][0]:
            best[feature] = ((rank, sid), model)
    return {feature: model for feature, (_, model) in best.items()}


def resolve_features(requests: DataFrame, settings: Sequence[tuple]) -> DataFrame:
    """The model of each request's feature, else of the default feature ''.

    The settings are a parameter of a few rows, so they become a literal map
    evaluated inside the scan's code, with no join.
    """
    chosen = chosen_models(settings)
    own = F.create_map(*[F.lit(x) for kv in chosen.items() for x in kv]) if chosen else None
    own_model = F.element_at(own, F.col("feature")) if own is not None else F.lit(None).cast("string")
    default = F.lit(chosen.get("")).cast("string")
    return requests.select(
        "record_id", "feature", F.coalesce(own_model, default).alias("resolved_model"),
        (own_model.isNull() & default.isNotNull()).alias("via_fallback"))


def feature_model_resolve(spark: SparkSession, folder: str,
                          settings: Sequence[tuple] = tuple(FEATURE_SETTINGS)) -> DataFrame:
    """Model per request from the feature settings, with the default as fallback."""
    return resolve_features(messages_once(spark, folder, ["feature"]), list(settings))


# --------------------------------------------------------------------------- summaries
def summarize_conversations(messages: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("user_id", "model_name", "feature"), F.struct("turn", "record_id"))
    user_chars = F.when(F.col("role") == "user", F.coalesce("content_chars", F.lit(0)))
    return messages.groupBy("conv_id").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("messages"),
        F.max("turn").alias("max_turn"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
        F.count_if(~F.coalesce(F.col("status") == 200, F.lit(False))).alias("failed"),
        F.coalesce(F.sum(user_chars), F.lit(0)).cast("long").alias("user_chars"),
    ).select("conv_id", "_first.user_id", "_first.model_name", "_first.feature", "messages", "max_turn",
             "first_ts", "last_ts", "prompt_tokens", "completion_tokens", "failed", "user_chars")


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Owner, model, turns, time span, tokens, failures and user characters per conversation."""
    # Lengths are taken first, so that no message text is shuffled.
    messages = table_scan(spark, folder, "model_requests").withColumn("content_chars", F.char_length("content")).drop("content")
    return summarize_conversations(messages.dropDuplicates(["record_id"]))


def daily_model_usage(messages: DataFrame) -> DataFrame:
    assistant = F.col("role") == "assistant"
    timed = messages.withColumn("_latency", F.when(assistant, latency_seconds("latency")))
    return timed.groupBy("model_name", utc_day("ts").alias("day")).agg(
        F.count_distinct("conv_id").alias("conversations"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(assistant).alias("assistant_messages"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
        F.count_if(~F.coalesce(F.col("status") == 200, F.lit(False))).alias("failed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _latency)").alias("p50_latency_s"),
    )


def model_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations, messages, tokens, failures and exact median latency per model and UTC day."""
    return daily_model_usage(messages_once(spark, folder))


def distinct_users(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per model and day from mergeable HLL sketches.

    A sketch with 2^14 buckets has a relative standard error near 0.8%, and
    small counts are held as exact coupon lists.
    """
    return messages.groupBy("model_name", utc_day("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_est"))


def distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per model and UTC day."""
    return distinct_users(table_scan(spark, folder, "model_requests"))


def latency_quantiles_approx(messages: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate latency quantiles per model and day (rank error about 1 / accuracy)."""
    timed = (messages.where(F.col("role") == "assistant").withColumn("_s", latency_seconds("latency"))
             .where(F.col("_s").isNotNull()))
    grouped = timed.groupBy("model_name", utc_day("ts").alias("day")).agg(
        F.percentile_approx("_s", list(quantiles), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_v").alias("value_s"))
    return grouped.select("model_name", "day", F.inline(pairs))


def request_latency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile assistant latency per model and UTC day."""
    return latency_quantiles_approx(messages_once(spark, folder, ["role", "latency", "model_name", "ts"]))


# --------------------------------------------------------------------------- traces
def latest_user_messages(messages: DataFrame, n: int = 1) -> DataFrame:
    """The latest ``n`` user messages per conversation; only their texts are shuffled."""
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc(), F.col("ts").desc(), F.col("record_id").desc())
    asked = messages.where(F.col("role") == "user")
    latest = (asked.select("conv_id", "turn", "ts", "record_id").dropDuplicates(["record_id"])
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
    texts = asked.select("record_id", "content").join(latest.select("record_id"), "record_id", "left_semi").dropDuplicates(["record_id"])
    return latest.join(texts, "record_id").select("conv_id", "rank", "record_id", "turn", "content")


def last_user_messages(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The latest ``n`` user messages of each conversation."""
    return latest_user_messages(table_scan(spark, folder, "model_requests"), n)


def traces(messages: DataFrame, mode: str = "metadata_only", max_len: int = TRACE_PREVIEW_CHARS) -> DataFrame:
    if mode not in ("metadata_only", "full"):
        raise ValueError(f"unknown trace mode {mode!r}")
    preview = F.substring("content", 1, max_len) if mode == "full" else F.lit(None).cast("string")
    return messages.select(
        "record_id", "conv_id", "turn", "role", "model_name", "ts",
        F.char_length("content").alias("content_chars"), preview.alias("content_preview"),
        latency_seconds("latency").alias("latency_s"), "status", "trace_id")


def trace_capture(spark: SparkSession, folder: str, mode: str = "metadata_only",
                  max_len: int = TRACE_PREVIEW_CHARS) -> DataFrame:
    """Traces of model traffic; message text only in mode 'full'."""
    return traces(table_scan(spark, folder, "model_requests"), mode, max_len).dropDuplicates(["record_id"])


# --------------------------------------------------------------------------- dictionaries
def scan_terms(messages: DataFrame, terms: Sequence[str] = tuple(SCAN_TERMS)) -> DataFrame:
    """The messages that contain terms of a dictionary of any size, each once.

    Copies of a message hold the same terms, so they are dropped after the search,
    and no message text is shuffled.
    """
    return (messages.select("record_id", "role", found_terms("content", terms).alias("hits")).where(F.size("hits") > 0)
            .dropDuplicates(["record_id"]).withColumn("hit_count", F.size("hits")))


def keyword_scan(spark: SparkSession, folder: str, terms: Sequence[str] = tuple(SCAN_TERMS)) -> DataFrame:
    """Dictionary terms each message contains, case-insensitively."""
    return scan_terms(table_scan(spark, folder, "model_requests"), terms)


def chunk_texts(messages: DataFrame, max_chars: int = CHUNK_CHARS) -> DataFrame:
    """Pieces of at most ``max_chars`` code points that join back to the content."""
    n = F.ceil(F.char_length("content") / max_chars).cast("int")
    rows = messages.where(F.char_length("content") > 0).select(
        "record_id", "content", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_no"))
    return rows.select("record_id", "chunk_no", (F.col("chunk_no") * max_chars).alias("start_char"),
                       F.substring("content", F.col("chunk_no") * max_chars + 1, F.lit(max_chars)).alias("chunk_text"))


def text_chunk(spark: SparkSession, folder: str, max_chars: int = CHUNK_CHARS) -> DataFrame:
    """Message texts cut into bounded pieces for checkers."""
    return chunk_texts(messages_once(spark, folder, ["content"]), max_chars)


# --------------------------------------------------------------------------- moderation
def shouting(content: Column, min_letters: int = 10) -> Column:
    """The stand-in scorer: at least ``min_letters`` letters, more than half upper-case."""
    letters = F.char_length(F.regexp_replace(content, r"\P{L}", ""))
    upper = F.char_length(F.regexp_replace(content, r"\P{Lu}", ""))
    return (letters >= min_letters) & (upper * 2 > letters)


def moderate(messages: DataFrame, custom_terms: Sequence[str], fixed_terms: Sequence[str] = tuple(FIXED_TERMS)) -> DataFrame:
    """Fixed dictionary, then the changeable one, then the scorer; first flag wins."""
    checked = messages.where(F.col("role").isin("user", "assistant") & F.col("content").isNotNull())
    fixed = earliest_term("content", fixed_terms)
    custom = earliest_term("content", custom_terms) if custom_terms else F.lit(None).cast("string")
    staged = checked.select("record_id", fixed.alias("_fixed"), custom.alias("_custom"),
                            shouting(F.col("content")).alias("_score"))
    stage = (F.when(F.col("_fixed").isNotNull(), F.lit("fixed"))
             .when(F.col("_custom").isNotNull(), F.lit("custom"))
             .when(F.col("_score"), F.lit("scorer")))
    return staged.select(
        "record_id", F.when(stage.isNotNull(), F.lit("block")).otherwise(F.lit("pass")).alias("verdict"),
        stage.alias("stage"), F.coalesce("_fixed", "_custom").alias("term"))


def read_terms(spark: SparkSession, path: str) -> list[str]:
    """A changeable dictionary: one term per line of a text file (blank lines skipped)."""
    rows = spark.read.text(path).where(F.trim("value") != "").collect()
    return [r.value.strip() for r in rows]


def moderation_chain(spark: SparkSession, folder: str, custom_terms: Sequence[str] = tuple(CUSTOM_TERMS)) -> DataFrame:
    """Verdict, stage and term per user or assistant message."""
    return moderate(table_scan(spark, folder, "model_requests"), list(custom_terms)).dropDuplicates(["record_id"])


def moderation_stream(spark: SparkSession, folder: str, dictionary_path: str, out: str,
                      files_per_batch: int = 64) -> str:
    """The moderation chain over messages read as a stream.

    The changeable dictionary is read again for every micro-batch, so edits
    apply from the next batch on without restarting the query.
    """
    schema = table_scan(spark, folder, "model_requests").schema
    stream = table_stream(spark, folder, "model_requests", schema, files_per_batch)
    verdicts = f"{out}/verdicts"

    def write(batch: DataFrame, batch_id: int) -> None:
        terms = read_terms(batch.sparkSession, dictionary_path)
        moderate(batch, terms).dropDuplicates(["record_id"]).write.mode("overwrite").parquet(batch_folder(verdicts, batch_id))

    run_until_caught_up(stream, f"{out}/_checkpoint", write)
    return verdicts


def share_of_capitals() -> Model:
    """A small stand-in for a guard model: the share of upper-case letters among a text's letters."""
    def score(texts: list[str]) -> list[float]:
        return [sum(map(str.isupper, text)) / max(1, sum(map(str.isalpha, text))) for text in texts]

    return score


def batch_score(spark: SparkSession, folder: str, build_model: Callable[[], Model] = share_of_capitals,
                max_chars: int = CHUNK_CHARS) -> DataFrame:
    """The highest score that a guard model gives any part of each message.

    Guard models read texts of bounded length, so long messages are scored in parts of
    ``max_chars`` characters.  A message without text has no parts and no score.
    """
    messages = table_scan(spark, folder, "model_requests")
    parts = chunk_texts(messages, max_chars).select("record_id", "chunk_no", model_scores("chunk_text", build_model).alias("score"))
    scored = parts.groupBy("record_id").agg((F.max("chunk_no") + 1).alias("parts"), F.max("score").alias("score"))
    return (messages.select("record_id", "role").dropDuplicates(["record_id"]).join(scored, "record_id", "left")
            .select("record_id", "role", F.coalesce("parts", F.lit(0)).alias("parts"), "score"))


# --------------------------------------------------------------------------- sessions
def _starts(ts: str, idle_since: Column, gap_minutes: int) -> Column:
    """``ts`` where more than ``gap_minutes`` have passed since ``idle_since``, else NULL."""
    gap = F.unix_micros(ts) - F.unix_micros(idle_since)
    return F.when(F.coalesce(gap > gap_minutes * 60 * 1_000_000, F.lit(True)), F.col(ts))


def session_pieces(messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The part of each active period within one UTC day, one row per conversation in it.

    Pieces of one user's days are found apart from each other, so that no task
    holds all messages of a busy user.
    """
    by_day = Window.partitionBy("user_id", DAY).orderBy("ts")
    begun = messages.withColumn("_new", _starts("ts", F.lag("ts").over(by_day), gap_minutes))
    return (begun.withColumn("piece_start", F.last("_new", ignorenulls=True).over(by_day))
            .groupBy("user_id", DAY, "piece_start", "conv_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("messages")))


def sessions(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Active periods per user, joined from their pieces; a gap of more than ``gap_minutes`` starts a new one.

    A user has at most a few dozen pieces a day, whatever the number of messages.
    """
    spans = pieces.groupBy("user_id", "piece_start").agg(F.max("last_ts").alias("piece_end"))
    by_user = Window.partitionBy("user_id").orderBy("piece_start")
    begun = spans.withColumn("_new", _starts("piece_start", F.lag("piece_end").over(by_user), gap_minutes))
    placed = begun.select("user_id", "piece_start", F.last("_new", ignorenulls=True).over(by_user).alias("session_start"))
    return (pieces.join(placed, ["user_id", "piece_start"]).groupBy("user_id", "session_start")
            .agg(F.max("last_ts").alias("session_end"), F.sum("messages").alias("messages"),
                 F.count_distinct("conv_id").alias("conversations")))


def activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES, out: str | None = None,
                      files_per_batch: int = 64, lateness_s: int = 3600) -> DataFrame:
    """Each user's active periods of model requests, from a stream of messages."""
    columns = ["record_id", "user_id", "ts", "conv_id"]
    schema = table_scan(spark, folder, "model_requests").schema
    stream = table_stream(spark, folder, "model_requests", schema, files_per_batch).select(columns).where(F.col("ts").isNotNull())

    def pieces(messages: DataFrame) -> DataFrame:
        return session_pieces(messages.dropDuplicates(["record_id"]), gap_minutes)

    days = EventDays(spark, out or work_dir(spark, "activity_sessions"), stream.schema, pieces, lateness_s)
    return sessions(days.follow(stream).results(), gap_minutes)


# --------------------------------------------------------------------------- retention
def weekly_retention(activity: DataFrame) -> DataFrame:
    """How many users of each cohort come back per week, from rows of ``user_id`` and ``ts``.

    Weeks start on Monday, 00:00 UTC, and a user's cohort is their first week.  Every cohort
    has a row for each week up to the last in which anyone is active.
    """
    day = utc_day("ts")
    weeks = activity.groupBy("user_id").agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    # From here on there is at most one row per pair of weeks.
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    last = active.agg(F.max("week").alias("last"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active_users"))).alias("returned"))
    every_week = F.sequence("cohort_week", last.scalar(), F.expr("interval 7 days"))
    found, users = F.coalesce(F.col("returned")[F.col("week")], F.lit(0)), F.col("returned")[F.col("cohort_week")]
    return cohorts.select("*", F.explode(every_week).alias("week")).select(
        "cohort_week", "week", users.alias("users"), found.alias("active_users"), (found / users).alias("share"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who first wrote to a model in a week, how many come back in each later week."""
    return weekly_retention(table_scan(spark, folder, "model_requests").where(F.col("role") == "user").select("user_id", "ts"))


# --------------------------------------------------------------------------- shard export
SHARD_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def assign_shards(rows: DataFrame, order: Sequence[str], size: Column, cap: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``: contiguous runs of ``order``, numbered from 0, each at most ``cap`` bytes.

    A row's start offset (the exclusive prefix sum of sizes, computed without a
    single-partition window) places it in the cap-sized span it starts in.
    Rows that end inside their span share a shard, so that shard holds at most
    ``cap`` bytes; the one row per span that runs past the span's end gets a
    shard of its own.  That makes at most two shards per span, and a shard
    over ``cap`` only when it is a single row larger than ``cap``.
    """
    sized = rows.withColumn("_size", size.cast("long"))
    placed = global_position(sized, order, name="_start", weight="_size")
    span = F.floor(F.col("_start") / cap)
    crosses = (F.col("_start") + F.col("_size") > (span + 1) * cap).cast("int")
    keyed = placed.withColumn("_span", span).withColumn("_crosses", crosses)
    numbered = global_position(keyed.select("_span", "_crosses").distinct(), ["_span", "_crosses"], name="_shard")
    return (keyed.join(numbered, ["_span", "_crosses"])
            .withColumn("shard", F.col("_shard").cast("int"))
            .drop("_span", "_crosses", "_shard", "_start"))


def shard_export(spark: SparkSession, folder: str, out: str | None = None, cap: int = SHARD_BYTES) -> DataFrame:
    """Archived conversations published as ordered shards of at most ``cap`` bytes.

    Rows are distinct messages in conversation, turn and record order; a
    row's size counts the UTF-8 bytes of conv_id, role and content plus a
    fixed overhead.  Each shard is written to its own folder under
    ``out``/shards, and ``out``/manifest lists shard, rows and bytes.
    """
    out = out or work_dir(spark, "shard_export")
    messages = messages_once(spark, folder, ["conv_id", "turn", "role", "content", "user_id", "model_name", "ts"])
    size = (F.octet_length("conv_id") + F.coalesce(F.octet_length("role"), F.lit(0))
            + F.coalesce(F.octet_length("content"), F.lit(0)) + F.lit(ROW_OVERHEAD_BYTES))
    sharded = assign_shards(messages, ["conv_id", "turn", "record_id"], size, cap)
    sharded.write.mode("overwrite").parquet(f"{out}/sharded")
    sharded = spark.read.parquet(f"{out}/sharded")
    (sharded.drop("_size").repartition("shard").sortWithinPartitions("shard", "conv_id", "turn", "record_id")
     .write.mode("overwrite").partitionBy("shard").parquet(f"{out}/shards"))
    (sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum("_size").alias("bytes"))
     .write.mode("overwrite").parquet(f"{out}/manifest"))
    return sharded.select("record_id", "shard")


# --------------------------------------------------------------------------- conversation archive
ARCHIVE_FILE_RECORDS = 1000
ARCHIVE_FLUSH_SECONDS = 300
ARCHIVE_COLUMNS = ["record_id", "conv_id", "turn", "role", "content", "user_id", "model_name", "feature", "ts"]


def archive_batch(batch: DataFrame, archive: str, batch_id: int, max_records: int = ARCHIVE_FILE_RECORDS) -> None:
    """Append the messages of one micro-batch that the archive does not hold yet.

    Copies of a message carry the same ``ts`` and so the same day, so only
    the archive's partitions for the days in this batch are read for the
    anti-join.  The batch is written to its own folder; a replay of the same
    batch replaces that folder and ignores what an earlier attempt left there.
    """
    spark = batch.sparkSession
    once = batch.select(*ARCHIVE_COLUMNS).dropDuplicates(["record_id"]).withColumn("day", utc_day("ts"))
    days = [r["day"] for r in once.select("day").where("day is not null").distinct().collect()]
    try:
        stored = spark.read.schema(once.select("record_id", "day").schema.add("batch_id", "long")).parquet(archive)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        held = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("record_id", "day")
        once = once.join(held, ["record_id", "day"], "left_anti")
    (once.write.mode("overwrite").option("maxRecordsPerFile", max_records)
     .partitionBy("day").parquet(batch_folder(archive, batch_id)))


def archive_conversations(spark: SparkSession, folder: str, out: str, until_caught_up: bool = True,
                          flush_seconds: int = ARCHIVE_FLUSH_SECONDS, files_per_batch: int = 64):
    """Archive model messages from a stream into day-partitioned files of at most 1000 records.

    With ``until_caught_up`` the stream processes what the source holds and
    stops (backfills, scheduled runs); otherwise it keeps running and flushes
    at least every ``flush_seconds``, and the running query is returned.  The
    checkpoint under ``out`` lets a stopped archive resume without loss or
    repeats.
    """
    schema = table_scan(spark, folder, "model_requests").schema
    stream = table_stream(spark, folder, "model_requests", schema, files_per_batch)
    archive = f"{out}/archive"

    def write(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, archive, batch_id)

    if until_caught_up:
        run_until_caught_up(stream, f"{out}/_checkpoint", write)
        return archive
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(processingTime=f"{flush_seconds} seconds").start())


def archived_messages(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS, "day")


def conversation_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every distinct message archived once, with its UTC day."""
    out = out or work_dir(spark, "conversation_archive")
    return archived_messages(spark, archive_conversations(spark, folder, out))


# --------------------------------------------------------------------------- erasure
def erase_messages(spark: SparkSession, archive: str, users: DataFrame, report: str) -> DataFrame:
    """Erase from an archive the messages of accounts not in ``users``: counts per day, kept in ``report``.

    ``archive`` must be one that this run wrote.  Days with messages to erase are written anew and
    replace their files, so no older copy stays; the files of other days are not touched.  The
    counts hold no text and are written first.  A second call finds nothing to erase.
    """
    accounts = users.select("user_id", F.lit(True).alias("_exists")).distinct()

    def marked() -> DataFrame:
        return spark.read.parquet(archive).join(accounts, "user_id", "left").withColumn("_gone", F.col("_exists").isNull()).drop("_exists")

    # One row per user, day and batch is enough for all counts.
    per_user = marked().groupBy("batch_id", "day", "user_id", "_gone").agg(F.count(F.lit(1)).alias("n"))
    per_user.write.parquet(f"{report}/users")
    per_user = spark.read.parquet(f"{report}/users")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    gone = F.col("_gone")
    parts = per_user.groupBy("batch_id", "day").agg(count(gone).alias("erased"), count(~gone).alias("kept"))
    parts = parts.where("erased > 0").collect()  # one row per folder of the archive
    emptied = [p for p in parts if p["kept"] == 0]
    days = sorted({p["day"] for p in parts})
    if len(emptied) < len(parts):
        (marked().where(F.col("day").isin(days) & ~gone).select(*ARCHIVE_COLUMNS, "batch_id", "day")
         .repartition("batch_id", "day", "record_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ARCHIVE_FILE_RECORDS)
         .partitionBy("batch_id", "day").parquet(archive))
    for part in emptied:
        nothing = spark.createDataFrame([], spark.read.parquet(archive).select(*ARCHIVE_COLUMNS).schema)
        nothing.write.mode("overwrite").parquet(f"{batch_folder(archive, part['batch_id'])}/day={part['day']}")
    return per_user.groupBy("day").agg(count(gone).alias("erased"), count(~gone).alias("kept"),
                                       F.count_distinct(F.when(gone, F.col("user_id"))).alias("erased_users"))


def conversation_erasure(spark: SparkSession, folder: str, prefix: str = "MIR_") -> DataFrame:
    """Archive the messages, erase those of accounts that a purge of mirrored content leaves without a user, and count both per day."""
    out = work_dir(spark, "conversation_erasure")
    archive = archive_conversations(spark, folder, out)
    users = remaining_users(table_scan(spark, folder, "hub_users"), table_scan(spark, folder, "hub_namespaces"), prefix)
    return erase_messages(spark, archive, users, f"{out}/report")
