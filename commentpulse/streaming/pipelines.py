"""Streaming forms of the results, on a stream of typed comment records.

Each pipeline reads event time from ``create_date`` and keeps one stateful
aggregate at its finest window with a watermark ``delay`` behind the latest
event time: rows later than that are dropped, and a window is emitted once,
after the watermark passes its end. Choose ``delay`` above the feed's worst
lateness to count every row. Aggregates count with ``count_if`` instead of
filtering, so every record still advances event time.

Coarser windows, rankings and the author lookup run in ``foreachBatch`` on
the closed windows (``streaming.cascade``), with batch DataFrame operators;
their outputs are partitioned by batch id, so replays are harmless. A
micro-batch that closes no window does nothing (no index scan, no writes).
Checkpoint folders and output folders are parameters.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from commentpulse.functions.scoring import likes_tenths
from commentpulse.functions.time import DAY, HOUR, MONTH, WEEK, day_slot, epoch_millis, epoch_seconds_of, event_time
from commentpulse.operators.authors import replies_received
from commentpulse.operators.filters import is_direct, is_reply
from commentpulse.operators.histogram import SLOT_COLUMNS
from commentpulse.operators.ratings import likes_with_replies
from commentpulse.operators.windows import WINDOW
from commentpulse.plans import articles, users, visits
from commentpulse.plans.histograms import HISTOGRAM_COLUMNS
from commentpulse.session import adaptive, one_wave_of_state, together
from commentpulse.sources import current_table, index_table
from commentpulse.sources.ingest import decoded_comments
from commentpulse.sources.sinks import SinkSettings, write_json_lines, write_sinks
from commentpulse.streaming.batch_log import BatchLog
from commentpulse.streaming.cascade import Level, WindowStore


STAGES = "stages"  # under this name the ingest stream reports messages read, decoded and dropped
Delivered = Callable[[dict[str, DataFrame]], None]


def with_event_time(comments: DataFrame, delay: str) -> DataFrame:
    """``event_time`` with its watermark; null, and so in no window, for times no TIMESTAMP can hold."""
    return comments.withColumn("event_time", event_time("create_date")).withWatermark("event_time", delay)


def _window(size: int):
    return F.window("event_time", f"{size} seconds")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _closing(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: calls ``handle`` with the micro-batches that close windows."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # before the first look at it, which would compute its state twice
        if not batch.isEmpty():
            with adaptive(batch.sparkSession):
                handle(batch, batch_id)
        batch.unpersist()

    return on_batch


def _sized(closed: dict[str, DataFrame]) -> DataFrame:
    """The closed rows of all levels, each with the ``size`` of its window."""
    return reduce(DataFrame.unionByName, [df.withColumn("size", F.lit(size)) for size, df in closed.items()])


def ranked_entries(ranked: DataFrame, item, value) -> DataFrame:
    """Ranked rows as ``size, ts, position, item, value`` (no padding)."""
    return ranked.select("size", epoch_millis(WINDOW).alias("ts"), F.col("rank").cast("int").alias("position"),
                         item.alias("item"), value.cast("double").alias("value"))


def deliver_batch(wide: DataFrame, sizes: Iterable[str], names: dict[str, str] | None, out_dir: str | None,
                  sinks: SinkSettings, batch_id: int, delivered: Delivered | None = None) -> None:
    """Send the wide rows of each result, told apart by their ``size``, to the sinks that are switched on.

    Files are JSON lines in ``out_dir/<result name>/batch=<id>``; a repeated batch
    replaces its own. Topics and the console get a repeated batch again.
    ``delivered`` is called with the rows by result name once they are sent.
    """
    results = {names[size]: wide.filter(F.col("size") == size).drop("size") for size in sizes if names and size in names}
    if not results or not out_dir:
        return
    if sinks.files:
        together(wide.sparkSession, (partial(write_json_lines, rows, f"{out_dir}/{name}/batch={batch_id}") for name, rows in results.items()))
    write_sinks(results, out_dir, replace(sinks, files=False))
    if delivered:
        delivered(results)


def ranked_results(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, f"{root}/ranked").read().select("size", "ts", "position", "item", "value")


def windowed_article_counts(comments: DataFrame, delay: str, size: int = HOUR) -> DataFrame:
    """Streaming rows per (window, article_id); null article ids are counted out, not filtered."""
    g = (with_event_time(comments, delay)
         .groupBy(_window(size).alias("w"), "article_id")
         .agg(F.count("article_id").alias("n")))
    return g.filter(F.col("n") > 0).select(epoch_seconds_of("w.start").alias(WINDOW), "article_id", "n")


def start_window_counts(comments: DataFrame, out: str, checkpoint: str, delay: str = "0 seconds",
                        size: int = HOUR, available_now: bool = True, interval: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Append each closed window's per-article counts to a Parquet table, exactly once."""
    counts = windowed_article_counts(comments, delay, size).select(
        epoch_millis(WINDOW).alias("ts"), "article_id", "n")
    w = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    with one_wave_of_state(comments.sparkSession):
        return _trigger(w, available_now, interval).start(out)


# Top articles: hourly counts rolled into days and weeks as windows close.

def article_levels() -> list[Level]:
    return [Level("1h", HOUR),
            Level("24h", DAY, lambda: [F.sum("n").alias("n")]),
            Level("7d", WEEK, lambda: [F.sum("n").alias("n")])]


def start_article_pipeline(comments: DataFrame, root: str, checkpoint: str, delay: str,
                           available_now: bool = True, interval: str | None = None,
                           json_dir: str | None = None, names: dict[str, str] | None = None,
                           sinks: SinkSettings = SinkSettings(),
                           delivered: Delivered | None = None) -> StreamingQuery:
    """Top articles per hour, day and week; optionally JSON lines per result name in ``json_dir``."""
    spark = comments.sparkSession
    store = WindowStore(spark, root, article_levels(), ["article_id"])
    results, entries = (BatchLog(spark, f"{root}/{name}", ["size"]) for name in ("results", "ranked"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        closed = store.add_batch(batch, batch_id)
        ranked = articles.ranked_articles(_sized(closed), keys=["size"]).persist()
        wide = articles.wide_top_articles(ranked, keys=["size"]).persist()
        together(spark, [partial(entries.write, ranked_entries(ranked, F.col("article_id"), F.col("n")), batch_id),
                         partial(results.write, wide, batch_id)])
        deliver_batch(wide, closed, names, json_dir, sinks, batch_id, delivered)
        store.release(closed | {"ranked": ranked, "wide": wide})

    hourly = windowed_article_counts(comments, delay, HOUR)
    w = hourly.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(_closing(on_batch))
    with one_wave_of_state(spark):
        return _trigger(w, available_now, interval).start()


def article_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts of every level: size, ts, article_id, n."""
    store = WindowStore(spark, root, article_levels(), ["article_id"])
    parts = [store.read_level(lv.name).select(F.lit(lv.name).alias("size"), epoch_millis(WINDOW).alias("ts"),
                                              "article_id", "n") for lv in article_levels()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def article_results(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, f"{root}/results").read().select("size", *articles.WIDE_COLUMNS)


# Slot histograms: days merged into weeks and whole-week 30-day windows.

def daily_histogram_stream(comments: DataFrame, delay: str) -> DataFrame:
    slot = day_slot("create_date")
    direct = is_direct()
    g = (with_event_time(comments, delay).groupBy(_window(DAY).alias("w"))
         .agg(F.count_if(direct).alias("direct"),
              *[F.count_if(direct & (slot == i)).cast("double").alias(c) for i, c in enumerate(SLOT_COLUMNS)]))
    return g.select(epoch_seconds_of("w.start").alias(WINDOW), "direct", *SLOT_COLUMNS)


def histogram_levels() -> list[Level]:
    merged = lambda: [F.min("ts").alias("ts"), *[F.sum(c).alias(c) for c in SLOT_COLUMNS]]
    return [Level("24h", DAY), Level("7d", WEEK, merged), Level("30d", MONTH, merged)]


def start_histogram_pipeline(comments: DataFrame, root: str, checkpoint: str, delay: str,
                             available_now: bool = True, interval: str | None = None,
                             json_dir: str | None = None, names: dict[str, str] | None = None,
                           sinks: SinkSettings = SinkSettings(),
                           delivered: Delivered | None = None) -> StreamingQuery:
    """Slot histograms per day, week and whole-week 30 days; optionally JSON lines per result name."""
    spark = comments.sparkSession
    store = WindowStore(spark, root, histogram_levels(), [])
    results = BatchLog(spark, f"{root}/results", ["size"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = (batch.filter(F.col("direct") > 0)
                     .select(WINDOW, epoch_millis(WINDOW).alias("ts"), *SLOT_COLUMNS))
        closed = store.add_batch(days, batch_id)
        wide = _sized(closed).select("size", *HISTOGRAM_COLUMNS)
        results.write(wide, batch_id)
        deliver_batch(wide, closed, names, json_dir, sinks, batch_id, delivered)
        store.release(closed)

    w = (daily_histogram_stream(comments, delay).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(_closing(on_batch)))
    with one_wave_of_state(spark):
        return _trigger(w, available_now, interval).start()


def histogram_results(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, f"{root}/results").read().select("size", *HISTOGRAM_COLUMNS)


# Top users: daily facts, with parents' authors found as comments arrive.

def daily_fact_stream(comments: DataFrame, known_authors: DataFrame, delay: str) -> DataFrame:
    """Per closed day: likes per user, replies per parent, and the author of each such parent.

    Every (day, parent) that is replied to meets the versions of its parent in a join
    whose state holds them, so no stored index is read when a day closes. A parent may
    arrive after its replies, until their day closes. ``known_authors`` is a stream of
    author facts ``(comment_id, create_date, user_id)`` from before the comments.
    """
    timed = with_event_time(comments, delay)
    replied_to = F.when(is_reply(), F.struct(F.lit("reply").alias("kind"), F.col("in_reply_to").alias("key"), F.lit(0.0).alias("likes")))
    facts = F.array(F.struct(F.lit("likes").alias("kind"), F.col("user_id").alias("key"), likes_tenths().alias("likes")), replied_to)
    sums = (timed.select("event_time", F.inline(F.filter(facts, lambda x: x.isNotNull())))
            .groupBy(_window(DAY).alias("w"), "kind", "key").agg(F.count("*").alias("n"), F.sum("likes").alias("likes")))

    # Naming the event time keeps Spark from filtering before it has noted the time of every row.
    is_timed_reply = F.col("depth") + F.hour("event_time") * 0 > 1
    parents = timed.filter(is_timed_reply).select(_window(DAY).alias("w"), F.col("in_reply_to").alias("key")).dropDuplicates(["w", "key"])
    versions = comments.select("comment_id", "create_date", "user_id").unionByName(known_authors)
    authors = (parents.join(versions, (F.col("key") == F.col("comment_id")) & (F.col("create_date") < epoch_seconds_of("w.end")))
               .groupBy("w", "key").agg(F.max(F.struct("create_date", "user_id")).alias("best")))

    day = epoch_seconds_of("w.start").alias(WINDOW)
    none = F.lit(None)
    return sums.select(day, "kind", "key", "n", "likes", none.cast("bigint").alias("user")).unionByName(
        authors.select(day, F.lit("author").alias("kind"), "key", none.cast("bigint").alias("n"), none.cast("double").alias("likes"),
                       F.col("best.user_id").alias("user")))


def user_levels() -> list[Level]:
    sums = lambda: [F.sum("likes_tenths").alias("likes_tenths"), F.sum("replies").alias("replies")]
    return [Level("24h", DAY), Level("7d", WEEK, sums), Level("30d", MONTH, sums)]


def daily_scores(facts: DataFrame) -> DataFrame:
    """Likes and replies received per user, from the facts of whole days."""
    def of_kind(kind: str, *columns) -> DataFrame:
        return facts.filter(F.col("kind") == kind).select(WINDOW, *columns)

    likes = of_kind("likes", F.col("key").alias("user_id"), F.col("likes").alias("likes_tenths"))
    resolved = of_kind("reply", "key", "n").join(of_kind("author", "key", F.col("user").alias("user_id")), [WINDOW, "key"])
    return likes_with_replies(likes, replies_received(resolved))


def start_user_pipeline(comments: DataFrame, root: str, checkpoint: str, delay: str,
                        snapshot: DataFrame | None = None, available_now: bool = True,
                        interval: str | None = None, json_dir: str | None = None,
                        names: dict[str, str] | None = None, sinks: SinkSettings = SinkSettings(),
                           delivered: Delivered | None = None) -> StreamingQuery:
    """Top users per day, week and whole-week 30 days.

    ``snapshot`` is an earlier author index ``(comment_id, user_id)``. It is stored when
    the pipeline first starts and taken in with the first comments.
    """
    spark = comments.sparkSession
    index_path = f"{root}/index"
    if not index_table.exists(spark, index_path):
        index_table.create_index(spark, index_path, snapshot)
    store = WindowStore(spark, f"{root}/scores", user_levels(), ["user_id"])
    results, entries = (BatchLog(spark, f"{root}/{name}", ["size"]) for name in ("results", "ranked"))

    def on_batch(facts: DataFrame, batch_id: int) -> None:
        closed = store.add_batch(daily_scores(facts), batch_id)
        ranked = users.ranked_users(_sized(closed), keys=["size"]).persist()
        wide = users.wide_top_users(ranked, keys=["size"]).persist()
        together(spark, [partial(entries.write, ranked_entries(ranked, F.col("user_id").cast("string"), F.col("rating")), batch_id),
                         partial(results.write, wide, batch_id)])
        deliver_batch(wide, closed, names, json_dir, sinks, batch_id, delivered)
        store.release(closed | {"ranked": ranked, "wide": wide})

    w = (daily_fact_stream(comments, index_table.snapshot_stream(spark, index_path), delay).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(_closing(on_batch)))
    with one_wave_of_state(spark):
        return _trigger(w, available_now, interval).start()


def user_results(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, f"{root}/results").read().select("size", *users.WIDE_COLUMNS)


# Ingest and the author index.

def start_ingest(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Append every decodable message as a typed record, exactly once, with the time its batch took it in."""
    decoded = decoded_comments(messages, extra=("received_at",), stages=STAGES).withColumn("taken_in", F.current_timestamp())
    w = decoded.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start(out)


def start_author_index(comments: DataFrame, index_path: str, checkpoint: str,
                       snapshot: DataFrame | None = None, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """Upsert arriving comments' authors into the index table, batch by batch."""
    spark = comments.sparkSession
    if not index_table.exists(spark, index_path):
        index_table.create_index(spark, index_path, snapshot)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        index_table.add_comments(index_path, batch, f"arrived-{batch_id}")

    w = (comments.select("comment_id", "create_date", "user_id").writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(on_batch))
    return _trigger(w, available_now, interval).start()


def start_current_comments(comments: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    """Keep the last arrival of every comment (``sources.current_table``), batch by batch."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        current_table.add_arrivals(path, batch, batch_id)

    return _trigger(comments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch), available_now, interval).start()


def start_user_visits(comments: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Keep what the visits of users are made of, late comments included; :func:`write_visits` makes the table."""
    spark = comments.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        BatchLog(spark, path).write(batch.distinct(), batch_id)

    rows = comments.select("user_id", "create_date", "comment_id", "article_id")
    return _trigger(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch), available_now, interval).start()


def write_visits(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write one row per visit, over all comments that have arrived, to the new folder ``target``, and read it."""
    visits.user_visits(BatchLog(spark, path).read(visits.VISIT_ROW)).write.parquet(target)
    return spark.read.parquet(target)


class BatchRates(StreamingQueryListener):
    """Notes what every micro-batch reports of itself, a few numbers each.

    These are its rows and rows per second; messages ``read``, ``decoded`` and ``dropped``
    where the stream decodes; and ``late`` rows, those that came after their window closed.
    A query itself remembers only its latest batches. Add the listener to
    ``spark.streams`` before the query starts.
    """

    def __init__(self) -> None:
        self.batches: dict[tuple[str, int], dict] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        stages = p.observedMetrics.get(STAGES)
        self.batches[str(p.id), p.batchId] = {
            "batch": p.batchId, "rows": p.numInputRows, "input_per_sec": p.inputRowsPerSecond,
            "processed_per_sec": p.processedRowsPerSecond,
            "late": sum(o.numRowsDroppedByWatermark for o in p.stateOperators), **(stages.asDict() if stages else {})}

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def of(self, query: StreamingQuery, patience: float = 30.0) -> list[dict]:
        """All finished batches of a query; reports arrive shortly after their batch."""
        last, until = (query.lastProgress or {}).get("batchId"), time.monotonic() + patience
        while last is not None and (str(query.id), last) not in self.batches and time.monotonic() < until:
            time.sleep(0.05)
        return [row for (query_id, _), row in sorted(self.batches.items()) if query_id == str(query.id)]
