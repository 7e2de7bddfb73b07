"""Visits of a site's users, kept up to date while their events stream in.

A visit is a run of one user's events with less than half an hour from each to
the next. No watermark closes it: an event may arrive at any time, and then extends its
visit or joins two. Every micro-batch is appended to a table of events, and
only the visits near its events are worked out again and replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.session import keep
from martlake.sources.lake import Lake

EVENTS = "event_id long, ts timestamp, user_id long, event_type string"
GAP = 30 * 60 * 1_000_000
VISIT = ["user_id", "session_start", "session_end", "events", "purchases"]


def _slot(ts: Column | str) -> Column:
    """Half-hour slots: all events of a user in one slot belong to the same visit."""
    return F.floor(F.unix_micros(ts) / GAP)


def visits(events: DataFrame) -> DataFrame:
    """(``VISIT``) for each visit; events without user or time are left out, repeated event_ids count once.

    The order of a user's events is only needed between slots, so a very busy
    user gives one row per half hour to sort, however many events there are.
    """
    events = events.where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("slot", _slot("ts"))
    slots = events.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    away = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = slots.withColumn("opens", F.when(F.coalesce(away >= GAP, F.lit(True)), F.col("first")))
    starts = opens.select("user_id", "slot", F.last("opens", ignorenulls=True).over(order).alias("session_start"))
    once = events.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start", "event_id").agg(
        F.max("ts").alias("ts"), F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"))
    return once.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("event_id").alias("events"), F.count_if(F.col("bought") & F.col("event_id").isNotNull()).alias("purchases")).select(VISIT)


def add_events(lake: Lake, batch: DataFrame, layer: str, name: str, load_id: str) -> None:
    """Take in a batch of events: append it to ``<name>_events`` and correct the visits in ``name``.

    A batch that comes again under its ``load_id`` changes nothing, and one whose run stopped half way is completed.
    """
    log = f"{name}_events"
    named = lambda rows: rows.withColumn("visit", F.concat_ws("-", "user_id", F.unix_micros("session_start")))
    new = keep(batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "ts", "user_id", "event_type"), "events")
    lake.write(new, layer, log, mode="incremental", load_id=load_id)
    if not lake.exists(layer, name):
        lake.write(named(visits(new)), layer, name, load_id=load_id)
        return
    first, last = new.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return
    near = new.select("user_id", F.explode(F.sequence(_slot("ts") - 1, _slot("ts") + 1)).alias("slot")).distinct()
    # the time limits are pushed down to the files, most of which hold older visits
    half_hour = F.expr("INTERVAL 30 MINUTES")
    recent = lake.read(layer, name).where((F.col("session_end") >= F.lit(first) - half_hour) & (F.col("session_start") <= F.lit(last) + half_hour))
    spans = recent.withColumn("slot", F.explode(F.sequence(_slot("session_start"), _slot("session_end"))))
    hit = keep(recent.join(spans.join(near, ["user_id", "slot"], "left_semi").select("visit").distinct(), "visit", "left_semi"), "touched-visits")
    begin, end = hit.agg(F.least(F.min("session_start"), F.lit(first)), F.greatest(F.max("session_end"), F.lit(last))).first()
    slots = hit.select("user_id", F.explode(F.sequence(_slot("session_start"), _slot("session_end"))).alias("slot"))
    slots = slots.union(new.select("user_id", _slot("ts"))).distinct()
    events = lake.read(layer, log).where(F.col("ts").between(F.lit(begin), F.lit(end))).withColumn("slot", _slot("ts"))
    lake.replace_keys(named(visits(events.join(slots, ["user_id", "slot"], "left_semi"))), layer, name, "visit", hit.select("visit"), load_id)


def sessions_stream(stream: DataFrame, lake: Lake, layer: str, name: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``layer.name`` equal to the visits of all events that have arrived so far."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: add_events(lake, batch, layer, name, f"{name}-{batch_id}"))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
