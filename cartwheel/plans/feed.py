"""Raw event feed: batch parsing, profiling and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import event_store
from cartwheel.operators import feed as ops
from cartwheel.session import fresh_dir, stable_dir
from cartwheel.sources import avro_io
from cartwheel.sources.tables import read_event_feed, read_events, stream_event_feed
from cartwheel.streaming import feed_jobs


def event_feed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with a valid record, as typed events."""
    return ops.parse_feed(read_event_feed(spark, tables_dir))


def event_feed_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null record's first five fields as text."""
    return ops.text_scan(read_event_feed(spark, tables_dir))


def event_feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed positions by validity and first failure reason."""
    return ops.quality_report(read_event_feed(spark, tables_dir))


def avro_event_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the events as a folder of Avro files, as the topic-landing jobs
    kept them, and read them back with the events schema.  Needs spark-avro."""
    path = out_dir or fresh_dir(spark, "events_avro")
    avro_io.write_avro(read_events(spark, tables_dir), path)
    return avro_io.read_avro(spark, path, schemas.EVENTS)


def _run_dir(spark: SparkSession, name: str, tables_dir: str, run_dir: str | None) -> str:
    return run_dir or stable_dir(spark, name, tables_dir)


def event_stream_landing(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the feed as a typed events table, exactly once per feed position,
    and return the landed table.  Rerunning resumes from the checkpoint."""
    out = _run_dir(spark, "event_landing", tables_dir, run_dir)
    query = feed_jobs.land_event_feed(stream_event_feed(spark, tables_dir), f"{out}/events",
                                      f"{out}/quarantine", f"{out}/checkpoint")
    query.awaitTermination()
    return feed_jobs.read_landed_events(spark, f"{out}/events")


def action_counts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running action totals over the feed, as of the latest micro-batch."""
    out = _run_dir(spark, "action_counts_stream", tables_dir, run_dir)
    query = feed_jobs.run_action_counts(stream_event_feed(spark, tables_dir), f"{out}/totals",
                                        f"{out}/checkpoint")
    query.awaitTermination()
    return feed_jobs.read_latest_totals(spark, f"{out}/totals")


def visitor_funnel_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running per-visitor action counts over the feed."""
    out = _run_dir(spark, "visitor_funnel_stream", tables_dir, run_dir)
    query = feed_jobs.run_visitor_funnel(stream_event_feed(spark, tables_dir), f"{out}/visitors",
                                         f"{out}/checkpoint")
    query.awaitTermination()
    return feed_jobs.read_latest_per_key(spark, f"{out}/visitors", "visitorid")


def hourly_top_items_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            n: int = 10) -> DataFrame:
    """The n items that drew the most visitors in each hour, for a trending list."""
    out = _run_dir(spark, "hourly_top_items_stream", tables_dir, run_dir)
    query = feed_jobs.run_hourly_item_visitors(stream_event_feed(spark, tables_dir), f"{out}/items",
                                               f"{out}/checkpoint")
    query.awaitTermination()
    return feed_jobs.read_hourly_top_items(spark, f"{out}/items", n)


def event_history_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the clickstream by day, merge the feed's valid events into it, and return the store.

    Each distinct event is there once, whichever source has it and however often."""
    path = store_dir or fresh_dir(spark, "event_history")
    event_store.create_event_store(read_events(spark, tables_dir), path)
    event_store.merge_events(spark, event_feed_parse(spark, tables_dir), path)
    return event_store.read_event_store(spark, path)


# Reference SQL (DuckDB) for the batch and streaming feed jobs.  DuckDB's
# regular expressions have no lookahead, so its field pattern cannot insist
# that a quoted field ends at a comma; on records that are well quoted both
# split alike.

_FIELDS_SQL = "REGEXP_EXTRACT_ALL(',' || record_value, ',( *\"(?:[^\"]|\"\")*\" *|[^,]*)', 1)"
_UNQUOTE_SQL = ("CASE WHEN REGEXP_FULL_MATCH(x, '\"([^\"]|\"\")*\"') "
                "THEN REPLACE(SUBSTRING(x, 2, LENGTH(x) - 2), '\"\"', '\"') ELSE x END")
_INT_SQL = "CASE WHEN REGEXP_FULL_MATCH({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"


def _parsed_sql(source: str) -> str:
    cleaned = (f"LIST_TRANSFORM(LIST_TRANSFORM(LIST_TRANSFORM({_FIELDS_SQL}, lambda x: TRIM(x, ' ')), "
               f"lambda x: {_UNQUOTE_SQL}), lambda x: CASE WHEN x = '' OR x = 'NA' THEN NULL ELSE x END)")
    return f"""
SELECT *,
  CASE WHEN record_value IS NULL THEN 'null_value'
       WHEN LEN(f) <> 5 THEN 'field_count'
       WHEN timestamp IS NULL THEN 'bad_timestamp'
       WHEN visitorid IS NULL THEN 'bad_visitorid'
       WHEN itemid IS NULL THEN 'bad_itemid'
       WHEN f[5] IS NOT NULL AND transactionid IS NULL THEN 'bad_transactionid'
       ELSE 'valid' END AS reason
FROM (SELECT *, {_INT_SQL.format(f="f[1]")} AS timestamp, {_INT_SQL.format(f="f[2]")} AS visitorid,
             f[3] AS event, {_INT_SQL.format(f="f[4]")} AS itemid,
             {_INT_SQL.format(f="f[5]")} AS transactionid
      FROM (SELECT *, {cleaned} AS f FROM {source}))
"""


_POSITIONS_SQL = "(SELECT DISTINCT * FROM event_feed)"

EVENT_FEED_PARSE_SQL = f"""
SELECT timestamp, visitorid, event, itemid, transactionid
FROM ({_parsed_sql("event_feed")}) WHERE reason = 'valid'
"""

EVENT_FEED_TEXT_SCAN_SQL = f"""
SELECT NULLIF(f[1], '') AS timestamp, NULLIF(f[2], '') AS visitorid, NULLIF(f[3], '') AS event,
       NULLIF(f[4], '') AS itemid, NULLIF(f[5], '') AS transactionid
FROM (SELECT LIST_TRANSFORM({_FIELDS_SQL}, lambda x: {_UNQUOTE_SQL}) AS f
      FROM event_feed WHERE record_value IS NOT NULL)
"""

EVENT_FEED_QUALITY_REPORT_SQL = f"""
SELECT reason, COUNT(*) AS records FROM ({_parsed_sql(_POSITIONS_SQL)}) GROUP BY reason
"""

EVENT_STREAM_LANDING_SQL = f"""
SELECT feed_partition, feed_offset, timestamp, visitorid, event, itemid, transactionid
FROM ({_parsed_sql(_POSITIONS_SQL)}) WHERE reason = 'valid'
"""

ACTION_COUNTS_STREAM_SQL = f"""
SELECT COUNT(*) AS total_actions,
       COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions
FROM ({EVENT_STREAM_LANDING_SQL})
"""

VISITOR_FUNNEL_STREAM_SQL = f"""
SELECT visitorid, COUNT(*) AS total,
       COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions
FROM ({EVENT_STREAM_LANDING_SQL}) GROUP BY visitorid
"""

HOURLY_TOP_ITEMS_STREAM_SQL = f"""
WITH c AS (SELECT timestamp // 3600000 - CASE WHEN timestamp % 3600000 < 0 THEN 1 ELSE 0 END AS hour,
                  itemid, COUNT(DISTINCT visitorid) AS visitors
           FROM ({EVENT_STREAM_LANDING_SQL}) GROUP BY ALL)
SELECT hour, CAST(ROW_NUMBER() OVER (PARTITION BY hour ORDER BY visitors DESC, itemid) AS INTEGER) AS position,
       itemid, visitors
FROM c QUALIFY position <= 10
"""

EVENT_HISTORY_STORE_SQL = f"""
SELECT timestamp, visitorid, event, itemid, transactionid FROM visitor_events
UNION ({EVENT_FEED_PARSE_SQL})
"""
