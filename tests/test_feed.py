"""Feed record parsing, profiling and the streaming jobs."""

import glob
import os

from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import feed as ops
from cartwheel.sources.tables import stream_event_feed
from cartwheel.streaming import feed_jobs

# made-up feed records covering each rule
RECORDS = [
    (0, 0, "1704067200000,10,view,5,"),                 # valid, empty transaction id
    (0, 1, ' 1704067200001 ,11,"add,to""cart",6,NA'),  # spaces, quoted comma, doubled quote
    (0, 2, '1704067200002,12,view ," View ",99'),      # bad item id; inner spaces kept
    (0, 12, '1704067200002,12, " View " ,7,99'),       # quoted event keeps inner spaces
    (0, 3, "timestamp,visitorid,event,itemid,transactionid"),
    (0, 4, None),
    (0, 5, "1704067200003,12,view,7"),                  # four fields
    (0, 6, "1704067200003,12,view,7,,x"),               # six fields
    (0, 7, "99999999999999999999,12,view,7,"),         # timestamp beyond 64 bits
    (0, 8, "1704067200004,guest,view,7,"),
    (0, 9, "1704067200004,13,view,,"),
    (0, 10, "1704067200004,13,view,8,t1"),
    (0, 11, "ζήτα,ερώτηση"),
    (1, 0, '"1704067200005","14","transaction","9","77"'),
]


def feed(spark, rows=RECORDS, repeat=()):
    all_rows = list(rows) + [rows[i] for i in repeat]
    data = [(p, o, None, None, v) for p, o, v in all_rows]
    return spark.createDataFrame(data, schemas.EVENT_FEED).withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(1704067200) + F.col("feed_offset")))


def test_reasons(spark):
    got = {(r.feed_partition, r.feed_offset): r.reason for r in ops.parse_records(feed(spark)).collect()}
    assert got == {(0, 0): "valid", (0, 1): "valid", (0, 2): "bad_itemid", (0, 3): "bad_timestamp",
                   (0, 4): "null_value", (0, 5): "field_count", (0, 6): "field_count",
                   (0, 7): "bad_timestamp", (0, 8): "bad_visitorid", (0, 9): "bad_itemid",
                   (0, 10): "bad_transactionid", (0, 11): "field_count", (1, 0): "valid",
                   (0, 12): "valid"}


def test_parsed_values(spark):
    rows = {r.visitorid: r for r in ops.parse_feed(feed(spark)).collect()}
    assert rows[11].event == 'add,to"cart' and rows[11].timestamp == 1704067200001
    assert rows[11].transactionid is None
    assert rows[12].event == " View " and rows[12].transactionid == 99
    assert rows[14].event == "transaction" and rows[14].itemid == 9


def test_repeats_count_in_parse_but_once_in_report(spark):
    df = feed(spark, repeat=(0, 0, 3))
    assert ops.parse_feed(df).count() == 7
    report = {r.reason: r.records for r in ops.quality_report(df).collect()}
    assert sum(report.values()) == len(RECORDS) and report["valid"] == 4


def test_text_scan_keeps_spaces_and_na(spark):
    rows = ops.text_scan(feed(spark)).collect()
    assert len(rows) == len(RECORDS) - 1
    by_ts = {r.timestamp: r for r in rows}
    assert by_ts[" 1704067200001 "].event == 'add,to"cart' and by_ts[" 1704067200001 "].transactionid == "NA"
    assert by_ts["1704067200000"].transactionid is None
    assert by_ts["ζήτα"].visitorid == "ερώτηση" and by_ts["ζήτα"].event is None
    assert by_ts["timestamp"].transactionid == "transactionid"


def _write_chunks(spark, df, folder, chunks):
    """Split a feed into files named like the feed table, one per chunk."""
    rows = df.orderBy("feed_partition", "feed_offset").collect()
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        tmp = os.path.join(folder, f"_chunk{i}")
        spark.createDataFrame(part, schemas.EVENT_FEED).coalesce(1).write.parquet(tmp)
        (src,) = glob.glob(os.path.join(tmp, "*.parquet"))
        os.rename(src, os.path.join(folder, f"event_feed-{i:03d}.parquet"))


def test_landing_is_exactly_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    df = feed(spark, repeat=(0, 1, 12))
    _write_chunks(spark, df, source, 2)
    out = os.path.join(scratch, "out")
    args = (f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint")
    feed_jobs.land_event_feed(stream_event_feed(spark, source, max_files_per_trigger=1), *args).awaitTermination()
    first = feed_jobs.read_landed_events(spark, f"{out}/events").count()
    # a restart with nothing new adds nothing; a new file with a replayed and a new record adds one
    feed_jobs.land_event_feed(stream_event_feed(spark, source), *args).awaitTermination()
    assert feed_jobs.read_landed_events(spark, f"{out}/events").count() == first == 4
    extra = feed(spark, [(0, 0, "1704067200000,10,view,5,"), (2, 0, "1704067200009,15,view,5,")])
    extra.coalesce(1).write.parquet(os.path.join(scratch, "_extra"))
    (src,) = glob.glob(os.path.join(scratch, "_extra", "*.parquet"))
    os.rename(src, os.path.join(source, "event_feed-900.parquet"))
    feed_jobs.land_event_feed(stream_event_feed(spark, source), *args).awaitTermination()
    landed = feed_jobs.read_landed_events(spark, f"{out}/events")
    assert landed.count() == 5
    assert landed.select("feed_partition", "feed_offset").distinct().count() == 5
    quarantine = feed_jobs.read_quarantine(spark, f"{out}/quarantine")
    assert quarantine.count() == len(RECORDS) - 4


def test_running_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    _write_chunks(spark, feed(spark, repeat=(0, 12)), source, 3)
    out = os.path.join(scratch, "out")
    for _ in range(2):
        feed_jobs.run_action_counts(stream_event_feed(spark, source, max_files_per_trigger=1),
                                    f"{out}/totals", f"{out}/ck1").awaitTermination()
        feed_jobs.run_visitor_funnel(stream_event_feed(spark, source, max_files_per_trigger=1),
                                     f"{out}/visitors", f"{out}/ck2").awaitTermination()
    totals = feed_jobs.read_latest_totals(spark, f"{out}/totals").first()
    assert tuple(totals) == (4, 1, 0, 1)  # " View " is not a view
    visitors = {r.visitorid: tuple(r)[1:] for r in
                feed_jobs.read_latest_per_key(spark, f"{out}/visitors", "visitorid").collect()}
    assert visitors == {10: (1, 1, 0, 0), 11: (1, 0, 0, 0), 12: (1, 0, 0, 0), 14: (1, 0, 0, 1)}


def test_landed_events_prune_by_date(spark, scratch):
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    _write_chunks(spark, feed(spark), source, 1)
    out = os.path.join(scratch, "out")
    feed_jobs.land_event_feed(stream_event_feed(spark, source), f"{out}/events", f"{out}/q",
                              f"{out}/ck").awaitTermination()
    landed = feed_jobs.read_landed_events(spark, f"{out}/events", with_date=True)
    day = landed.where(F.col("event_date") == F.lit("2024-01-01").cast("date"))
    assert day.count() == 4
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "event_date" not in feed_jobs.read_landed_events(spark, f"{out}/events").columns


def test_late_and_replayed_records_count_once(spark, scratch):
    # made-up records; the second file arrives with a record from three days before
    source, out = f"{scratch}/source", f"{scratch}/out"
    args = (f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint")
    feed(spark, [(0, 400_000, "1704067200000,10,view,5,")]).write.parquet(f"{source}/event_feed.parquet")
    feed_jobs.land_event_feed(stream_event_feed(spark, source), *args).awaitTermination()
    late = [(0, 100_000, "1704067200001,11,view,6,"), (0, 400_000, "1704067200000,10,view,5,")]
    feed(spark, late).write.mode("append").parquet(f"{source}/event_feed.parquet")
    feed_jobs.land_event_feed(stream_event_feed(spark, source), *args).awaitTermination()
    landed = feed_jobs.read_landed_events(spark, f"{out}/events")
    assert sorted(r.feed_offset for r in landed.collect()) == [100_000, 400_000]


def test_every_valid_record_lands(spark, scratch):
    # made-up records: a very long quoted field, both ends of 64 bits, an id with a line break
    rows = [(0, 0, '1704067200000,10,"' + "a" * 200_000 + '",5,'), (0, 1, "9223372036854775807,11,view,6,"),
            (0, 2, "-9223372036854775808,11,view,6,"), (0, 3, "1704067200000,12\n,view,6,")]
    source, out = f"{scratch}/source", f"{scratch}/out"
    feed(spark, rows).write.parquet(f"{source}/event_feed.parquet")
    feed_jobs.land_event_feed(stream_event_feed(spark, source), f"{out}/events", f"{out}/quarantine",
                              f"{out}/checkpoint").awaitTermination()
    landed = feed_jobs.read_landed_events(spark, f"{out}/events", with_date=True)
    assert {r.feed_offset: r.event_date is None for r in landed.collect()} == {0: False, 1: True, 2: True}


def test_feed_without_valid_records_lands_nothing(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    feed(spark, [(0, 0, "not a record")]).write.parquet(f"{source}/event_feed.parquet")
    feed_jobs.land_event_feed(stream_event_feed(spark, source), f"{out}/events", f"{out}/quarantine",
                              f"{out}/checkpoint").awaitTermination()
    assert feed_jobs.read_landed_events(spark, f"{out}/events").count() == 0


def test_hourly_top_items_count_late_and_repeated_records_once(spark, scratch):
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    hour = 3_600_000
    seen = [(0, 1, 5), (1, 2, 5), (2, 1, 6), (3, 1, 4), (hour, 1, 6), (-1, 1, 7), (4, 2, 5), (-2**63, 3, 8), (5, 3, 5), (6, 2, 6)]
    records = [(0, i, f"{t},{visitor},view,{item},") for i, (t, visitor, item) in enumerate(seen)]
    records.append((1, 0, records[0][2]))  # sent again at another offset
    _write_chunks(spark, feed(spark, records, repeat=(0, 3)), source, 3)
    out = os.path.join(scratch, "out")
    for _ in range(2):
        feed_jobs.run_hourly_item_visitors(stream_event_feed(spark, source, max_files_per_trigger=1),
                                           f"{out}/items", f"{out}/checkpoint").awaitTermination()
    got = feed_jobs.read_hourly_top_items(spark, f"{out}/items", n=2).collect()
    assert sorted(map(tuple, got)) == [(-2**63 // hour, 1, 8, 1), (-1, 1, 7, 1), (0, 1, 5, 3), (0, 2, 6, 2), (1, 1, 6, 1)]
