"""Raw event records of the message feed: parsing, validation and profiling.

A record is one CSV line ``timestamp,visitorid,event,itemid,transactionid``.
Parsing splits it into fields (double-quote quoting, a doubled quote standing
for one), trims surrounding spaces, unquotes, and reads empty text or ``NA``
as missing.  A record is valid when it has exactly five fields, timestamp,
visitorid and itemid are decimal integers within signed 64 bits and
transactionid is missing or such an integer; the event text is kept as it is.
Everything is built-in column expressions, evaluated inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import records
from cartwheel.schemas import FEED_FIELDS

VALID = "valid"
# Reasons a record is rejected, in the order they are checked.
REASONS = ["null_value", "field_count", "bad_timestamp", "bad_visitorid", "bad_itemid",
           "bad_transactionid"]
POSITION = ["feed_partition", "feed_offset"]


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, F.lit(i))


def parse_records(feed: DataFrame) -> DataFrame:
    """Adds the typed fields and ``reason`` (``valid`` or the first failure)."""
    raw = records.csv_fields(F.col("record_value"))
    cleaned = F.transform(F.transform(F.transform(raw, records.trim_spaces), records.unquote),
                          records.null_if_missing)
    # The split runs once per record: filters on the checks below cannot be
    # pushed under a generator's output, so the optimizer does not copy the
    # regular expression into each condition.
    parsed = feed.select(*feed.columns, F.explode(F.array(cleaned)).alias("_fields"))
    text = {name: _field(F.col("_fields"), i) for i, name in enumerate(FEED_FIELDS)}
    typed = {name: records.strict_long(text[name])
             for name in ("timestamp", "visitorid", "itemid", "transactionid")}
    reason = (F.when(F.col("record_value").isNull(), F.lit("null_value"))
              .when(F.size("_fields") != F.lit(len(FEED_FIELDS)), F.lit("field_count"))
              .when(typed["timestamp"].isNull(), F.lit("bad_timestamp"))
              .when(typed["visitorid"].isNull(), F.lit("bad_visitorid"))
              .when(typed["itemid"].isNull(), F.lit("bad_itemid"))
              .when(text["transactionid"].isNotNull() & typed["transactionid"].isNull(),
                    F.lit("bad_transactionid"))
              .otherwise(F.lit(VALID)))
    return parsed.select(
        *feed.columns,
        typed["timestamp"].alias("timestamp"), typed["visitorid"].alias("visitorid"),
        text["event"].alias("event"), typed["itemid"].alias("itemid"),
        typed["transactionid"].alias("transactionid"), reason.alias("reason"))


def valid_events(parsed: DataFrame, keep_position: bool = False) -> DataFrame:
    cols = (POSITION if keep_position else []) + FEED_FIELDS
    return parsed.where(F.col("reason") == F.lit(VALID)).select(*cols)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed row holding a valid record, as typed events; a row repeated
    in the feed stays repeated."""
    return valid_events(parse_records(feed))


def text_scan(feed: DataFrame) -> DataFrame:
    """Each non-null record split into its first five fields as text, the way a
    header-only CSV read types them: unquoted, spaces and ``NA`` kept, empty or
    absent fields null, later fields dropped."""
    fields = F.transform(records.csv_fields(F.col("record_value")), records.unquote)
    with_fields = feed.where(F.col("record_value").isNotNull()).select(fields.alias("_f"))
    return with_fields.select(*[
        F.nullif(_field(F.col("_f"), i), F.lit("")).alias(name) for i, name in enumerate(FEED_FIELDS)])


def quality_report(feed: DataFrame) -> DataFrame:
    """Distinct feed positions counted by validity and first failure reason.

    Copies of a position are identical, so positions are deduplicated with a
    map-side partial aggregation before the counts."""
    one_per_position = feed.groupBy(*POSITION).agg(F.first("record_value").alias("record_value"))
    return (parse_records(one_per_position).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records")))
