"""CSV readers and writers, views, and the Avro guard."""

import os

import pytest

from cartwheel import schemas, session
from cartwheel.sources import avro_io, csv_io, tables, views
from tests import fixtures as fx


def test_csv_round_trip_and_typing(spark, scratch):
    path = os.path.join(scratch, "csv")
    with open(os.path.join(scratch, "in.csv"), "w") as f:
        f.write('timestamp,visitorid,event,itemid,transactionid\n'
                '1,2,"add,to""cart",3,NA\n4,5,view,6,\n')
    src = os.path.join(scratch, "in.csv")
    text = csv_io.read_csv_as_text(spark, src).collect()
    assert text[0].event == 'add,to"cart' and text[0].transactionid == "NA"
    typed = csv_io.read_csv_typed(spark, src, schemas.EVENTS).collect()
    assert typed[0].transactionid is None and typed[1].transactionid is None
    inferred = csv_io.read_csv_inferred(spark, src)
    assert dict(inferred.dtypes)["visitorid"] == "int"
    csv_io.export_single_csv(fx.events(spark), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = csv_io.read_csv_typed(spark, path, schemas.EVENTS, null_value="")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(fx.EVENT_ROWS, key=str)
    with pytest.raises(Exception):
        csv_io.export_single_csv(fx.events(spark), path)


def test_views_register_and_release(spark):
    views.register_views(spark, {"ev_view": fx.events(spark)}, cache=True)
    assert spark.sql("select count(*) n from ev_view").first().n == 7
    views.release_views(spark, ["ev_view"])
    assert not spark.catalog.tableExists("ev_view")


def test_avro_reports_missing_module(spark, scratch):
    try:
        avro_io.write_avro(fx.events(spark), os.path.join(scratch, "avro"))
    except avro_io.AvroUnavailable:
        pytest.skip("spark-avro is not on the classpath")
    back = avro_io.read_avro(spark, os.path.join(scratch, "avro"), schemas.EVENTS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(fx.EVENT_ROWS, key=str)


def test_shuffles_start_from_more_partitions_for_larger_tables(spark, sf0001, monkeypatch):
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    own = spark.newSession()
    tables.read_events(own, sf0001)
    assert own.conf.get(initial, None) is None
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1_000)
    tables.read_events(own, sf0001)
    many = int(own.conf.get(initial))
    assert many > int(own.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1_000_000)
    tables.read_events(own, sf0001)
    assert int(own.conf.get(initial)) == many


def test_large_tables_bound_what_one_task_holds(spark, sf0001, monkeypatch):
    shuffled, read = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "1000000")
    own.conf.set(shuffled, "64m")
    own.conf.set(read, "1m")
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1_000)
    tables.read_events(own, sf0001)
    assert int(own.conf.get(shuffled)) == session.SHUFFLE_BYTES_PER_TASK
    assert own.conf.get(read) == "1m"


def test_sessions_that_merge_no_partitions_start_from_enough(spark, sf0001, monkeypatch):
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    own.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1_000)
    events = tables.read_events(own, sf0001)
    assert events.groupBy("visitorid", "itemid").count().rdd.getNumPartitions() > 2
