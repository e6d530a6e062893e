"""Ingestion appends nothing twice after a restart, whatever the settings or the order of batches."""

from conftest import data_root

from clicktide.plans import batch_jobs
from clicktide.plans.common import Tables
from clicktide.streaming.ingest import ClickIngestStream


def test_other_partition_count_and_batch_order_append_no_duplicates(spark, scratch):
    root = data_root("odd")
    first = batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 5)
    assert first["new_events"] > 0
    # As a new process would: the table is unknown to the catalog and the settings have changed.
    for (name,) in spark.sql("SHOW TABLES LIKE 'click_keys_*'").select("tableName").collect():
        if f"{scratch}/log" in spark.sql(f"DESCRIBE FORMATTED {name}").filter("col_name = 'Location'").first()["data_type"]:
            spark.sql(f"DROP TABLE {name}")
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 6)["new_events"] == 0
        assert batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 3)["new_events"] == 0
        assert batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 5) == first
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_links_created_between_batches_are_admitted(spark, scratch):
    t = Tables(spark, data_root("odd"))
    half = t.link_catalog.filter("id % 2 = 0")
    half.write.parquet(f"{scratch}/links")
    job = ClickIngestStream(spark, lambda: spark.read.parquet(f"{scratch}/links"), t.click_log.limit(0), f"{scratch}/log")
    job.process(t.track_requests.filter("pmod(hash(request_id), 2) = 0"), 0)
    t.link_catalog.filter("id % 2 = 1").write.mode("append").parquet(f"{scratch}/links")
    job.process(t.track_requests.filter("pmod(hash(request_id), 2) = 1"), 1)
    odd_links = {r.batch_id for r in job.events.read().filter("link_id % 2 = 1").select("batch_id").distinct().collect()}
    assert odd_links == {1}


def test_expired_keys_can_be_ingested_again(spark, scratch):
    root = data_root("odd")
    first = batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 0)
    stored = Tables(spark, root).click_log
    assert batch_jobs.sweep_retention(spark, f"{scratch}/log", "2027-01-01 12:00:00") == first["new_events"]
    assert batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 1) == {"batch_id": 1, "new_events": first["new_events"]}
    # With the stored log expired too, its clicks that were sent again are new as well.
    batch_jobs.sweep_retention(spark, f"{scratch}/log", "2027-01-01 12:00:00", stored_log=stored)
    assert batch_jobs.ingest_requests(spark, root, f"{scratch}/log", 2)["new_events"] > first["new_events"]
