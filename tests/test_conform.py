"""Generic table conformance: types, defaults and the first broken rule."""

import datetime as dt

from clicktide.operators.quality import conform_table

def test_conform_link_rows(spark):
    # Made-up link rows as text, some deliberately broken.
    now = dt.datetime(2026, 5, 1, 12)
    rows = [
        ("1", "7", "ok", "https://a", None, None, None, None, now, now),
        ("x", "7", "t" * 256, "https://b", "2", "true", "#fff", "5", now, now),
        ("3", None, "fine", "/p", "1", "false", "#000", "0", now, now),
    ]
    df = spark.createDataFrame(
        rows,
        "id string, user_id string, title string, url string, position string, public string, "
        "icon_color string, click_count string, created_at timestamp, updated_at timestamp",
    )
    got = {r.url: r for r in conform_table(df, "link_catalog").collect()}
    assert got["https://a"].reject_reason is None
    assert got["https://a"].position == 0 and got["https://a"].public is True
    assert got["https://a"].icon_color == "#3b82f6" and got["https://a"].click_count == 0
    assert got["https://b"].reject_reason == "null:id"
    assert got["/p"].reject_reason == "null:user_id"

def test_conform_title_limit(spark):
    now = dt.datetime(2026, 5, 1, 12)
    df = spark.createDataFrame([(1, 2, "t" * 256, "u", now, now)],
                               "id long, user_id long, title string, url string, created_at timestamp, updated_at timestamp")
    assert conform_table(df, "link_catalog").first().reject_reason == "too_long:title"

def test_conform_every_stored_table(spark):
    from clicktide.plans.common import Tables
    from conftest import TABLE_NAMES, data_root

    for table_set in ("sf0.01", "odd"):
        t = Tables(spark, data_root(table_set))
        for name in TABLE_NAMES:
            raw = getattr(t, name)
            conformed = conform_table(raw, name)
            assert conformed.count() == raw.count(), (table_set, name)
            assert conformed.columns[-1] == "reject_reason"
