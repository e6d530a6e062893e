"""Visits, trailing visitors, link pairs, history pages and forecasts on small logs with one very busy visitor."""

import datetime as dt
import json
import random
from itertools import combinations

from clicktide.operators import forecast, history_export, visitors
from clicktide.plans.visitors import write_click_history
from clicktide.schemas import CLICK_LOG

START = dt.datetime(2026, 5, 1)


def log_of(spark, clicks):
    """A log of (owner, link, address, time) clicks."""
    return spark.createDataFrame([(i, f"k{i}", user, link, "", "", ip, "US", "", "", at, at) for i, (user, link, ip, at) in enumerate(clicks, 1)], CLICK_LOG)


def busy_log(seed, count=1500):
    """Half of all clicks come from one address, which clicks every link of owner 1."""
    chance = random.Random(seed)
    clicks = [(1, link, "busy", START + dt.timedelta(minutes=link)) for link in range(40)]
    for _ in range(count):
        user, ip = chance.randint(1, 3), chance.choice(["busy", "", *"abcdef"])
        minutes = chance.choice([0, 30, 60, 1439]) + chance.randrange(60 * 24 * 12)
        clicks.append((user, 100 * user + chance.randrange(6), "busy" if chance.random() < 0.4 else ip, START + dt.timedelta(minutes=minutes)))
    return clicks


def test_visits_end_after_more_than_half_an_hour(spark):
    half, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [START - half, START, START + half, START + 2 * half + tick, START + 20 * half]
    rows = visitors.visits(log_of(spark, [(1, link, "a", at) for link, at in enumerate(times)])).collect()
    found = sorted((r.visit_start, r.visit_end, r.clicks, r.links, r.first_link_id, r.last_link_id) for r in rows)
    assert found == [(times[0], times[2], 3, 3, 0, 2), (times[3], times[3], 1, 1, 3, 3), (times[4], times[4], 1, 1, 4, 4)]


def test_visits_equal_a_plain_walk(spark):
    clicks = busy_log(1)
    want, open_visits = [], {}
    for i, (user, link, ip, at) in sorted(enumerate(clicks), key=lambda c: (c[1][3], c[0])):
        visit = open_visits.get((user, ip))
        if visit is None or at - visit[-1][1] > dt.timedelta(minutes=30):
            visit = open_visits[user, ip] = []
            want.append((user, ip, visit))
        visit.append((link, at))
    want = [(u, ip, v[0][1], v[-1][1], len(v), len({link for link, _ in v}), v[0][0], v[-1][0]) for u, ip, v in want]
    found = visitors.visits(log_of(spark, clicks)).select("user_id", "ip_address", "visit_start", "visit_end", "clicks", "links", "first_link_id", "last_link_id")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_days_added_later_give_the_same_trailing_visitors(spark, scratch):
    log = log_of(spark, busy_log(2))
    whole = visitors.VisitorDays(spark, f"{scratch}/whole")
    whole.add(log)
    daily = visitors.VisitorDays(spark, f"{scratch}/daily")
    for day in range(14):
        daily.add(log, START.date() + dt.timedelta(days=day))
    found = sorted(map(tuple, visitors.trailing_visitors(daily.read(), (2, 5)).collect()))
    assert found == sorted(map(tuple, visitors.trailing_visitors(whole.read(), (2, 5)).collect()))
    seen = {(r.user_id, r.ip_address, r.date) for r in whole.read().collect()}
    for user, date, *counts in found:
        spans = [{ip for u, ip, d in seen if u == user and 0 <= (date - d).days < span} for span in (1, 2, 5, 1000)]
        assert counts == [len(ips) for ips in spans]


def test_pairs_of_a_visitor_in_several_parts(spark):
    clicks = busy_log(3)
    found = visitors.links_clicked_together(log_of(spark, clicks), links_per_part=7)
    by_link = {}
    for user, link, ip, _ in clicks:
        by_link.setdefault((user, link), set()).add(ip)
    want = [
        (a[0], a[1], b[1], len(x & y), len(x), len(y))
        for (a, x), (b, y) in combinations(sorted(by_link.items()), 2) if a[0] == b[0] and x & y
    ]
    assert sorted(map(tuple, found.collect())) == want


def test_any_page_opens_through_the_stored_index(spark, scratch):
    log = log_of(spark, busy_log(4, 700))
    index = write_click_history(log, f"{scratch}/history")
    assert {r.after_id for r in index.filter("page = 1").collect()} == {0} and index.agg({"events": "sum"}).first()[0] == log.count()
    documents = {(r.user_id, r.page): json.loads(r.body) for r in spark.read.parquet(f"{scratch}/history/documents").collect()}
    assert len(documents) == index.count()
    for row in index.collect():
        ids = sorted(r.id for r in history_export.open_page(index, log, row.user_id, row.page).collect())
        document = documents[row.user_id, row.page]
        assert [e["ID"] for e in document["events"]] == ids and len(ids) == row.events and document["next_after"] == row.next_after
    assert history_export.open_page(index, log, 1, 99).count() == 0


def test_forecast_learns_weekdays_and_beats_repeating_last_week(spark):
    chance, clicks = random.Random(5), []
    for day in range(60):
        for user in (1, 2):
            count = (12 if day % 7 == 3 else 3) * user + chance.randint(0, 4)
            clicks += [(user, user, "a", START + dt.timedelta(days=day, minutes=k)) for k in range(count)]
    clicks.append((3, 3, "new", START + dt.timedelta(days=59)))
    rows = forecast.click_forecast(log_of(spark, clicks)).collect()
    assert len(rows) == 3 * 14 and all(r.expected_clicks >= 0 and (r.actual_clicks is None) != r.held_out for r in rows)
    real = {}
    for user, _, _, at in clicks:
        real[user, at.date()] = real.get((user, at.date()), 0) + 1
    held = [(r.expected_clicks, r.actual_clicks, real.get((r.user_id, r.date - dt.timedelta(days=7)), 0)) for r in rows if r.held_out]
    assert sum((e - a) ** 2 for e, a, _ in held) <= sum((p - a) ** 2 for _, a, p in held)
    coming = {(r.user_id, r.date): r.expected_clicks for r in rows if not r.held_out}
    busiest = max((d for u, d in coming if u == 2), key=lambda d: coming[2, d])
    assert (busiest - START.date()).days % 7 == 3
    assert forecast.click_forecast(log_of(spark, clicks).limit(0)).count() == 0
