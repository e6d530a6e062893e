"""Properties: rollups and deduplication against brute force on generated rows,
and the laws that tie the jobs together on the regular tables."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.operators import ingest, rollups
from clicktide.plans import ingest as ingest_plans
from clicktide.plans import rollups as rollup_plans
from clicktide.plans.common import Tables
from clicktide.schemas import CLICK_LOG
from conftest import data_root

BASE = dt.datetime(2026, 5, 1)

events = st.lists(
    st.tuples(
        st.integers(1, 3),  # owner
        st.integers(1, 4),  # link
        st.sampled_from(["", "1.1.1.1", "1.1.1.2", "::1", "A", "a"]),  # visitor, case matters
        st.integers(0, 3 * 24 * 3600 - 1),  # seconds after BASE
    ),
    min_size=1,
    max_size=40,
)


def _log(spark, rows):
    data = [
        (i + 1, f"k{i}", u, link, "", "ua", ip, "US", "desktop", "Other", BASE + dt.timedelta(seconds=s), BASE)
        for i, (u, link, ip, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CLICK_LOG)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_daily_rollup_matches_brute_force(spark, rows):
    got = {(r.user_id, r.date): (r.total_clicks, r.unique_visitors, r.top_link_id, r.top_link_clicks, r.max_event_id)
           for r in rollups.owner_day_aggregates(_log(spark, rows)).collect()}
    groups = defaultdict(list)
    for i, (u, link, ip, s) in enumerate(rows):
        groups[(u, (BASE + dt.timedelta(seconds=s)).date())].append((i + 1, link, ip))
    want = {}
    for key, evs in groups.items():
        per_link = Counter(link for _, link, _ in evs)
        top = min(per_link, key=lambda link: (-per_link[link], link))
        want[key] = (len(evs), len({ip for _, _, ip in evs}), top, per_link[top], max(i for i, _, _ in evs))
    assert got == want


requests = st.lists(
    st.tuples(st.sampled_from(["", "k1", "k2", "K1"]), st.integers(1, 3), st.integers(0, 180)),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=requests, logged=st.sets(st.sampled_from(["k1", "k2", "K1", "zz"]), max_size=2))
def test_first_arrival_and_new_events_match_brute_force(spark, reqs, logged):
    rows = [
        (i + 1, BASE + dt.timedelta(seconds=s), str(link), hdr, "", f"10.0.0.{link}:1", "ua", "", "")
        for i, (hdr, link, s) in enumerate(reqs)
    ]
    raw = spark.createDataFrame(rows, "request_id long, request_time timestamp, link_id_raw string, "
                                      "idempotency_header string, forwarded_for string, remote_addr string, "
                                      "user_agent string, referrer string, country_header string")
    links = spark.createDataFrame([(n, 100 + n, True) for n in (1, 2, 3)], "id long, user_id long, public boolean")
    log = spark.createDataFrame([(k,) for k in logged], "idempotency_key string")
    enriched = ingest.enriched_requests(raw, links)
    keys = {r.request_id: r.idempotency_key for r in enriched.collect()}
    firsts = {}
    for rid in sorted(keys):
        firsts.setdefault(keys[rid], rid)
    fresh = {r.id for r in ingest.new_events(enriched, log).collect()}
    assert fresh == {rid for k, rid in firsts.items() if k not in logged}
    copies = {r.idempotency_key: r.copies for r in ingest.first_arrival_per_key(enriched).collect()}
    assert copies == dict(Counter(keys.values()))


def test_laws_on_regular_tables(spark):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    outcomes = ingest_plans.ingest_outcome_counts(spark, root).agg(F.sum("ingested"), F.sum("deduplicated")).first()
    admitted = ingest_plans.admit_click_requests(spark, root).count()
    assert outcomes[0] + outcomes[1] == admitted
    assert outcomes[0] == ingest_plans.ingest_click_batch(spark, root).count()
    check = rollup_plans.rollup_consistency_check(spark, root)
    assert check.filter(~F.col("consistent")).count() == 0
    daily = rollup_plans.daily_owner_rollup(spark, root)
    assert daily.filter((F.col("unique_visitors") > F.col("total_clicks")) | (F.col("top_link_clicks") > F.col("total_clicks"))).count() == 0
    shuffled = rollups.daily_owner_rollup(t.click_log.repartition(7, "ip_address")).drop("updated_at")
    plain = rollups.daily_owner_rollup(t.click_log).drop("updated_at")
    assert shuffled.exceptAll(plain).count() == 0 and plain.exceptAll(shuffled).count() == 0


calls_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(-3, 60), st.integers(1, 7)),  # owner, after, page size
    min_size=1,
    max_size=8,
)
owners_strategy = st.lists(st.integers(1, 3), min_size=0, max_size=50)  # owner of event id i + 1


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(owners=owners_strategy, calls=calls_strategy, block=st.sampled_from([1, 2, 3, 5, 64]))
def test_history_pages_match_brute_force(spark, owners, calls, block):
    from clicktide.operators import reports

    ids = [(i + 1, u) for i, u in enumerate(owners)]
    log = spark.createDataFrame(ids or [(0, 0)], "id long, user_id long").filter(F.col("id") > 0)
    call_rows = [(seq, u, after, size) for seq, (u, after, size) in enumerate(calls)]
    frame = spark.createDataFrame(call_rows, "seq long, user_id long, after long, page_size long")
    pages = {}
    for r in reports.history_pages(frame, log, block=block).collect():
        pages.setdefault(r.seq, []).append((r.ordinal, r.id))
    got = {seq: [i for _, i in sorted(rows)] for seq, rows in pages.items()}
    want = {}
    for seq, u, after, size in call_rows:
        page = [i for i, owner in ids if owner == u and i > after][:size]
        if page:
            want[seq] = page
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=40, unique_by=lambda r: r[1]),
       block=st.sampled_from([1, 4, 7, 1000]))
def test_ordinals_match_brute_force(spark, rows, block):
    from clicktide.operators.ordinals import ordinal_within

    df = spark.createDataFrame(rows, "g long, o long")
    got = {(r.g, r.o): r.ordinal for r in ordinal_within(df, "g", "o", block=block).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for rank, o in enumerate(sorted(o for gg, o in rows if gg == g), start=1):
            want[(g, o)] = rank
    assert got == want


forms_strategy = st.lists(
    st.tuples(st.sampled_from(["a@x", "A@x", "b@x", "c@x"]), st.sampled_from(["ann", "Ann", "bob", "cy", "!!"])),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forms=forms_strategy, taken=st.sets(st.sampled_from(["b@x", "bob"]), max_size=2))
def test_signup_rounds_match_sequential_acceptance(spark, forms, taken):
    import re

    from clicktide.operators import accounts
    from clicktide.schemas import ACCOUNT_FORMS, ACCOUNTS

    # Made-up sign-up forms over a tiny alphabet so that conflicts chain.
    rows = [(i + 1, BASE, "signup", 100 + i, email, name, "F", "L", None) for i, (email, name) in enumerate(forms)]
    existing = [(1, e, "someone", "someone", "F", "L", "", "#fff", BASE, BASE) for e in taken if "@" in e]
    existing += [(2, "z@z", u, u, "F", "L", "", "#fff", BASE, BASE) for u in taken if "@" not in u]
    got = {r.seq for r in accounts.accept_signups(spark.createDataFrame(rows, ACCOUNT_FORMS),
                                                   spark.createDataFrame(existing, ACCOUNTS)).collect()}
    emails = {e.lower() for _, e, *_ in existing}
    names = {r[2] for r in existing}
    slugs = {r[3] for r in existing}
    want = set()
    for seq, _, _, _, email, name, *_ in rows:
        slug = re.sub("[^a-z0-9]+", "-", name.lower()).strip("-")
        if slug and email.lower() not in emails and name not in names and slug not in slugs:
            want.add(seq)
            emails.add(email.lower())
            names.add(name)
            slugs.add(slug)
    assert got == want
