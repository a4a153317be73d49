# Events, terms and item ids here are made up for the test.
import datetime as dt
from collections import Counter


from eventflow.operators import purchases as P
from eventflow.operators.purchases import (
    eligible_events,
    in_campaign,
    is_limited_time,
    merge_routed,
    purchased_items,
    route_event_rows,
    split_by_table,
    used_coupons,
)

UTC = dt.timezone.utc
TERMS = "campaign_id long, name string, start_ts timestamp, end_ts timestamp, created_ts timestamp"


def t(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def events(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts timestamp, itemId string, sku string, userAccountId string, "
                                       "couponCode string")


def terms(spark, rows):
    return spark.createDataFrame([(i, "n", s, e, t(1)) for i, (s, e) in enumerate(rows)], TERMS)


def test_in_campaign_bounds(spark):
    ev = events(spark, [(1, t(4), "a", "s", "u", ""), (2, t(11), "a", "s", "u", ""), (3, t(21), "a", "s", "u", ""),
                        (4, t(27), "a", "s", "u", ""), (5, t(2), "a", "s", "u", "")])
    tm = terms(spark, [(t(4), t(11)), (t(4), t(11)), (t(9), t(13)), (t(21), t(21)), (t(23), t(22)), (t(27), None)])
    got = {r.seq: r.in_campaign for r in in_campaign(ev, tm).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False}
    assert in_campaign(ev, tm).count() == 5


def test_no_terms_means_false(spark):
    ev = events(spark, [(1, t(4), "a", "s", "u", "")])
    assert [r.in_campaign for r in in_campaign(ev, terms(spark, [])).collect()] == [False]


def test_many_overlapping_terms_agree_with_plain_comparison(spark):
    import random

    rnd = random.Random(7)
    spans = []
    for _ in range(400):
        s = t(1) + dt.timedelta(minutes=rnd.randrange(0, 26 * 24 * 60))
        spans.append((s, s + dt.timedelta(minutes=rnd.randrange(-60, 90))))
    times = [t(1) + dt.timedelta(minutes=rnd.randrange(0, 29 * 24 * 60)) for _ in range(500)]
    ev = events(spark, [(i, at, "a", "s", "u", "") for i, at in enumerate(times)])
    for more in ([], [(t(27), None), (t(28), None)]):
        all_spans = spans + more
        got = {r.seq: r.in_campaign for r in in_campaign(ev, terms(spark, all_spans)).collect()}
        assert got == {i: any(s <= at and (e is None or at < e) for s, e in all_spans) for i, at in enumerate(times)}


def test_limited_is_exact(spark):
    ev = events(spark, [(1, t(4), "it-1", "s", "u", ""), (2, t(4), "IT-1", "s", "u", ""),
                        (3, t(4), " it-1", "s", "u", ""), (4, t(4), "\u00e9", "s", "u", ""), (5, t(4), "e\u0301", "s", "u", "")])
    limited = spark.createDataFrame([("it-1", None, "a"), ("it-1", None, "b"), ("\u00e9", None, "c")],
                                    "item_id string, listed_ts timestamp, source string")
    got = sorted((r.seq, r.is_limited) for r in is_limited_time(ev, limited).collect())
    assert got == [(1, True), (2, False), (3, False), (4, True), (5, False)]


def test_eligible_four_combinations(spark):
    ev = events(spark, [(1, t(5), "free", "s", "u", ""), (2, t(5), "ltd", "s", "u", ""),
                        (3, t(20), "free", "s", "u", ""), (4, t(20), "ltd", "s", "u", ""),
                        (1, t(5), "free", "s", "u", "")])
    limited = spark.createDataFrame([("ltd", None, "a")], "item_id string, listed_ts timestamp, source string")
    got = sorted(r.seq for r in eligible_events(ev, terms(spark, [(t(4), t(11))]), limited).collect())
    assert got == [1, 1]


def test_projections_and_routes(spark):
    ev = events(spark, [(1, dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=UTC), "i", "s", "u", ""),
                        (2, t(4), "j", "k", "v", "C")])
    assert purchased_items(ev).count() == used_coupons(ev).count() == 2
    first = used_coupons(ev).orderBy("eventDateTime").collect()[0]
    assert first.couponCode == "" and first.eventDateTime.microsecond == 179000
    routed = route_event_rows(ev)
    assert Counter(r.destination for r in routed.collect()) == {"purchasedItem.stream": 2, "usedCoupon.stream": 2}
    parts = split_by_table(routed, ["purchasedItem.stream", "refunds.stream"])
    assert parts["purchasedItem.stream"].count() == 2 and parts["refunds.stream"].count() == 0
    assert set(parts) == {"purchasedItem.stream", "refunds.stream"}


def test_split_and_merge_examples(spark):
    routed = spark.createDataFrame([("A", 1), ("A", 2), ("C", 3)], "destination string, v int")
    parts = split_by_table(routed, ["A", "B"])
    assert sorted(r.v for r in parts["A"].collect()) == [1, 2] and parts["B"].count() == 0
    a = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "destination string, v int")
    b = spark.createDataFrame([("a", 2), ("c", 4)], "destination string, v int")
    merged = merge_routed(("A", a), ("B", b))
    got = Counter((r.destination, r.v) for r in merged.collect())
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 3): 1, ("c", 4): 1}
    empty = spark.createDataFrame([], "destination string, v int")
    assert Counter(tuple(r)[1:] for r in merge_routed(("A", a), ("B", empty)).collect()) == \
        Counter(tuple(r) for r in a.collect())


def test_campaign_results(spark):
    bought = events(spark, [(1, t(4), "a", "s", "u", ""), (2, t(4, 5), "a", "s", "u", "c"), (3, t(11), "a", "s", "U", "c"),
                            (4, t(28), "a", "s", "v", " ")])
    spans = [(t(4), t(11)), (t(4, 1), None), (t(5), t(5)), (t(9), t(6)), (t(29), None), (t(1), t(30))]
    listed = terms(spark, spans).union(terms(spark, spans[:1]))
    expected = {0: (2, 1, 1), 1: (3, 3, 3), 2: (0, 0, 0), 3: (0, 0, 0), 4: (0, 0, 0), 5: (4, 3, 3)}
    got = P.campaign_results(bought, listed).collect()
    assert len(got) == 6 and {r.campaign_id: tuple(r)[2:] for r in got} == expected
    nothing = P.campaign_results(bought.limit(0), listed).collect()
    assert len(nothing) == 6 and all(tuple(r)[2:] == (0, 0, 0) for r in nothing)


def test_terms_and_events_in_far_years_cost_little(spark):
    ev = events(spark, [(1, t(5), "a", "s", "u", ""), (2, dt.datetime(9998, 5, 1, tzinfo=UTC), "a", "s", "u", "c"),
                        (3, t(2), "a", "s", "v", ""), (4, dt.datetime(1600, 1, 1, tzinfo=UTC), "a", "s", "v", "")])
    end = dt.datetime(9999, 12, 1, tzinfo=UTC)
    tm = terms(spark, [(t(4), end), (t(5), end), (t(5), None), (t(6), t(7)), (dt.datetime(1599, 12, 31, tzinfo=UTC), t(1))])
    assert {r.seq: r.in_campaign for r in in_campaign(ev, tm).collect()} == {1: True, 2: True, 3: False, 4: True}
    assert sum(rows.count() for _, rows in P.CampaignRules(tm, spark.createDataFrame([], "item_id string")).terms) < 20_000
    got = {r.campaign_id: r.purchases for r in P.campaign_results(ev, tm).collect()}
    assert got == {0: 2, 1: 2, 2: 2, 3: 0, 4: 1}


def test_double_purchases_form_chains(spark):
    def at(seconds, micros=0):
        return t(4, 23) + dt.timedelta(minutes=58, seconds=seconds, microseconds=micros)

    rows = [(at(0), "a", "u"), (at(60), "a", "u"), (at(120), "a", "u"), (at(180, 1), "a", "u"), (at(180, 1), "a", "u"),
            (at(0), "A", "u"), (at(61), "A", "u"), (at(5), "a", "v"), (at(6), "b", "v")]
    ev = events(spark, [(i, when, item, "s", user, "") for i, (when, item, user) in enumerate(rows)])
    got = {tuple(r) for r in P.double_purchases(ev).collect()}
    assert {(u, i, n) for u, i, _, _, n in got} == {("u", "a", 3), ("u", "a", 2)}
    assert len({r[2] for r in got}) == 2


def test_shared_buyers_with_empty_ids_and_empty_campaigns(spark, scratch_dir):
    from eventflow.operators.buyers import BuyerSummaries

    ev = events(spark, [(k, t(5 + k % 3), "a", "s", f"u{k % 700}", "") for k in range(900)] + [(0, t(5), "a", "s", "", "")])
    tm = terms(spark, [(t(4), t(6)), (t(5), None), (t(1), t(2)), (t(4), t(6))])
    summaries = BuyerSummaries(spark, scratch_dir)
    for load in ("one", "two", "one"):
        summaries.add(load, ev, tm)
    got = {(r.campaign_a, r.campaign_b): r.shared_buyers for r in summaries.shared(tm.select("campaign_id")).collect()}
    early = {r.userAccountId for r in ev.collect() if r.ts.day == 5}
    n = len(early)
    assert got == {(0, 1): n, (0, 2): 0, (0, 3): n, (1, 2): 0, (1, 3): n, (2, 3): 0}
