"""Delivery gaps, feature paths and power-user drivers on small rows against plain Python."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from engagekit.operators import freshness, paths

DAY = datetime(2024, 3, 1)


def _waits(times, first, last, hours):
    """Longest wait per bucket, by looking at every arrival."""
    times, found = sorted(times), {}
    start, width = datetime.combine(first, datetime.min.time()), timedelta(hours=hours)
    while start.date() <= last:
        end = start + width
        before = [t for t in times if t < end]
        waits = [(b - a).total_seconds() for a, b in zip(before, before[1:]) if b >= start]
        found[start] = max(waits + [(end - before[-1]).total_seconds()]) if before else None
        start = end
    return found


@pytest.mark.parametrize("hours", [1, 6, 24])
def test_waits_equal_a_walk_over_all_arrivals(spark, hours):
    draw = random.Random(hours)
    times = [DAY + timedelta(seconds=draw.randrange(6 * 86_400)) for _ in range(60)] + [DAY + timedelta(days=2)] * 3
    arrivals = spark.createDataFrame([(t,) for t in times] + [(None,)], "t timestamp_ntz")
    first, last = date(2024, 3, 3), date(2024, 3, 6)
    buckets = freshness.bucket_waits(spark, freshness.hourly_waits(arrivals, "t", first, last), first, last, hours)
    found = [r.gap_seconds for r in buckets.orderBy("bucket").collect()]
    assert found == list(_waits(times, first, last, hours).values())


def test_backtest_agrees_with_the_check_of_each_day(spark):
    draw = random.Random(4)
    times = [DAY + timedelta(minutes=draw.randrange(100 * 1440)) for _ in range(3000)]
    times = [t for t in times if not DAY + timedelta(days=80) < t < DAY + timedelta(days=82)]
    arrivals = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    last = (DAY + timedelta(days=82)).date()
    runs = freshness.freshness_backtest(spark, arrivals, "t", last - timedelta(days=1), last, (6, 24)).collect()
    assert len(runs) == 2 * 2 * 3
    for r in runs:
        rows = freshness.freshness_anomalies(spark, arrivals, "t", r.run_date, bucket_hours=r.bucket_hours,
                                             direction=r.direction).collect()
        assert r.anomalous_buckets == sum(x.is_anomaly for x in rows)
        assert r.training_mean == pytest.approx(rows[0].training_mean)
        assert r.training_stddev == pytest.approx(rows[0].training_stddev)
        assert r.status == ("warn" if r.anomalous_buckets else "pass")
    assert any(r.status == "warn" for r in runs if r.direction == "spike")


def test_feature_paths_equal_a_walk_over_each_day(spark):
    draw = random.Random(5)
    rows = [(f"s{i}", draw.choice(["u1", "u2", None]), draw.choice("abc"),
             DAY + timedelta(seconds=draw.randrange(3 * 86_400) // draw.choice([1, 60, 900]))) for i in range(400)]
    days = defaultdict(list)
    for session, user, kind, at in rows:
        if user and at.date() <= date(2024, 3, 2):
            days[user, at.date()].append((at, session, kind, user))
    waits, users = defaultdict(list), defaultdict(set)
    for events in days.values():
        events.sort()
        for one, other in zip(events, events[1:]):
            waits[one[2], other[2]].append((other[0] - one[0]).total_seconds())
            users[one[2], other[2]].add(one[3])
    leaving = Counter()
    for (start, _), found in waits.items():
        leaving[start] += len(found)
    events = spark.createDataFrame([(*r, r[3].date()) for r in rows], "session_id string, user_id string, "
                                   "event_id string, created_at timestamp_ntz, activity_date date")
    found = paths.feature_paths(paths.feature_steps(events, date(2024, 3, 2))).collect()
    assert len(found) == len(waits)
    for r in found:
        pair = r.from_event_id, r.to_event_id
        assert (r.steps, r.users) == (len(waits[pair]), len(users[pair]))
        assert r.share == pytest.approx(r.steps / leaving[r.from_event_id])
        assert r.median_seconds == pytest.approx(statistics.median(waits[pair]))


def test_drivers_count_users_before_their_first_power_month(spark):
    months = spark.createDataFrame([
        ("u1", "2024-01", 5, False), ("u1", "2024-02", 9, True), ("u1", "2024-03", 5, False),
        ("u2", "2024-01", 5, False), ("u2", "2024-02", 5, False), ("u2", "2024-03", 0, False),
        ("u3", "2024-02", 5, False), ("u3", "2024-03", 9, True), ("u3", "2024-04", 9, True),
        ("u4", "2024-04", 5, False)], "user_id string, activity_month string, total_queries long, is_power_user boolean")
    events = spark.createDataFrame([
        ("u1", "a", date(2024, 1, 3)), ("u1", "a", date(2024, 1, 3)), ("u2", "a", date(2024, 2, 1)),
        ("u3", "b", date(2024, 2, 9)), ("u4", "c", date(2024, 4, 9)), ("u4", "d", date(2024, 4, 30))],
        "user_id string, event_id string, activity_date date")
    found = {r.event_id: tuple(r)[1:] for r in paths.power_user_drivers(months, events, date(2024, 4, 29)).collect()}
    # Counted: u1 January (converts), u2 January and February, u3 February (converts).
    assert found == {"a": (2, 1, 2, 1, 1.0), "b": (1, 1, 1, 0, None), "c": (0, 0, 0, 0, None)}
