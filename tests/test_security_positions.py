"""Bursts, guessed passwords, unused accounts, freshness and read-once checks against plain loops on the odd tables."""

import datetime as dt
import os
import shutil
from collections import Counter, defaultdict

import pytest

from authtally.plans import counting, positions, security
from authtally.plans.common import AuthInputs, keep
from tests import model

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def valid(odd):
    return model.lateness(model.auth_events(odd))


def stamp(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms // 1000, UTC).replace(microsecond=ms % 1000 * 1000, tzinfo=None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ordered(want):
    return sorted(want, key=repr)


def test_failure_bursts(spark, odd, valid):
    hours = defaultdict(Counter)
    for e in valid:
        if e["values"]["status"].lower() == "failure":
            hours[e["values"]["tenantId"]][e["event_ms"] // 3_600_000] += 1
    for multiple, some in ((1, True), (3, False)):
        want = [(t, stamp(h * 3_600_000), n, c.total() / len(c)) for t, c in hours.items() for h, n in c.items() if n * len(c) > multiple * c.total()]
        assert (want or not some) and rows(security.failure_bursts(spark, odd, multiple)) == ordered(want)


@pytest.mark.parametrize("rows_per_block", [3, 2_000_000])
def test_success_after_failures(spark, odd, valid, rows_per_block):
    first = {}
    for e in sorted(valid, key=lambda e: e["rec"]["arrival"]):
        first.setdefault(e["values"]["id"], e)
    runs, want = defaultdict(list), []
    for e in sorted(first.values(), key=lambda e: (e["event_ms"], e["rec"]["arrival"])):
        user, status = e["values"]["userId"], e["values"]["status"].lower()
        if status == "failure":
            runs[user].append(e["event_ms"])
        elif status == "success":
            run = runs.pop(user, [])
            if len(run) >= 2:
                want.append((e["rec"]["arrival"], user, e["values"]["tenantId"], stamp(e["event_ms"]), len(run), stamp(run[0])))
    got = security.success_after_failures(spark, odd, min_failures=2, rows_per_block=max(rows_per_block, len(first) // 400))
    assert want and rows(got) == ordered(want)


def test_runs_across_blocks_of_two_rows(spark):
    # Attempts are made up for this test: one user whose runs span many blocks, and one who never succeeds.
    marks = "ffsfffffffffssfsfffs" + "f" * 7
    attempts = [(i, "u", "t", i * 10, m == "s") for i, m in enumerate(marks)] + [(100 + i, "v", "t", i * 10, False) for i in range(9)]
    df = spark.createDataFrame(attempts, "arrival bigint, user_id string, tenant_id string, event_ms bigint, succeeded boolean")
    for rows_per_block in (2, 5, 1000):
        got = {r["arrival"]: (r["failures"], r["first_failure"]) for r in security.runs_before_success(df, 2, rows_per_block).collect()}
        assert got == {2: (2, stamp(0)), 12: (9, stamp(30)), 19: (3, stamp(160))}


def test_attempts_are_read_once(spark):
    # Attempts are made up for this test.
    attempts = spark.createDataFrame([(i, "u", "t", i * 10, i % 4 == 3) for i in range(40)], "arrival bigint, user_id string, tenant_id string, event_ms bigint, succeeded boolean")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    got = security.runs_before_success(attempts.mapInArrow(counted, attempts.schema), 3, 7, times=attempts).collect()
    assert sorted(r["arrival"] for r in got) == list(range(3, 40, 4)) and {r["failures"] for r in got} == {3}
    assert read.value == 40


def test_dormant_users(spark, odd, valid):
    latest = {}
    for v in model.user_versions(odd):
        if v["key"] not in latest or v["rec"]["offset"] > latest[v["key"]]["rec"]["offset"]:
            latest[v["key"]] = v
    for days in (30, 3):
        now, logins = max(e["event_ms"] for e in valid), {}
        for e in valid:
            if e["values"]["status"].lower() == "success":
                logins[e["values"]["userId"]] = max(e["event_ms"], logins.get(e["values"]["userId"], 0))
        want = []
        for key, v in latest.items():
            last = logins.get(key.decode())
            if not v["deleted"] and (last is None or last <= now - days * model.DAY_MS):
                b = v["values"]
                want.append((key.decode(), b["tenantId"], b["name"], b["lastName"], v["rec"]["timestamp"].replace(tzinfo=None), stamp(last)))
        assert want and rows(security.dormant_users(spark, odd, days=days)) == ordered(want)


def us(ts):
    return round((ts - dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo and UTC)) / dt.timedelta(microseconds=1))


def test_report_request_latency(spark, odd, valid):
    saves = sorted((us(s["saved_at"]), s["topic"], s["partition"], s["offset"]) for s in model.read(odd, "saved_positions"))
    accepted, want, highest, at = [e for e in valid if not e["late"]], [], Counter(), 0
    for r in sorted(model.read(odd, "report_requests"), key=lambda r: us(r["asked_at"])):
        asked = us(r["asked_at"])
        while at < len(saves) and saves[at][0] <= asked:
            highest[saves[at][1:3]] = max(highest.get(saves[at][1:3], -1), saves[at][3])
            at += 1
        if r["tenant"] is None or r["days"] is None:
            continue
        seen = [e for e in accepted if e["event_ms"] * 1000 <= asked and e["rec"]["offset"] <= highest.get((e["rec"]["topic"], e["rec"]["partition"]), -1)]
        pairs = []
        for events in (seen, [e for e in seen if e["values"]["tenantId"] == r["tenant"]]):
            newest = max((e["event_ms"] for e in events), default=None)
            pairs += [stamp(newest), None if newest is None else asked // 1000 - newest]
        want.append((r["request_id"], *pairs))
    assert want and rows(positions.report_request_latency(spark, odd)) == ordered(want)


def test_kept_rows_are_computed_before_their_first_use(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows_of = spark.range(50)
    kept = keep(rows_of.mapInArrow(counted, rows_of.schema))
    assert read.value == 50
    assert kept.unionByName(kept).count() == 100 and read.value == 50


def test_request_latency_computes_accepted_events_once(spark, odd, valid, monkeypatch):
    read, accepted = spark.sparkContext.accumulator(0), AuthInputs.accepted

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def watched(self, columns):
        events = accepted(self, columns)
        return events.mapInArrow(counted, events.schema)

    monkeypatch.setattr(AuthInputs, "accepted", watched)
    assert positions.report_request_latency(spark, odd).collect()
    assert read.value == sum(not e["late"] for e in valid)


def test_request_latency_of_repeated_and_incomplete_requests(spark, odd, tmp_path):
    for name in ("auth_records", "schema_versions", "saved_positions"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), tmp_path)
    known = {r["request_id"]: r for r in positions.report_request_latency(spark, odd).collect()}
    requests = spark.read.parquet(os.path.join(odd, "report_requests.parquet"))
    none = requests.where("tenant is not null and days is not null").limit(1)
    # Made up for this test: every request comes twice, one has no time and one was asked before anything was saved.
    early = none.selectExpr("-1L as request_id", "tenant", "days", "timestamp'1999-01-01' as asked_at")
    untimed = none.selectExpr("-2L as request_id", "tenant", "days", "cast(null as timestamp) as asked_at")
    kept = ["request_id", "tenant", "days", "asked_at"]
    requests.select(kept).unionByName(requests.select(kept)).unionByName(early).unionByName(untimed).write.parquet(str(tmp_path / "report_requests.parquet"))
    empty = [(i, None, None, None, None) for i in (-1, -2)]
    assert rows(positions.report_request_latency(spark, str(tmp_path))) == ordered([tuple(r) for r in known.values()] * 2 + empty)


@pytest.mark.parametrize("rows_per_block", [500, 2_000_000])
def test_counted_once_audit(spark, odd, valid, rows_per_block):
    last, ranges = {}, defaultdict(list)
    for s in sorted(model.read(odd, "saved_positions"), key=lambda s: (us(s["saved_at"]), s["save_id"])):
        place = (s["topic"], s["partition"])
        if s["offset"] > last.get(place, -1):
            ranges[place].append((last.get(place, -1), s["offset"]))
        last[place] = s["offset"]
    days = defaultdict(list)
    for e in valid:
        r = e["rec"]
        reads = sum(a < r["offset"] <= b for a, b in ranges[r["topic"], r["partition"]])
        days[e["values"]["tenantId"], stamp(e["event_ms"]).date()].append(reads)
    want = [(*k, len(n), n.count(0), sum(x > 1 for x in n), sum(x - 1 for x in n if x > 1)) for k, n in days.items() if set(n) != {1}]
    assert want and rows(positions.counted_once_audit(spark, odd, rows_per_block)) == ordered(want)


def test_weekly_user_retention(spark, odd, valid):
    weeks = defaultdict(set)
    for e in valid:
        if e["values"]["status"].lower() == "success":
            day = stamp(e["event_ms"]).date()
            weeks[e["values"]["tenantId"], e["values"]["userId"]].add(day - dt.timedelta(days=day.weekday()))
    active = Counter((tenant, min(w), (week - min(w)).days // 7) for (tenant, _), w in weeks.items() for week in w)
    want = [(t, c, w, active[t, c, 0], n) for (t, c, w), n in active.items()]
    assert rows(counting.weekly_user_retention(spark, odd)) == ordered(want)
