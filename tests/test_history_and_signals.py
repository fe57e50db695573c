"""Complaint history, early signs and loan projections on rows made up for
the tests, against hand calculations and plain versions."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from lendwatch.operators.upsert import latest_versions
from lendwatch.plans import drivers, etl, history, portfolio, signals
from lendwatch.sources.tables import read_raw_inputs

FEED = "complaint_id long, published_at timestamp, date_received date, product string, company_response string"


def at(month, day=1):
    return datetime(2024, month, day)


def test_history_opens_a_version_for_each_change(spark):
    open_, closed = (date(2024, 1, 1), "Loan", "In progress"), (date(2024, 1, 1), "Loan", "Closed")
    rows = [(1, at(1), *open_), (1, at(2), *open_), (1, at(3), *closed), (1, at(3), *closed), (1, at(4), *open_)]
    rows += [(2, at(1), *open_), (2, at(1), *closed), (3, at(1), None, None, None), (3, at(2), None, None, None), (None, at(1), *open_)]
    got = history.complaint_history(spark.createDataFrame(rows, FEED).repartition(4)).collect()
    assert sorted((r["complaint_id"], r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["company_response"]) for r in got) == [
        (1, 1, at(1), at(3), False, "In progress"), (1, 2, at(3), at(4), False, "Closed"), (1, 3, at(4), None, True, "In progress"),
        (2, 1, at(1), None, True, "In progress"), (3, 1, at(1), None, True, None)]


def test_current_versions_of_the_history_are_the_current_table(spark, data_dir):
    feed = etl.complaints_processed(read_raw_inputs(spark, f"{data_dir}/odd").complaints)
    values = [c for c in feed.columns if c != "published_at"]
    current = history.complaint_history(feed).where("is_current").select(values)
    wanted = latest_versions(feed).select(values)
    assert current.count() == wanted.count() and current.exceptAll(wanted).isEmpty()


def test_backlog_follows_the_feed_as_it_stood(spark):
    rng, rows = random.Random(3), []
    for i in range(60):
        for _ in range(rng.randint(1, 4)):
            published = at(rng.randint(1, 9), rng.randint(1, 28))
            rows.append((i, published, rng.choice([None, date(2023, 12, rng.randint(1, 31))]), rng.choice([" Loan", "loan", "Card", None]), rng.choice(["In progress", "Closed", None])))
    rows.append((99, at(10, 5), None, "Loan", "In progress"))
    versions = history.complaint_history(spark.createDataFrame(rows, FEED))
    got = {(r["month_start"], r["product"]): tuple(r)[2:] for r in history.backlog_monthly(versions, date(2024, 10, 5)).collect()}
    kept, want = versions.collect(), defaultdict(lambda: [0, 0, 0, []])
    open_before = set()
    for month in range(1, 10):
        end = at(month + 1)
        valid = {r["complaint_id"]: r for r in kept if r["valid_from"] < end and (r["valid_to"] is None or r["valid_to"] >= end)}
        open_now = {i for i, r in valid.items() if r["company_response"] == "In progress"}
        for i in open_now | open_before:
            row = want[date(2024, month, 1), (valid[i]["product"] or "unknown").strip().lower()]
            row[0] += i in open_now
            row[1] += i in open_now - open_before
            row[2] += i in open_before - open_now
            if i in open_now and valid[i]["date_received"]:
                row[3].append((end.date() - valid[i]["date_received"]).days - 1)
        open_before = open_now
    middle = lambda x: None if not x else (sorted(x)[(len(x) - 1) // 2] + sorted(x)[len(x) // 2]) / 2
    assert got == {k: (a, b, c, middle(ages)) for k, (a, b, c, ages) in want.items()}


def test_runoff_equals_paying_month_by_month(spark):
    loans = [("Low", 1000.0, 12.0, 100.0), ("Low", 500.0, 0.0, 100.0), ("High", 12000.0, 24.5, 331.7), ("High", 50.0, 9.9, 400.0)]
    unpaid = [("Low", 1000.0, 12.0, 10.0), ("Low", 70.0, None, 5.0), ("High", 30.0, 5.0, None)]
    rows = loans + unpaid + [("Low", 0.0, 5.0, 10.0), ("Low", None, 5.0, 10.0)]
    plan, left_out = portfolio.runoff_projection(spark.createDataFrame(rows, "risk_band string, balance double, interest_rate double, installment double"))
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for band, balance, rate, installment in loans:
        month = 0
        while balance > 1e-9:
            month += 1
            interest = balance * rate / 1200
            payment = min(installment, balance + interest)
            balance -= payment - interest
            want[month, band] = [x + y for x, y in zip(want[month, band], (1, interest, payment - interest, balance))]
    got = {(r["months_ahead"], r["risk_band"]): tuple(r)[2:] for r in plan.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key
    assert tuple(left_out.first()) == (3, 1100.0)


def plain_divergence(one, other):
    p, q = ([(side[g] + 0.5) for g in one.keys() | other.keys()] for side in (one, other))
    return sum((a / sum(p) - b / sum(q)) * math.log(a / sum(p) / (b / sum(q))) for a, b in zip(p, q)), len(p)


def plain_edges(values, parts):
    values = sorted(v for v in values if v is not None)
    places = [i / parts * (len(values) - 1) for i in range(1, parts)] if values else []
    return [values[int(x)] + (x - int(x)) * (values[min(int(x) + 1, len(values) - 1)] - values[int(x)]) for x in places]


def groups(values, edges):
    return Counter(None if v is None else v if isinstance(v, str) else sum(e < v for e in edges) for v in values)


def some_loans(spark, statuses):
    rng = random.Random(9)
    numeric = {"interest_rate", "debt_to_income", "loan_amount", *drivers.RISK_DRIVERS["behaviour"], *drivers.RISK_DRIVERS["macro"]}
    names = sorted({*sum(drivers.RISK_DRIVERS.values(), ()), *drivers.DRIFT_TRAITS})
    value = lambda c: None if rng.random() < 0.1 else rng.choice([1.0, 2.0, 2.0, 3.5, 7.25, 9.0]) if c in numeric else rng.choice("abc")
    rows = [(rng.choice(statuses), rng.choice([None, date(2019, 5, 1), date(2020, 1, 1), date(2020, 7, 1), date(2022, 1, 1)]), *(value(c) for c in names)) for _ in range(300)]
    kinds = ", ".join(f"{c} {'double' if c in numeric else 'string'}" for c in names)
    return ["loan_status", "issue_month_start", *names], rows, spark.createDataFrame(rows, f"loan_status string, issue_month_start date, {kinds}")


def test_information_value_of_every_driver(spark):
    names, rows, df = some_loans(spark, ["Charged Off", "Fully Paid", "Current"])
    got = {r["driver"]: r for r in drivers.risk_driver_ranking(df).collect()}
    want = {}
    for family, members in drivers.RISK_DRIVERS.items():
        for driver in members:
            side = lambda status: [r[names.index(driver)] for r in rows if r[0] == status]
            bad, good = side("Charged Off"), side("Fully Paid")
            edges = [] if any(isinstance(v, str) for v in bad) else plain_edges(bad + good, 5)
            want[driver] = plain_divergence(groups(good, edges), groups(bad, edges))
            assert got[driver]["family"] == family and got[driver]["groups"] == want[driver][1]
            assert got[driver]["information_value"] == pytest.approx(want[driver][0])
    assert [d for d, _ in sorted(got.items(), key=lambda x: x[1]["driver_rank"])] == sorted(want, key=lambda d: (-want[d][0], d))


def test_drift_compares_neighbouring_years(spark):
    names, rows, df = some_loans(spark, ["Current"])
    got = {(r["year"], r["trait"]): r for r in drivers.portfolio_drift(df).collect()}
    assert got.keys() == {(2020, t) for t in drivers.DRIFT_TRAITS}
    for (year, trait), r in got.items():
        side = lambda y: [row[names.index(trait)] for row in rows if row[1] and row[1].year == y]
        edges = [] if any(isinstance(v, str) for v in side(2019)) else plain_edges(side(2019), 10)
        value, n = plain_divergence(groups(side(2020), edges), groups(side(2019), edges))
        assert (r["loans"], r["previous_loans"], r["groups"]) == (len(side(2020)), len(side(2019)), n)
        assert r["stability_index"] == pytest.approx(value)


def test_lead_lag_finds_a_delayed_echo(spark):
    changes = [3, -2, 5, 1, -4, 2, 6, -1, 0, 4, -3, 2, 1, 5, -2, 3]
    level = [10 + sum(changes[:i]) for i in range(len(changes) + 1)]
    month = lambda i: date(2020 + i // 12, i % 12 + 1, 1)
    counts = [(month(i), " Loan" if i % 2 else "loan", n) for i, n in enumerate(level)] + [(month(2), "Rare", 7)]
    risk = [(month(i + 2), float(n), 0.5) for i, n in enumerate(level) if i != 9] + [(None, 1.0, 1.0)]
    by_product = spark.createDataFrame(counts, "month_start date, product string, complaints_count long")
    view = spark.createDataFrame(risk, "month_start date, high_risk_exposure_pct double, behavioral_risk_rate double")
    got = {tuple(r)[:3]: (r["months"], r["pearson_r"]) for r in signals.complaint_risk_lead_lag(by_product, view, date(2021, 6, 3)).collect()}
    assert len(got) == 2 * 2 * 13
    n, r = got["loan", "high_risk_exposure_pct", 2]
    assert n == 14 and r == pytest.approx(1.0)
    assert got["loan", "behavioral_risk_rate", 2] == (14, None)
    assert got["rare", "high_risk_exposure_pct", 12][0] == 6


def test_emerging_terms_match_plain_version(spark):
    rng, rows = random.Random(6), []
    for i in range(900):
        month = rng.randint(0, 17)
        words = [w for w, chance in (("The", 0.9), ("fee", 0.02 * month), ("new", 0.3 if month > 14 else 0), ("XXXX", 0.5), ("é", 0.1)) if rng.random() < chance]
        rows.append((i, date(2020 + month // 12, month % 12 + 1, rng.randint(1, 28)) if rng.random() < 0.98 else None, " ".join(words * 2) if rng.random() < 0.95 else None))
    got = {(r["month_start"], r["term"]): tuple(r)[2:] for r in signals.emerging_terms(spark.createDataFrame(rows, "complaint_id long, date_received date, complaint_narrative string")).collect()}
    total, seen = Counter(), Counter()
    index = lambda d: d.year * 12 + d.month
    for _, day, text in rows:
        if day and text is not None:
            total[index(day)] += 1
            seen.update((index(day), w) for w in {w.lower() for w in text.split()} - {"xxxx"})
    want = {}
    for (month, word), n in seen.items():
        earlier = range(month - 12, month)
        e, before = sum(seen[m, word] for m in earlier), sum(total[m] for m in earlier)
        if month >= min(total) + 12 and n >= 5 and 100 * n >= total[month] and n * before >= 2 * e * total[month]:
            want[date((month - 1) // 12, (month - 1) % 12 + 1, 1), word] = (n, n / total[month], e / before)
    assert got == want and any(word == "new" for _, word in want)
