"""Account status, payer turnaround and provider search on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from claimflow.operators import accounts, provider_search


def test_a_busy_account_is_matched_by_day(spark):
    """Thousands of notices and payments of one account meet as one row per day and payer."""
    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    notices = [(1, "A", f" acme  {'Mutual' if i % 2 else 'MUTUAL'} ", str(i), i, None, "835-B13", "payment of $10.00 x",
                start + dt.timedelta(days=i % 100), None) for i in range(3000)]
    responses = spark.createDataFrame(notices + notices[:50], "cust_id long, pat_acct string, insurance_name string, "
                                      "claim_num string, pm_sk long, charges decimal(18,2), code string, note string, "
                                      "created_at timestamp, response_from string")
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(0, 90, 3)]
    payments = spark.createDataFrame([(1, "A", 5, d, False) for d in days for _ in range(100)] +
                                     [(1, "A", 5, dt.date(2027, 1, 1), True), (1, "A", -5, dt.date(2027, 1, 1), False)],
                                     "cust_id long, pat_acct string, trans_amt int, trans_date date, duplicate_payment boolean")
    waits = sorted(min((d - n).days for d in days if d > n)
                   for n in (dt.date(2026, 1, 1) + dt.timedelta(days=i % 100) for i in range(3000)) if n < days[-1])
    middle = (waits[(len(waits) - 1) // 2] + waits[len(waits) // 2]) / 2
    [row] = accounts.payer_turnaround(responses, payments).collect()
    assert tuple(row) == ("ACME MUTUAL", 3000, len(waits), middle, 10 * (3000 - len(waits)))


def words(name: str) -> set[str]:
    return set(re.findall(r"[^\W_]+(?:&[^\W_]*)*|&+[^\W_]*", name.upper()))


def test_provider_search_equals_comparing_all_names(spark):
    rng = random.Random(3)
    vocabulary = ["HOSPITAL"] * 8 + ["CENTER"] * 5 + ["ST", "MARY", "Élan", "OAK", "LAKE", "A&B", "PINE", "HILL", "NORTH", "7"]

    def name() -> str:
        return rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(1, 6)))

    registry = [(f"{i:010d}", rng.choice([name(), None]), rng.choice([None, [], [name(), None], [name(), name()]]))
                for i in range(150)]
    facilities = [f"{rng.choice(['', 'ab_', 'abcd_'])}{name()}" for _ in range(120)] + ["...", "vx_", " ", None]
    pending = [(i, json.dumps({"facility": f, "facility_npi": rng.choice(["", " ", None])})) for i, f in enumerate(facilities)]
    pending += [(900, '{"facility": "OAK HOSPITAL", "facility_npi": "1"}'), (901, '{"facility": "OAK HOSPITAL"}')]
    claims = spark.createDataFrame(pending, "id long, content string")
    providers = spark.createDataFrame(registry, "npi string, organization_name string, other_names array<string>")
    for least in (0.5, 0.75, 1.0):
        want = {}
        for i, content in pending:
            doc = json.loads(content)
            if not (doc["facility"] or "").strip() or (doc.get("facility_npi") or "").strip():
                continue
            mine = words(re.sub("^[^_]{0,3}_", "", doc["facility"]))
            scores = {npi: max((len(mine & words(n)) / len(mine | words(n)) for n in [legal, *(others or [])]
                                if n and mine), default=0) for npi, legal, others in registry}
            top = max(scores.values())
            npis = sorted(n for n, s in scores.items() if s == top) if top >= least else []
            want[i] = (npis[0] if len(npis) == 1 else None, npis, top if npis else None)
        got = provider_search.find_facility_npi(claims, providers, least).collect()
        assert {r.id: tuple(r[1:]) for r in got} == want and len(got) == len(want)
