"""Patient jobs against pair-by-pair Python over small random claims made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from claimscope.operators import patients

D = dt.date(2015, 1, 1)
SCHEMA = ("claim_type string, claimid string, provider string, beneid string, claim_start date, admit_dt date, "
          "discharge_dt date, reimb_amt decimal(12,2)")


def made_up_claims(n=300):
    rng = random.Random(5)
    rows = []
    for k in range(n):
        who = rng.choice(["B1", "B2", "B3", "B4", None, "na"])
        start = D + dt.timedelta(days=rng.randrange(60))
        provider = rng.choice(["P1", "P2", None])
        amount = rng.choice([None, Decimal("10.50"), Decimal("99.00")])
        if rng.random() < 0.4:
            end = rng.choice([None] + [start + dt.timedelta(days=d) for d in (-1, 0, 0, 1, 2, 5)])
            rows.append(("IP", f"C{k}", provider, who, start, start, end, amount))
        else:
            rows.append(("OP", f"C{k}", provider, who, rng.choice([start, start, start, None]), None, None, amount))
    return rows


def stays_of(rows):
    return [r for r in rows if r[0] == "IP" and r[6] and r[6] >= r[5] and r[3] not in (None, "na")]


def test_conflicts_match_comparing_every_pair(spark):
    rows = made_up_claims()
    died = {"B1": D + dt.timedelta(days=30), "B2": None}
    benes = spark.createDataFrame(list(died.items()), "beneid string, dod date")
    want = {}
    stays = stays_of(rows)
    for r in rows:
        if r[3] in (None, "na"):
            continue
        dead = bool(died.get(r[3]) and r[4] and r[4] > died[r[3]])
        overlap = sum(o[1] != r[1] and o[3] == r[3] and o[5] < r[6] and r[5] < o[6] for o in stays) if r in stays else 0
        around = sum(o[3] == r[3] and o[5] < r[4] < o[6] for o in stays) if r[0] == "OP" and r[4] else 0
        if dead or overlap or around:
            want[r[1]] = (r[2], dead, overlap, around)
    got = {r[0]: tuple(r[1:]) for r in patients.claim_conflicts(spark.createDataFrame(rows, SCHEMA), benes).collect()}
    assert got == want and any(v[2] for v in want.values()) and any(v[3] for v in want.values())


def test_episodes_match_merging_stays_one_by_one(spark):
    rows = made_up_claims(60)
    want = []
    for who in ("B1", "B2", "B3", "B4"):
        merged = []
        for s in sorted((r for r in stays_of(rows) if r[3] == who), key=lambda r: r[5]):
            if merged and s[5] <= max(x[6] for x in merged[-1]):
                merged[-1].append(s)
            else:
                merged.append([s])
        last = None
        for group in merged:
            start, end = group[0][5], max(x[6] for x in group)
            amounts = [x[7] for x in group if x[7] is not None]
            want.append((who, start, end, len(group), len({x[2] for x in group} - {None}), sum(amounts) if amounts else None, (start - last).days if last else None))
            last = end
    got = [tuple(r) for r in patients.hospital_episodes(spark.createDataFrame(rows, SCHEMA)).orderBy("beneid", "episode_start").collect()]
    assert got == want


def test_patient_mix_counts_a_patient_once_and_leap_birthdays_in_march(spark):
    claims = [("P1", "B1", dt.date(2015, 2, 28)), ("P1", "B1", dt.date(2015, 3, 1)), ("P1", "B2", None), ("P1", "B9", D), (None, "B2", dt.date(1949, 1, 1))]
    fact = spark.createDataFrame(claims, "provider string, beneid string, claim_start date")
    chronic = ", ".join(f"{c} int" for c in patients.CHRONIC_NAMES)
    benes = spark.createDataFrame(
        [("B1", dt.date(1940, 2, 29), 12, None, *[0] * 3, *[1] * 7, None), ("B2", dt.date(1950, 1, 1), 6, None, *[1] * 11)],
        f"beneid string, dob date, months_part_a int, months_part_b int, {chronic}",
    )
    got = {r[0]: tuple(r[1:]) for r in patients.provider_patient_mix(fact, patients.beneficiary_profile(benes)).collect()}
    assert got == {"P1": (4, 2, 74.5, 1.5, 9.0, None), None: (1, 1, None, 0.0, 6.0, None)}
