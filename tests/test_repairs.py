"""Held-claim staging and repairs on small hand-made tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from claimflow.operators import addresses, charges, facility, patches, worklist

PENDING = ("id long, is_exception_corrected boolean, created_at timestamp, cust_id long, pat_acct string, "
           "gross_charges decimal(18,2), notes string, processed boolean, processed_at timestamp, content string")
AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)


def doc(**kw) -> str:
    base = {"patient_addr1": "100 MAIN ST", "patient_addr2": "", "patient_city": "SPRINGFIELD",
            "patient_state": "IL", "patient_zip": "62701", "holding_info": "", "claim_type": "837P"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def pending(spark, rows):
    full = []
    for r in rows:
        d = {"created": AS_OF - dt.timedelta(days=1), "cust": 1, "acct": "A", "gross": None, "notes": None,
             "processed": False, **r}
        full.append((d["id"], None, d["created"], d["cust"], d["acct"], d["gross"], d["notes"],
                     d["processed"], None, d["content"]))
    return spark.createDataFrame(full, PENDING)


def test_worklist_filters(spark):
    rows = [
        {"id": 1, "content": doc()},
        {"id": 2, "content": doc(), "processed": None},                       # NULL processed drops
        {"id": 3, "content": doc(), "created": AS_OF - dt.timedelta(days=30)},  # 30 days: too old
        {"id": 4, "content": doc(), "created": AS_OF + dt.timedelta(days=3)},   # future passes
        {"id": 5, "content": doc(patient_state="PR")},
        {"id": 6, "content": doc(patient_zip="6270")},
        {"id": 7, "content": doc(patient_zip="62701-1234")},
        {"id": 8, "content": doc(patient_zip=...)},
        {"id": 9, "content": doc(), "acct": "SETTLED"},
        {"id": 10, "content": doc(), "acct": None},                            # NULL key never settles
        {"id": 11, "content": doc(), "notes": "call BotNote re city"},
    ]
    settled = spark.createDataFrame([(1, "SETTLED"), (1, None)], "cust_id long, pat_acct string")
    customers = spark.createDataFrame([(1, 10, "ACME")], "cust_id long, master_id long, cust_name string")
    wl = worklist.open_pending_worklist(pending(spark, rows), settled, customers, as_of=AS_OF)
    got = {r["id"]: r for r in wl.collect()}
    assert sorted(got) == [1, 4, 7, 10, 11]
    assert got[11]["notes"] is None and got[1]["cust_name"] == "ACME"


def test_issue_flags_and_sole_issue(spark):
    rows = [{"id": 1, "content": doc(holding_info="bad city name: X;")},
            {"id": 2, "content": doc(holding_info="bad city name: X; facility name is bad")},
            {"id": 3, "content": doc(holding_info="Facility Name missing")},
            {"id": 4, "content": doc(holding_info="total charges 5 <> sum of charges 4")}]
    flags = {r["id"]: r for r in worklist.hold_issue_flags(pending(spark, rows)).collect()}
    assert flags[1]["city_issue"] and flags[1]["sole_issue"]
    assert flags[2]["facility_issue"] and not flags[2]["sole_issue"]
    assert not flags[3]["facility_issue"]
    assert flags[4]["charges_issue"] and flags[4]["sole_issue"]


def test_reconcile_charges_tolerance_and_no_lines(spark):
    info = "total charges X <> sum of charges Y"
    lines = {"LX01_charge": "60.00", "LX02_charge": "40.00"}
    rows = [{"id": i, "content": doc(holding_info=info, total_charges=t, **lines)}
            for i, t in enumerate(["0", "150", "200", "200.01"], start=1)]
    rows.append({"id": 5, "content": doc(holding_info=info, total_charges="10")})
    rows.append({"id": 6, "content": doc(holding_info=info, **lines)})
    out = {r["id"]: r for r in charges.reconcile_charges(pending(spark, rows)).collect()}
    assert [out[i]["outcome"] for i in range(1, 7)] == \
        ["repaired", "repaired", "repaired", "rejected", "no_lines", "no_total"]
    assert out[1]["new_total"] == Decimal("100.00") and out[1]["reject_flag"] == "N"
    assert out[4]["reject_flag"] == "Y" and out[4]["reject_info"] == info
    reconciled = charges.reconcile_charges(pending(spark, rows))
    p = reconciled.select("id", F.explode(charges.charge_entries(F.struct("*"))).alias("e")).collect()
    keys = {(r["id"], r["e"]["key"]): r["e"]["value"] for r in p}
    assert keys[(1, "total_charges")] == "100.00" and keys[(4, "holding_info")] == ""


def directory(spark, rows):
    return spark.createDataFrame(rows, "street string, unit string, city string, state string, "
                                       "zip5 string, zip4 string")


def test_standardize_tiers_and_ambiguity(spark):
    d = directory(spark, [
        ("100 MAIN ST", None, "SPRINGFIELD", "IL", "62701", "1111"),
        ("100 MAIN ST", None, "SPRINGFIELD", "IL", "62701", "1111"),   # exact repeat is one row
        ("200 OAK AVE", None, "RIVERTON", "IL", "62702", None),
        ("300 ELM RD", None, "LAKETON", "IL", "62703", "3333"),
        ("300 ELM RD", None, "LAKETON", "IL", "62799", "3333"),        # two ZIPs: ambiguous
        ("400 PINE DR", None, "HILL", "IL", "62704", "4444")])
    rows = [{"id": 1, "content": doc()},
            {"id": 2, "content": doc(patient_addr1="200 Oak-Ave", patient_city="WRONG", patient_zip="62702")},
            {"id": 3, "content": doc(patient_addr1="400 PINE DR APT 9", patient_city="Hill", patient_zip="00000")},
            {"id": 4, "content": doc(patient_addr1="300 ELM RD", patient_city="LAKETON", patient_zip="00000")}]
    got = {r["id"]: r for r in addresses.standardize_address(pending(spark, rows), d).collect()}
    assert got[1]["match_tier"] == 1 and got[1]["std_address"] == "100 MAIN ST,SPRINGFIELD,IL 627011111"
    assert got[2]["match_tier"] == 2 and got[2]["city"] == "RIVERTON" and got[2]["std_address"].endswith("62702")
    assert got[3]["match_tier"] == 3
    assert got[4]["match_tier"] is None and got[4]["std_address"] == ""


def test_repair_city_state_bypass_and_release(spark):
    d = directory(spark, [("100 MAIN ST", None, "SPRINGFIELD", "IL", "62701", None)])
    rows = [{"id": 1, "content": doc(holding_info="bad city name: X", patient_city="SPRINGFELD")},
            {"id": 2, "content": doc(holding_info="bad city name: X; other", patient_city="SPRINGFELD")},
            {"id": 3, "content": doc(holding_info="state mismatch", patient_city="OZ", patient_state="KS")},
            {"id": 4, "content": doc(holding_info="bad city name", patient_addr1="9 NOWHERE")}]
    got = {r["id"]: r for r in addresses.repair_city_state(pending(spark, rows), d, [("OZ", "KS")]).collect()}
    assert got[1]["outcome"] == "repaired" and got[1]["release"] and got[1]["new_city"] == "SPRINGFIELD"
    assert got[2]["outcome"] == "repaired" and not got[2]["release"]
    assert got[3]["outcome"] == "bypassed" and got[3]["new_city"] is None
    assert got[4]["outcome"] == "missed" and got[4]["reject_flag"] is None


def test_release_gate(spark):
    d = directory(spark, [("100 MAIN ST", None, "SPRINGFIELD", "IL", "62701", None)])
    ok = [{"id": 1, "content": doc(holding_info="bad city name: Q")}]
    got = addresses.release_city_candidates(pending(spark, ok), d).collect()
    assert got[0]["updated"] and got[0]["released"]
    mixed = ok + [{"id": 2, "content": doc(holding_info="bad city name: Q", claim_type="837I")}]
    got = addresses.release_city_candidates(pending(spark, mixed), d).collect()
    assert all(r["updated"] for r in got) and not any(r["released"] for r in got)


def test_resolve_facility_name_prefers_better_other_name(spark):
    rows = [{"id": 1, "content": doc(holding_info="facility name not on file",
                                     facility="ab_Oak Valley Medical Center", facility_npi="1234567890")},
            {"id": 2, "content": doc(holding_info="facility name not on file",
                                     facility="cd_Unknown_Place", facility_npi="0000000000")}]
    reg = spark.createDataFrame([("1234567890", "RIVERBEND HEALTH PARTNERS LLC", ["OAK VALLEY MEDICAL CENTER"])],
                                "npi string, organization_name string, other_names array<string>")
    got = {r["id"]: r["resolved_name"] for r in facility.resolve_facility_name(pending(spark, rows), reg).collect()}
    assert got == {1: "OAK VALLEY MEDICAL CENTER", 2: None}


def test_provider_override_wins(spark):
    rows = [{"id": 1, "content": doc(holding_info="facility name", facility="xx_Acme General", facility_npi="1")}]
    reg = spark.createDataFrame([("1", "ACME LEGAL", None)], "npi string, organization_name string, "
                                                             "other_names array<string>")
    rules = spark.createDataFrame([(1, "Acme", "FIRST", "9"), (2, "General", "SECOND", "8")],
                                  facility.OVERRIDE_SCHEMA)
    r = facility.provider_names(pending(spark, rows), reg, rules).first()
    assert (r["legal_name"], r["npi_used"], r["overridden"], r["other_name"]) == ("SECOND", "8", True, None)


def test_apply_patches_later_step_wins_and_idempotent(spark):
    claims = pending(spark, [{"id": 1, "content": '{"a": "1", "b": 2, "n": null}'},
                             {"id": 2, "content": '{"a": "1"}'}])
    p = spark.createDataFrame([(1, 1, "a", "X"), (1, 2, "a", "Y"), (1, 1, "c", None), (2, 1, "a", "1"),
                               (99, 1, "a", "Z")], patches.PATCH_SCHEMA)
    got = {r["id"]: r for r in patches.apply_content_patches(claims, p).collect()}
    assert got[1]["content"] == {"a": "Y", "b": "2", "n": None, "c": None} and got[1]["changed"]
    assert got[2]["content"] == {"a": "1"} and not got[2]["changed"]
    again = patches.patched_snapshot(claims, patches.apply_content_patches(claims, p))
    twice = {r["id"]: r for r in patches.apply_content_patches(again, p).collect()}
    assert twice[1]["content"] == got[1]["content"] and not twice[1]["changed"]


def test_facility_worklist_counts_before_distinct(spark):
    rows = [{"id": i, "cust": c, "content": doc(holding_info="Facility Name bad", facility=f, facility_npi="1")}
            for i, (c, f) in enumerate([(1, "a_X"), (1, "a_X"), (2, "a_X"), (1, "b_Y")], start=1)]
    rows.append({"id": 9, "cust": 1, "content": doc(holding_info="facility name", facility=...)})
    got = sorted((r["cust_id"], r["incoming_name"] or "", r["n"]) for r in
                 facility.facility_worklist(pending(spark, rows)).collect())
    assert got == [(1, "", 1), (1, "a_X", 3), (1, "b_Y", 1), (2, "a_X", 3)]


def test_hold_summary_exact_and_approx(spark):
    rows = [{"id": i, "acct": f"A{i % 7}", "content": json.dumps({"holding_flag": "Y" if i % 2 else "N"})}
            for i in range(60)]
    rows.append({"id": 100, "acct": None, "content": '{"holding_flag": null}'})
    p = pending(spark, rows)
    exact = {r["holding_flag"]: (r["records"], r["accounts"]) for r in worklist.hold_summary(p).collect()}
    approx = {r["holding_flag"]: (r["records"], r["accounts"]) for r in worklist.approx_hold_summary(p).collect()}
    assert exact == approx == {"Y": (30, 7), "N": (30, 7), None: (1, 0)}
    assert p.where(F.col("processed")).count() == 0
