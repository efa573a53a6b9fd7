"""Payer responses, payments, remittance notes and diagnoses on hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimflow.operators import diagnoses

RESP = ("cust_id long, pat_acct string, insurance_name string, claim_num string, pm_sk long, "
        "charges decimal(18,2), code string, note string, created_at timestamp, response_from string")
T1 = dt.datetime(2026, 3, 1, 10, 0, 0)
T2 = dt.datetime(2026, 3, 5, 10, 0, 0)


def resp(spark, rows):
    full = [(r.get("cust", 1), r.get("acct", "A"), r.get("ins", "PAYER"), r.get("claim", "C1"),
             r.get("pm_sk", 10), r.get("charges", Decimal("100.00")), r["code"], r.get("note"),
             r.get("at", T1), r.get("sender")) for r in rows]
    return spark.createDataFrame(full, RESP)


def test_describe_codes_and_unmatched(spark):
    recs = spark.createDataFrame(
        [(1, 5, "837P", "PB", '{"diagnoses": "M54.2, M54.2,ZZZ"}'),
         (2, 5, "837P", "W", '{"diagnoses": "ZZZ"}'),
         (3, 5, "837P", "PB", '{"diagnoses": "M54.2", "dx_code_desc": null}'),
         (4, 5, "837P", "PB", '{"diagnoses": "M54.2", "dx_code_desc": ""}'),
         (5, 5, "837I", "PB", '{"diagnoses": "M54.2"}'),
         (6, 5, "837P", "PB", '{"other": 1}'),
         (7, 5, "837P", "B", '{"diagnoses": "M54.2"}')],
        "pm_sk long, cust_id long, claim_type string, status string, content string")
    icd = spark.createDataFrame([("M542", "Patient's back"), ("M542", None)], "code string, info string")
    sel = diagnoses.claims_missing_description(recs)
    assert sorted(r["pm_sk"] for r in sel.collect()) == [1, 2, 6]
    desc = {r["pm_sk"]: r for r in diagnoses.describe_codes(sel, icd).collect()}
    assert desc[1]["dx_code_desc"] == "M542|@M542|PATIENTS BACK" and desc[1]["matched"]
    assert desc[2]["dx_code_desc"] is None and not desc[2]["matched"]
    un = {r["pm_sk"]: (r["codes"], r["line"]) for r in
          diagnoses.unmatched_diagnoses(sel, diagnoses.describe_codes(sel, icd)).collect()}
    assert un == {2: ("ZZZ", "2: ZZZ"), 6: ("", "6: ")}
    snap = {r["pm_sk"]: r["content"] for r in diagnoses.backfilled_records(recs, diagnoses.describe_codes(sel, icd)).collect()}
    assert snap[1] == '{"diagnoses": "M54.2, M54.2,ZZZ", "dx_code_desc":"M542|@M542|PATIENTS BACK"}'
    assert snap[2] == '{"diagnoses": "ZZZ"}'
