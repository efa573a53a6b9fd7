"""Landed text files: claim lines, work logs, placement extracts (lines made up for the tests)."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators import claims, worklog


def landed(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


WORKLOG = [
    "1000001 | NORTHEAST COMMUNITY DEVELOPMENT FOUNDATION",
    "I1000002|100 MAIN ST APT 4,SPRINGFIELD,IL",
    "I1000003|200 OAK AVE,SPRINGFIELD,IL (to add zip 62701)",
    "1000004 : no dx_code_desc",
    "1000005: duplicate claim",
    "1000006 | SHORT NAME",
    "stray line",
    "",
    "1000001 | NORTHEAST COMMUNITY DEVELOPMENT FOUNDATION (changed to NE CMTY DEV FDN)",
]


def test_parse_and_classify_work_log(spark):
    df = landed(spark, {"worklog_0101_1.txt": WORKLOG, "other.txt": ["1000009: x"]})
    parsed = {r["line_no"]: r for r in worklog.parse_work_log(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 6, 9]
    assert parsed[2]["street"] == "100 MAIN ST APT 4" and parsed[2]["state"] == "IL"
    assert parsed[3]["annotation"] == "to add zip 62701" and parsed[3]["state"] == "IL"
    assert parsed[9]["name"] == "NORTHEAST COMMUNITY DEVELOPMENT FOUNDATION"
    rem = {r["line_no"]: (r["reason"], r["log_id"]) for r in worklog.classify_log_removals(df).collect()}
    assert rem == {2: ("no_zip", "1000002"), 4: ("no_dx_desc", "1000004"), 5: ("other", "1000005")}
    unhandled = sorted(r["line_no"] for r in worklog.unhandled_log_lines(worklog.parse_work_log(df)).collect())
    assert unhandled == [1, 2]
    latest = {(r["kind"], r["log_id"]): r["line_no"] for r in
              worklog.latest_log_line_per_id(worklog.parse_work_log(df)).collect()}
    assert latest[("name", "1000001")] == 9


def test_remove_listed_and_screen(spark):
    claims_file = [
        json.dumps({"vx_pm_sk": 1000002, "vx_date_of_loss": "20260101", "LX01_service_date": "20260101"}),
        "  " + json.dumps({"vx_pm_sk": "1000010", "vx_date_of_loss": "20260105", "LX01_service_date": "20260101",
                           "cust_id": "7", "pat_acct": "P", "service_date": "20251231"}),
        json.dumps({"vx_pm_sk": "1000011", "vx_date_of_loss": "20260101", "LX01_service_date": "20260102"}),
        json.dumps({"vx_pm_sk": "1000012", "vx_date_of_loss": "20260101"}),
        '{"vx_pm_sk": "1000013", "broken": ',
        "       " + json.dumps({"vx_pm_sk": "1000014"}),     # seven blanks: not a claim line
        "null", "[]", "",
        json.dumps({"vx_pm_sk": None, "vx_date_of_loss": "1", "LX01_service_date": "1"}),
    ]
    df = landed(spark, {"worklog_0101_1.txt": WORKLOG, "claims_20260101_1.jsonl": claims_file})
    scanned = claims.scan_claim_lines(df)
    status = {r["line_no"]: (r["status"], r["vx_pm_sk"]) for r in scanned.collect()}
    assert sorted(status) == [1, 2, 3, 4, 5, 10]
    assert status[1] == ("ok", "1000002") and status[5] == ("bad_json", None)
    ids = worklog.removal_ids(worklog.classify_log_removals(df))
    kept = sorted(r["line_no"] for r in claims.remove_listed_claims(scanned, ids).collect())
    assert kept == [2, 3, 4, 10]
    verdicts = claims.screen_verdicts(scanned, ids)
    v = {r["line_no"]: r["verdict"] for r in verdicts.collect()}
    assert v == {1: "removed", 2: "violation", 3: "kept", 4: "quarantined", 5: "quarantined", 10: "kept"}
    report = [r["report"] for r in claims.violation_lines(verdicts).collect()]
    assert report == ["7|P|vx dol 20260105 -> 20260101 LX01 dos|cust dos 20251231"]


def test_claim_digest_quarantines_missing_keys(spark):
    full = {"billing_provider_taxid": "1", "cust_id": 7, "pat_acct": "A", "claim_type": "P",
            "patient_city": "X", "total_charges": "10.00", "holding_info": "", "reject_info": "dup",
            "LX01_charge": "4.00", "LX01_non_covered_charge": "1.00", "LX02_charge": 2.5}
    partial = {k: v for k, v in full.items() if k != "patient_city"}
    df = landed(spark, {"claims_1.jsonl": [json.dumps(full), json.dumps(partial)]})
    scanned = claims.scan_claim_lines(df)
    d = claims.claim_digest(scanned).collect()
    assert len(d) == 1 and d[0]["cust_id"] == "7" and d[0]["line_sum"] == Decimal("6.50")
    assert d[0]["hold_reason"] == "dup" and d[0]["pm_sk"] == ""
    q = claims.digest_quarantine(scanned).collect()
    assert [(r["line_no"], r["reason"]) for r in q] == [(2, "missing key: patient_city")]


def placement_file(sep: str) -> list[str]:
    cols = ["PATIENT_ACCOUNT_NUMBER", "STATEMENT_FROM", "STATEMENT_THROUGH", "ATT_PRV_NM_ID_LAST_NAME",
            "BILL_TYPE", "TOTAL_CLAIM_CHARGE_AMT", "AMT_PAID", "DISHARGE_HOUR", "PRNCPL_DIAG_CD",
            "PATIENT_PHONE", "CONDITION_CODE_1", "CONDITION_CODE_2", "VAL_CD_AND_AMT_CODE_1",
            "VAL_CD_AND_AMT_VALUE_1", "PAYOR_NAME_1", "GROUP_NAME_1", "PRIOR_PAYMENTS_1",
            "PAYOR_NAME_2", "PRIOR_PAYMENTS_2", "PAYOR_NAME_3", "PRIOR_PAYMENTS_3", "EMPLOYER_NAME_3"]
    header = ' "' + sep.join(cols) + '" '
    row1 = ["A1", "01/18/2016 00:00", "", "SMITH", "0111", "000123.40", "-000.50", "14:30:59", "J06.9",
            "555999999", " 17", "", "80", "000.50", "Northgate Recovery LLC", "", "5", "", "",
            f'"B{sep}""Q"""', "-7.25", "ACME"]
    row2 = ["A1", "01/18/2016", "", "", "0111", "1", "1", "9", "", "", "", "", "", "", "", "", "", "", "",
            "", "", ""]
    row3 = ["A2", "20160201", "20160203", "", "0111", "1", "1", "9", "", "", "", "", "", "", "", "", "", "",
            "", "", "", ""]
    return [header, sep.join(row1), sep.join(row2), sep.join(row3)[:-3]]
