"""Queries without DuckDB SQL against plain-Python versions of their rules,
over every relevant row of the test tables."""

from __future__ import annotations

import re
import string

from claimflow.functions.documents import field, parse_doc
from claimflow.operators import addresses, charges, facility, repairs, worklist, worklog
from claimflow.plans import repair
from claimflow.sources.tables import Tables

PUNCT = re.compile("[" + re.escape(string.punctuation.replace("&", "")) + "]")


def collapse(s: str) -> str:
    return " ".join(s.split())


def cut_at(s: str, stops) -> str:
    words = s.split(" ") if s else []
    for i, w in enumerate(words):
        if w in stops:
            return " ".join(words[:i])
    return s


def py_resolve(facility_text: str | None, legal: str | None, other: str | None) -> str | None:
    if legal is None:
        return None
    incoming = " ".join(p for p in (facility_text or "").split("_") if len(p) > 3).upper()

    def base(name):
        if name is None:
            return None
        s = cut_at(collapse(PUNCT.sub(" ", name)), facility.LEGAL_FORMS)
        for p in facility.GENERIC_PHRASES:
            s = s.replace(p + "S", "").replace(p, "")
        return collapse(s)

    def score(b):
        ws = b.split()
        return 1 if not ws else sum(1 for w in ws if w in incoming)

    lb, ob = base(legal), base(other)
    chosen = ob if ob and score(ob) > score(lb) else lb
    best = ""
    for p in facility.GENERIC_PHRASES:
        if p in incoming and len(p) > len(best):
            best = p
    return (chosen + " " + best).strip()


def test_resolve_facility_name_matches_rules(spark, data_root):
    for scale in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_root}/{scale}"
        wl = repair.staged_worklist(spark, root)
        names = facility.provider_names(wl, Tables(spark, root).provider_registry)
        inputs = names.join(wl.select("id", field("doc", "facility").alias("facility")), "id").collect()
        got = {r["id"]: r["resolved_name"] for r in
               facility.resolve_facility_name(wl, Tables(spark, root).provider_registry).collect()}
        want = {r["id"]: py_resolve(r["facility"], r["legal_name"], r["other_name"]) for r in inputs}
        assert got == want, scale


def test_every_pending_document_parses(spark, data_root):
    for scale in ("sf0.01", "odd"):
        pending = Tables(spark, f"{data_root}/{scale}").pending_bills
        assert pending.where(parse_doc("content").isNull()).count() == 0, scale


def py_placement_fields(lines):
    """Long-form fields of placement files parsed with Python's csv module."""
    import csv
    from collections import Counter, defaultdict

    files = defaultdict(dict)
    for r in lines:
        files[r["file_name"]][r["line_no"]] = r["line"]
    out = {}
    for fname, by_no in files.items():
        header = by_no[1].strip().replace(" ", "").replace('"', "").upper()
        counts = Counter(ch for ch in header if not re.match(r"\w", ch))
        first = {}
        for i, ch in enumerate(header):
            first.setdefault(ch, i)
        delim = max(counts, key=lambda ch: (counts[ch], -first[ch])) if counts else "|"
        names = header.split(delim)
        for no, line in by_no.items():
            if no == 1:
                continue
            values = next(csv.reader([line], delimiter=delim, quotechar='"', doublequote=True))
            row = {}
            for i, n in enumerate(names):
                row[n] = values[i] if i < len(values) else ""
            for n, v in row.items():
                if v != "":
                    out[(fname, no, n)] = v
    return out


def test_crosswalk_outcomes_and_patches_match_rules(spark, data_root):
    import json

    from claimflow.operators import patches

    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        t = Tables(spark, root)
        wl = repair.staged_worklist(spark, root)
        docs = {r["id"]: r["content"] for r in wl.select("id", "content").collect()}
        resolved = facility.resolve_facility_name(wl, t.provider_registry)
        city = addresses.repair_city_state(wl, t.address_directory)
        chg, zips = charges.reconcile_charges(wl), worklist.trim_patient_zip(wl)
        repaired = repair.repaired_claims(spark, root).cache()
        res = {r["id"]: r["resolved_name"] for r in resolved.collect()}

        # crosswalk: blank names filled from the resolved bill with the smallest id
        cw = facility.facility_worklist(wl).collect()
        filled = {(r["cust_id"], r["incoming_name"], r["facility_npi"]): r["resolved_name"]
                  for r in repair.fill_facility_crosswalk(spark, root).collect()}
        for r in cw:
            cands = sorted(i for i, name in res.items() if name is not None
                           and json.loads(docs[i]).get("facility") == r["incoming_name"]
                           and json.loads(docs[i]).get("facility_npi") == r["facility_npi"])
            want = res[cands[0]] if cands else ""
            assert filled[(r["cust_id"], r["incoming_name"], r["facility_npi"])] == want, scale

        # outcome counts per repair
        counts = {r["repair"]: (r["candidates"], r["changed"], r["remaining"])
                  for r in repairs.outcome_counts(repaired).collect()}

        def tally(pairs):
            pairs = list(pairs)
            changed = sum(1 for _, c in pairs if c)
            return (len(pairs), changed, len(pairs) - changed)
        want = {
            "facility": tally((i, n is not None and n != json.loads(docs[i]).get("facility")) for i, n in res.items()),
            "city": tally((r["id"], r["outcome"] == "repaired") for r in city.collect()),
            "charges": tally((r["id"], r["outcome"] in ("repaired", "rejected")) for r in chg.collect()),
            "zip": tally((r["id"], bool(r["changed"])) for r in zips.collect()),
        }
        assert counts == want, scale

        # patches: highest step per key wins, merged over the stored document
        p = repairs.repair_patches(repaired).collect()
        merged = {r["id"]: (r["content"], r["changed"]) for r in
                  patches.apply_content_patches(wl.select("id", "content"), spark.createDataFrame(
                      p, patches.PATCH_SCHEMA)).collect()}
        by_id = {}
        for r in sorted(p, key=lambda r: r["step"]):
            by_id.setdefault(r["id"], {})[r["key"]] = r["value"]
        for i, text in docs.items():
            doc = {k: (None if v is None else (json.dumps(v) if isinstance(v, (list, dict)) else
                                               ("true" if v is True else "false" if v is False else str(v))))
                   for k, v in json.loads(text).items()}
            patch = by_id.get(i, {})
            changed = any(k not in doc or doc[k] != v for k, v in patch.items())
            assert merged[i] == ({**doc, **patch}, changed), (scale, i)
        assert {r["id"]: (r["content"], r["changed"]) for r in repair.repair_pending(spark, root).collect()} == merged
