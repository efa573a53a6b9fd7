"""Misspelt streets on small tables made up for the tests."""

from __future__ import annotations

import json
import random
import re

from claimflow.operators.street_spelling import correct_street_spelling, similar_names


def claim(i: int, street: str, city: str = "Springfield", state: str = "IL", zip_: str = "62701-1234") -> tuple[int, str]:
    return i, json.dumps({"patient_addr1": street, "patient_city": city, "patient_state": state, "patient_zip": zip_})


def test_streets_are_found_whole_cut_and_one_letter_off(spark):
    directory = spark.createDataFrame(
        [(s, None, "SPRINGFIELD", "IL", "62701", None) for s in
         ("100 MAIN ST", "100 MAIN ST", "12 OAK AVE", "7 ELM RD", "7 ELK RD", "5 3RD ST")],
        "street string, unit string, city string, state string, zip5 string, zip4 string")
    asked = {1: ("100 main-st", "100 MAIN ST", 0), 2: ("100 MAIN ST APT 9", "100 MAIN ST", 0),
             3: ("100 MAINE ST", "100 MAIN ST", 1), 4: ("12 OK AVE UNIT 4", "12 OAK AVE", 1),
             5: ("7 ELF RD", None, None),            # two streets are one letter away
             6: ("101 MAIN ST", None, None), 7: ("5 4RD ST", None, None),  # digits are never corrected
             8: ("100 MIAN ST", None, None), 9: ("-", None, None)}
    rows = [claim(i, a[0]) for i, a in asked.items()]
    rows += [claim(20, "100 MAINN ST", city="ELSEWHERE"), claim(21, "100 MAINN ST", city="ELSEWHERE", zip_="1"), claim(22, " ")]
    got = {r["id"]: (r["new_street"], r["letters_off"])
           for r in correct_street_spelling(spark.createDataFrame(rows, "id long, content string"), directory).collect()}
    assert got == {**{i: a[1:] for i, a in asked.items()}, 20: ("100 MAIN ST", 1), 21: (None, None)}


def one_letter_off(a: str, b: str) -> bool:
    """Whether adding, dropping or replacing one character, not a digit, turns ``a`` into ``b``."""
    drops = [{s[:i] + s[i + 1:] for i in range(len(s)) if not s[i].isdigit()} for s in (a, b)]
    swaps = len(a) == len(b) and [x + y for x, y in zip(a, b) if x != y]
    return a in drops[1] or b in drops[0] or (bool(swaps) and len(swaps) == 1 and not re.search(r"\d", swaps[0]))


def test_similar_names_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = sorted({" " + "".join(rng.choices("AB1 ", k=rng.randint(1, 5))).strip() for _ in range(300)})
    rows = spark.createDataFrame([("p", n) for n in names] + [("q", names[0])], "place string, name string")
    got = {(r["name"], r["other"]) for r in similar_names(rows, rows).where("place = 'p'").collect()}
    assert got == {(a, b) for a in names for b in names if one_letter_off(a, b)}


def test_spellings_of_a_small_file_are_not_broadcast(spark, scratch):
    spark.createDataFrame([("p", " MAIN ST"), ("p", " MAINE ST")], "place string, name string").write.parquet(f"{scratch}/names")
    names = spark.read.parquet(f"{scratch}/names")
    pairs = similar_names(names, names)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("p", " MAIN ST", " MAINE ST"), ("p", " MAINE ST", " MAIN ST")}
