"""Expressions over claim documents.

A claim document is a JSON object stored as text, mostly a flat one.  It is
read into a ``map<string,string>``: JSON strings as they are, numbers as
written, nested objects and arrays as JSON text, JSON null as a NULL value,
and an absent key as a missing entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import col_of

DOC_TYPE = "map<string,string>"
# Strict JSON: no single quotes, no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Everything up to the next number outside of strings, then that number.
BARE_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![0-9.eE+-])')
# A quoted number starts with this character, which tells it from a string while it is parsed.
NUMBER_MARK = "\x01"


def plain_digits(number: Column) -> Column:
    """A number written with an exponent in plain digits; others as they are."""
    digits = F.regexp_replace(number.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.when(number.rlike("[eE]"), F.coalesce(digits, number)).otherwise(number)


def unmark_numbers(value: Column, plain: bool = False) -> Column:
    """A parsed value with its numbers as written, inside nested objects and arrays too."""
    number = F.substring(value, F.lit(2), F.length(value))
    nested = F.regexp_replace(value, r'"\\u0001([0-9.eE+-]+)"', "$1")
    return (F.when(value.startswith(NUMBER_MARK), plain_digits(number) if plain else number)
            .when(value.startswith("{") | value.startswith("["), nested).otherwise(value))


def parse_doc(text: Column | str, plain: bool = False) -> Column:
    """Parse text that is one JSON object as a whole into a string map (NULL otherwise).

    Numbers are quoted first and so keep their spelling; with ``plain``, those
    with an exponent are written out.  The text is parsed as the only element
    of an array, as anything after the object makes the array malformed or longer.
    """
    quoted = F.regexp_replace(col_of(text), BARE_NUMBER, r'$1"\\u0001$2"')
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), f"array<{DOC_TYPE}>", JSON_OPTIONS)
    only = F.get(F.filter(F.array(parsed), lambda docs: F.size(docs) == 1), F.lit(0))
    docs = F.transform(only, lambda doc: F.transform_values(doc, lambda k, v: unmark_numbers(v, plain)))
    return F.when(col_of(text).rlike(r"(?s)^\s*\{.*\}\s*$"), F.get(docs, F.lit(0)))


# One JSON value: a string, a bare word or number, or an object or array with up to 24 levels in it.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def json_value_pattern(levels: int = 24) -> str:
    nested = r"[\[{][^\[\]{}]*+[\]}]"
    for _ in range(levels):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{JSON_STRING}|{nested})*+[\]}}]'
    return rf'(?:{JSON_STRING}|{nested}|[^,{{}}\[\]"\s]++)'


# A member of the outermost object with the comma or brace before it: its key and its value.
JSON_MEMBER = rf'\G\s*[{{,]\s*({JSON_STRING})\s*:\s*({json_value_pattern()})'


def field(doc: Column | str, key: str) -> Column:
    """Value of a top-level key as text; NULL when absent or JSON null."""
    return F.try_element_at(col_of(doc), F.lit(key))


def has_key(doc: Column | str, key: str) -> Column:
    """Key present, even with a JSON null value."""
    return F.map_contains_key(col_of(doc), F.lit(key))


def field_or_empty(doc: Column | str, key: str) -> Column:
    return F.coalesce(field(doc, key), F.lit(""))


def line_charge_entries(doc: Column | str) -> Column:
    """Entries whose key contains ``LX`` and ``charge`` but not ``non_covered``."""
    return F.map_filter(
        col_of(doc),
        lambda k, v: k.contains("LX") & k.contains("charge") & ~k.contains("non_covered"))


def line_charge_sum(doc: Column | str) -> Column:
    """Exact decimal sum of the service-line charges; non-numbers add 0."""
    zero = F.lit(0).cast("decimal(38,6)")
    total = F.aggregate(
        F.map_values(line_charge_entries(doc)), zero,
        lambda acc, v: (acc + F.coalesce(F.trim(v).try_cast("decimal(38,6)"), zero))
        .cast("decimal(38,6)"))
    return total.try_cast("decimal(18,2)")


def line_charge_count(doc: Column | str) -> Column:
    return F.size(F.map_keys(line_charge_entries(doc)))


def merge_doc(doc: Column | str, patch: Column | str) -> Column:
    """Shallow merge: entries of ``patch`` replace or add to ``doc``."""
    d, p = col_of(doc), col_of(patch)
    keep = F.map_filter(d, lambda k, v: ~F.map_contains_key(p, k))
    return F.map_concat(keep, p)


def edit_json(text: Column | str, patch: Column | str) -> Column:
    """JSON object text with the entries of ``patch`` (a string map) set.

    The members of the outermost object are cut apart, those with a patched
    key go, and the new ones are appended.  All other members keep their
    spelling and type, nested ones included.
    """
    p = col_of(patch)
    keys = F.regexp_extract_all(col_of(text), F.lit(JSON_MEMBER), F.lit(1))
    values = F.regexp_extract_all(col_of(text), F.lit(JSON_MEMBER), F.lit(2))
    patched = F.transform(F.map_keys(p), lambda k: F.regexp_replace(F.to_json(F.array(k)), r"^\[|\]$", ""))
    kept = F.filter(F.arrays_zip(keys.alias("k"), values.alias("v")), lambda m: ~F.array_contains(patched, m["k"]))
    members = F.concat(F.transform(kept, lambda m: F.concat(m["k"], F.lit(": "), m["v"])),
                       F.filter(F.array(F.regexp_replace(F.to_json(p), r"^\{|\}$", "")), lambda m: m != ""))
    return F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))
