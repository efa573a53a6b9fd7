"""Shortening of company names that do not fit a fixed-width field.

Only names over the limit change.  Punctuation goes, the name ends before its
legal form or trade name, and repeated words stay once.  If that is not
enough, common business words get their postal abbreviations, then the words
of places and directions.  A name that is still too long is put in square
brackets for someone to look at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import cut_before_word, dedupe_words, strip_punctuation, words

# Words that end the name proper: legal forms, and "doing business as".
NAME_ENDS = ("CORP", "CORPORATION", "DBA", "INC", "INCORPORATED", "LLC", "LLP", "LTD", "PC", "PLLC")

# Business words of the work logs with abbreviations in the style of the postal addressing standards.
BUSINESS_WORDS = {
    "ASSOCIATES": "ASSOC", "ASSOCIATION": "ASSN", "CENTER": "CTR", "CENTERS": "CTRS", "CLINIC": "CLN", "CLINICS": "CLNS",
    "COMMUNITY": "CMNTY", "COMPANY": "CO", "DEVELOPMENT": "DEV", "DIAGNOSTIC": "DIAG", "FAMILY": "FMLY",
    "FOUNDATION": "FNDN", "GENERAL": "GEN", "GROUP": "GRP", "HEALTH": "HLTH", "HOSPITAL": "HOSP", "HOSPITALS": "HOSPS",
    "INSURANCE": "INS", "MEDICAL": "MED", "MEMORIAL": "MEM", "ORTHOPEDIC": "ORTHO", "PARTNERS": "PTNRS",
    "PEDIATRIC": "PED", "REGIONAL": "REGL", "REHABILITATION": "REHAB", "SERVICES": "SVCS", "SURGICAL": "SURG",
    "SYSTEM": "SYS"}

# Street-name words and directions, abbreviated last as they tell places apart.
PLACE_WORDS = {
    "BEND": "BND", "CREEK": "CRK", "EAST": "E", "GROVE": "GRV", "HARBOR": "HBR", "HILLS": "HLS", "HOLLOW": "HOLW",
    "NORTH": "N", "NORTHEAST": "NE", "NORTHWEST": "NW", "POINT": "PT", "RIDGE": "RDG", "SOUTH": "S", "SOUTHEAST": "SE",
    "SOUTHWEST": "SW", "SUMMIT": "SMT", "VALLEY": "VLY", "WEST": "W"}


def replace_words(text: Column, abbreviations: dict[str, str]) -> Column:
    """Each whole word that has an abbreviation, in any case, replaced by it."""
    known = F.create_map(*[F.lit(x) for pair in abbreviations.items() for x in pair])
    return F.array_join(F.transform(words(text), lambda w: F.coalesce(F.try_element_at(known, F.upper(w)), w)), " ")


def abbreviate_name(c: Column, limit: int = 30) -> Column:
    """The name itself within ``limit`` characters, else the mildest shortening that fits, else bracketed."""
    plain = strip_punctuation(c)
    cut = cut_before_word(plain, NAME_ENDS)
    proper = dedupe_words(F.when(cut == "", plain).otherwise(cut))
    business = replace_words(proper, BUSINESS_WORDS)
    places = replace_words(business, PLACE_WORDS)
    return (F.when(c.isNull() | (F.length(c) <= limit), c)
            .when(F.length(proper) <= limit, proper)
            .when(F.length(business) <= limit, business)
            .when(F.length(places) <= limit, places)
            .otherwise(F.concat(F.lit("["), places, F.lit("]"))))
