"""Checks of OCR text from scanned W-9 tax forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import digits_only

AGENCY_BOX = "PO BOX 4471"
AGENCY_CITY_LINE = "EASTON HILLS, OH 43017-4471"
AGENCY_ZIP9 = "430174471"
BOX_PATTERN = r"PO BOX[ \t]+\d+"
CITY_PATTERN = r"[A-Z ]+, [A-Z]{2} \d{5}-\d{4}"


def first_pages(forms: DataFrame) -> DataFrame:
    """Every distinct file with its page-1 text (NULL when it has no page 1).

    One grouped aggregate: rows equal in file and page are copies, so any
    page-1 text of a file is its page-1 text."""
    page1 = F.when(F.col("page") == 1, F.col("text"))
    return forms.groupBy("file_name").agg(F.min(page1).alias("text"))


def _address_columns(box: str, city_line: str) -> list:
    box_found = F.nullif(F.regexp_extract("text", BOX_PATTERN, 0), F.lit(""))
    city_found = F.nullif(F.regexp_extract("text", CITY_PATTERN, 0), F.lit(""))
    ok = F.coalesce((box_found == box) & (city_found == city_line), F.lit(False))
    return [box_found.alias("box_found"), city_found.alias("city_found"), ok.alias("addr_ok")]


def _tax_id_columns(zip9: str) -> list:
    name_digits = digits_only("file_name")
    line_digits = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda ln: digits_only(ln))
    good = F.filter(line_digits, lambda d: (F.length(d) == 9) & (d != F.lit(zip9))
                    & (F.instr(name_digits, d) > 0))
    tax_id = F.when(F.col("text").isNotNull(), F.try_element_at(good, F.lit(1)))
    return [tax_id.alias("tax_id"), tax_id.isNotNull().alias("id_ok")]


def address_check(pages: DataFrame, box: str = AGENCY_BOX, city_line: str = AGENCY_CITY_LINE) -> DataFrame:
    """First PO box and city line of page 1, and whether both are the agency's own."""
    return pages.select("file_name", *_address_columns(box, city_line))


def tax_id_check(pages: DataFrame, zip9: str = AGENCY_ZIP9) -> DataFrame:
    """First page-1 line of nine digits (not the ZIP+4) found in the file name's digits."""
    return pages.select("file_name", *_tax_id_columns(zip9))


def verify_forms(pages: DataFrame, box: str = AGENCY_BOX, city_line: str = AGENCY_CITY_LINE,
                 zip9: str = AGENCY_ZIP9) -> DataFrame:
    """Both checks in one pass over the pages, and the route of each form."""
    checked = pages.select("file_name", *_address_columns(box, city_line), *_tax_id_columns(zip9))
    route = F.when(F.col("addr_ok") & F.col("id_ok"), "verified").when(F.col("addr_ok"), "verified_addr")
    return checked.select("file_name", "addr_ok", "id_ok", route.alias("route"))
