"""Column-level rules: identifiers, dates, sector text and regions."""

from rollcall.functions.dates import parse_day_first
from rollcall.functions.ids import to_code, to_id
from rollcall.functions.regions import REGION_RULES, DEFAULT_REGION, classify_region
from rollcall.functions.text import (
    clock_minutes,
    posted_quantity,
    read_decimal,
    sector_code,
    sector_description,
    sector_kind,
    sheet_name,
    strip_unicode,
    unit_label,
)

__all__ = [
    "DEFAULT_REGION", "REGION_RULES", "classify_region", "clock_minutes", "parse_day_first", "posted_quantity",
    "read_decimal", "sector_code", "sector_description", "sector_kind", "sheet_name",
    "strip_unicode", "to_code", "to_id", "unit_label",
]
