"""Canonical industry names.

Raw industry text arrives in many spellings. It is cleaned (lower case, ``&``
as "and", hyphen / slash / comma as spaces, white space collapsed) and the
cleaned text is looked up among the cleaned forms of the nine canonical names
and a handful of aliases. Anything else maps to null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.exprs import ColumnOrName, col, collapse_spaces

# The nine canonical industries, as published.
CANONICAL_INDUSTRIES = (
    "Accommodation and Food Services",
    "Agriculture, Forestry and Fishing",
    "Construction - Trade Services",
    "Health Care and Social Assistance",
    "Manufacturing",
    "Professional, Scientific and Technical Services",
    "Retail Trade",
    "Transport, Postal and Warehousing",
    "Wholesale Trade",
)

# Extra spellings accepted for some industries: alias -> canonical name.
INDUSTRY_ALIASES = {
    "construction": "Construction - Trade Services",
    "construction engineering and mining": "Construction - Trade Services",
    "health care": "Health Care and Social Assistance",
    "retail": "Retail Trade",
    "transport and logistics": "Transport, Postal and Warehousing",
    "transport logistics": "Transport, Postal and Warehousing",
    "wholesale and distribution": "Wholesale Trade",
}

ALL_INDUSTRIES = "All Industries"


def clean_industry_text(value: str) -> str:
    """Python form of the cleaning rule, used to build the lookup keys."""
    s = value.lower().replace("&", " and ")
    s = re.sub(r"[-/,]", " ", s)
    return " ".join(s.split())


def industry_lookup() -> dict[str, str]:
    table = {clean_industry_text(name): name for name in CANONICAL_INDUSTRIES}
    table.update({clean_industry_text(a): name for a, name in INDUSTRY_ALIASES.items()})
    return table


def clean_industry(raw: ColumnOrName) -> Column:
    s = F.lower(col(raw))
    s = F.regexp_replace(s, "&", " and ")
    s = F.regexp_replace(s, "[-/,]", " ")
    return collapse_spaces(s)


def canonical_industry(raw: ColumnOrName) -> Column:
    """Canonical industry name for raw text, or null."""
    pairs = []
    for k, v in sorted(industry_lookup().items()):
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), clean_industry(raw))


def canonical_or_all(raw: ColumnOrName) -> Column:
    """Canonical industry, else the catch-all "All Industries" bucket."""
    return F.coalesce(canonical_industry(raw), F.lit(ALL_INDUSTRIES))
