"""Business keys and blank handling.

Names are matched case-insensitively by lower-casing only: no trimming, accent
folding or normalisation, so ``'Abc '`` and ``'abc'`` stay different keys.
Both NULL and the empty string mean "unknown" for text attributes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_key(c) -> Column:
    """Case-insensitive key of a name (Unicode default lower-casing)."""
    return F.lower(_c(c))


def is_blank(c) -> Column:
    """True when the value is NULL or ''."""
    return F.coalesce(_c(c), F.lit("")) == ""


def blank_to_null(c) -> Column:
    """'' becomes NULL; other values pass through."""
    return F.nullif(_c(c), F.lit(""))


def first_nonblank(*cols) -> Column:
    """The first argument that is neither NULL nor ''; NULL if none."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
