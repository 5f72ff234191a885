"""Helpers for writing DuckDB SQL that states what a job returns.

Spark lower-cases with full Unicode rules (dotted capital I becomes 'i' plus a
combining dot; a word-final capital sigma becomes the final form). DuckDB maps
both one to one, so SQL that groups by lower-cased names spells those two
rules out.
"""


def duck_lower(expr: str) -> str:
    """DuckDB expression lower-casing ``expr`` the way Spark's ``lower`` does."""
    return ("lower(regexp_replace(replace({e}, 'İ', 'i̇'), "
            "'(\\pL[\\x{{300}}-\\x{{36F}}]*)Σ($|[^\\pL\\x{{300}}-\\x{{36F}}])', '\\1ς\\2', 'g'))").format(e=expr)
