"""Text repair expressions for labels and numbers stored as text.

All of these are built-in Catalyst expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortline.schema import LABEL_TYPOS, PLAIN_NUMBER, STRIPPED_NUMBER, WHITE_SPACE_CLASS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(_col(c), pattern, "")


def repair_label(c: str | Column, typos: Mapping[str, str] = LABEL_TYPOS) -> Column:
    """Canonical label: stripped, upper-cased, then whole-value typo fixes.

    Unknown spellings pass through unchanged and a null stays null.
    """
    cleaned = F.upper(strip_white_space(c))
    if not typos:
        return cleaned
    fixes = F.create_map(*[F.lit(x) for kv in typos.items() for x in kv])
    return F.coalesce(F.try_element_at(fixes, cleaned), cleaned)


def is_plain_number(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def parse_number(c: str | Column) -> Column:
    """Read a measurement stored as text.

    The stripped cell is taken as a number if it is written plainly (so ``1e3``
    stays 1000). Otherwise every character except digits, ``.`` and ``-`` is
    deleted and the remainder is read if it still looks like a number; null
    tokens such as ``?``, ``nan`` or ``None`` leave nothing and become missing.
    """
    text = strip_white_space(c)
    digits = F.regexp_replace(text, r"[^0-9.\-]", "")
    return (
        F.when(is_plain_number(text), text.try_cast("double"))
        .when(digits.rlike(STRIPPED_NUMBER), digits.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
