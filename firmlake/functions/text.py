"""Tests and normal forms for text."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_BASIC_PLANE = range(0x10000)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Whether the whole text matches. Unlike with ``$``, a trailing line break doesn't slip through."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """The text itself if all of it matches, else null."""
    return F.when(
        matches(text, pattern), F.col(text) if isinstance(text, str) else text
    )


def is_digits(text: ColumnOrName, count: int) -> Column:
    """Whether the text is exactly ``count`` digits 0-9."""
    return matches(text, f"[0-9]{{{count}}}")


def strip_white_space(text: ColumnOrName) -> Column:
    """Trim every kind of white space, where ``trim`` only takes blanks."""
    return F.btrim(text, F.lit(_whitespace_chars()))


def normalize_name(text: ColumnOrName) -> Column:
    """Spell a name for comparison: no accents, upper case, single blanks between runs of A-Z and 0-9."""
    accented, plain = _build_accent_translation()
    unmarked = F.regexp_replace(F.translate(text, accented, plain), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(unmarked), "[^A-Z0-9]+", " "))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """The array of the labels whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(holds, label) for label, holds in conditions.items()))
    )


@cache
def _whitespace_chars() -> str:
    return "".join(filter(str.isspace, map(chr, _BASIC_PLANE)))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Every precomposed Latin letter, and the letters that remain when their marks are taken off."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _BASIC_PLANE)
    }
    latin = {
        letter: base
        for letter, base in bases.items()
        if base != letter and re.match("[A-Z]", base.upper())
    }
    return "".join(latin), "".join(latin.values())
