"""Case- and accent-insensitive comparison of codes and keys, matching the clinic's collation.

``fold`` is the single definition of this normalization. Whitespace, control and zero-width characters are
preserved, as are letters that do not decompose into a base letter and an accent, such as O with stroke
(U+00D8) and sharp s (U+00DF).
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has no cased letters above this code point.
_MAX_CASED_CODE_POINT = 0x1E943
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))
_NOT_UPPER_CASE_ASCII = r"[^\x00-\x60]"


def has_code(column: Column | str, *codes: str) -> Column:
    """Check whether the column matches any of ``codes``, which must be uppercase and unaccented. Null returns null."""
    text = F.col(column) if isinstance(column, str) else column
    return text.isin(*codes) | fold(text).isin(*codes)


def lacks_code(column: Column | str, code: str) -> Column:
    """Check whether the column is null or does not match ``code``."""
    return ~F.coalesce(has_code(column, code), F.lit(False))


def has_prefix(column: Column | str, prefix: str) -> Column:
    """Check whether the column starts with ``prefix``, ignoring case and accents. Null returns null."""
    return fold(column).startswith(fold(F.lit(prefix)))


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map letters to unaccented uppercase and remove combining accents."""
    letters, replacements = [], []
    for letter in map(chr, range(_MAX_CASED_CODE_POINT + 1)):
        if letter.lower() != letter.upper():
            base_letter = unicodedata.normalize("NFD", letter)[0].lower()
            replacement = (
                base_letter.upper() if len(base_letter.upper()) == 1 else base_letter
            )
            if replacement != letter:
                letters.append(letter)
                replacements.append(replacement)
    return "".join(letters) + _COMBINING_ACCENTS, "".join(replacements)


def fold(column: Column | str) -> Column:
    """Normalize text to unaccented uppercase for comparisons, grouping and joins.

    Grouping by a collated string forces an ICU sort and is about ten times slower than hashing
    the normalized string. Most keys are already uppercase ASCII and pass through unchanged.
    """
    text = F.col(column) if isinstance(column, str) else column
    return F.when(
        text.rlike(_NOT_UPPER_CASE_ASCII), F.translate(text, *_build_folding_table())
    ).otherwise(text)


def number_or_label(number: Column, null_label: str) -> Column:
    """Format a number as an integer string, rounding half away from zero. Null returns ``null_label``."""
    return F.coalesce(F.round(number).cast("bigint").cast("string"), F.lit(null_label))
