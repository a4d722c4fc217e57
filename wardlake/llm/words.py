"""Splitting text into words inside the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All ASCII characters but letters and digits.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def tokenize_lowercase(text: Column | str, separators: str = SEPARATORS) -> Column:
    """The runs between separators, with A-Z in lower case. Null has no words.

    One translation and a split at a plain space take a fraction of the time of a regular expression.
    """
    spaced = F.translate(
        text,
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")
