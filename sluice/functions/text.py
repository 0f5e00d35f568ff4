"""Tokenizing the way Java's ``String.split(" ")`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(line: Column | str, sep: str = " ") -> Column:
    """Split on one literal character, keeping leading and inner empty tokens and
    dropping trailing ones.

    * an empty line gives ``[""]``
    * a line made only of separators gives ``[]``
    * anything else gives ``split(rstrip(line, sep), sep)``

    Tabs, carriage returns and newlines are ordinary characters.
    """
    c = F.col(line) if isinstance(line, str) else line
    if len(sep) != 1:
        raise ValueError("java_split splits on one character")
    stripped = F.regexp_replace(c, "(?:\\Q" + sep + "\\E)+\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\\Q" + sep + "\\E", -1))
    )
