"""Substring extraction from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_run_before(text: Column | str, char_class: str, terminator: str) -> Column:
    """Extract the first run of ``char_class`` characters immediately followed by ``terminator``.

    Both patterns are regexes that match a single character. Returns '' if there is no match and
    null for null text. Matching is attempted only at the start of a run and never backtracks, so
    it takes linear time even when the text is one very long word.
    """
    return F.regexp_extract(
        text, f"(?<!{char_class})(?>({char_class}+)){terminator}", 1
    )
