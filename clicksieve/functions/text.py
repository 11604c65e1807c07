"""Text normalization and null detection shared by all jobs."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper

# Placeholder strings that upstream systems write for a missing id.
NULL_TOKENS = ("NULL", "null")


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def is_null_like(value: Column, whole_value: bool = False) -> Column:
    """Check whether a value is null, is empty or contains a null token. Never returns null.

    Tokens match as substrings, so `(null)` and `ANNULLED` are both null-like. Set `whole_value`
    to require an exact match.
    """
    text = coalesce(value.cast("string"), lit(""))
    if whole_value:
        return text.isin("", *NULL_TOKENS)
    return reduce(operator.or_, map(text.contains, NULL_TOKENS), text == "")
