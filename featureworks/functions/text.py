"""String normalization for categorical features."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim

# Column metadata key for booleans stored as strings because the file format has no boolean type.
BOOLEAN_TEXT_KEY = "spells_boolean"


def text_or_empty(value: Column) -> Column:
    """Cast to string, replacing null with the empty string. Booleans become 'true' or 'false'."""
    return coalesce(value.cast("string"), lit(""))


def trim_and_lower_ascii(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
