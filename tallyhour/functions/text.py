"""Text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate

from tallyhour.functions import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only. ``lower`` would also convert non-ASCII characters, some of them to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
