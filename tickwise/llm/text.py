"""Text rules shared by the operators: ASCII lower-casing and ASCII white space.

Inside tasks the same rules are ``bytes.lower()`` and ``bytes.split()``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a text of single-byte characters takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
