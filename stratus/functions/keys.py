"""Surrogate keys: an MD5 over the text of the natural-key fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL field, so that a NULL part still yields a
# non-NULL key that equals the warehouse's existing keys.
NULL_FIELD_MARKER = "_dbt_utils_surrogate_key_null_"
# Separator written between the fields before hashing.
FIELD_SEPARATOR = "-"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields' text joined by ``-``.

    Fields are hashed as their text: strings exactly as stored (case and
    spaces count), dates as ``YYYY-MM-DD``.  ``concat_ws`` would skip a NULL,
    so NULL is replaced by a fixed marker first.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_FIELD_MARKER))
        for c in cols
    ]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *parts))
