"""Content-id expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The catalog key sits at characters 3 to 10 of a content id (counted from 1).
KEY_START = 3
KEY_LENGTH = 8


def content_key(content_id: Column | str) -> Column:
    """Characters 3..10 of the content id; shorter ids give what remains, NULL stays NULL.

    The two-letter prefix is not checked and case is kept.
    """
    c = F.col(content_id) if isinstance(content_id, str) else content_id
    return F.substring(c, KEY_START, KEY_LENGTH)


def content_id_shape(content_id: Column | str) -> Column:
    """'null', 'standard' (TF + 8 digits), 'hd' (TF + 8 digits + HD) or 'other'."""
    c = F.col(content_id) if isinstance(content_id, str) else content_id
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(r"^TF[0-9]{8}\z"), F.lit("standard"))
            .when(c.rlike(r"^TF[0-9]{8}HD\z"), F.lit("hd"))
            .otherwise(F.lit("other")))


def catalog_key_wellformed(key: Column | str) -> Column:
    """True when a catalog key is exactly eight ASCII digits."""
    c = F.col(key) if isinstance(key, str) else key
    return c.rlike(r"^[0-9]{8}\z")
