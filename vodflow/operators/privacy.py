"""Playback events without anything that names a person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

PERSONAL_IDS = ["userId", "householdId", "deviceId", "personaId", "requestId"]
# These lead to a person's network or ticket.
NOT_EXPORTED = ["ipAddress", "geoIP", "streamingTicket"]


def with_pseudonyms(rows: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """``rows`` with the texts in ``columns`` replaced by keyed pseudonyms; NULL stays NULL.

    A pseudonym is the SHA-256 digest of secret, colon and value in hex digits. The same value gives the same
    pseudonym in every column and run, and without the secret none can be recomputed from a guessed value.

    The secret reaches the tasks as the content of a one-row table, as query plans, which Spark writes to logs,
    show literals but not rows.
    """
    key = rows.sparkSession.createDataFrame([(secret + ":",)], "key string").scalar()
    return rows.withColumns({c: F.sha2(F.concat(key, F.col(c)), 256) for c in columns})
