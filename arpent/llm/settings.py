"""Settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# The config key contains "secret" so that Spark redacts its value from logs.
PSEUDONYM_KEY_CONF = "spark.arpent.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "a public key, for trial runs only"

log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If unset, warn and use an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()
