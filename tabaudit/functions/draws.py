"""Keyed uniform draws for randomized response and sampling.

A draw is a pure function of a secret key, a salt and a row's identity, so it
does not change with partitioning, retries or reruns, and nobody without the
key can recompute (and so undo) the noise.  The key is passed as a literal
and therefore shows up in query plans and event logs: keep those private.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session setting that holds the caller's secret key for noise draws.
NOISE_KEY_CONF = "spark.tabaudit.noise.key"
# Used only when no key is configured: suitable for demonstrations and tests,
# not for protecting real answers.
DEMO_KEY = "tabaudit-demo-key"


def noise_key(spark: SparkSession, key: str | None = None) -> str:
    """The key to use: an explicit one, else the session setting, else the demo key."""
    if key:
        return key
    return spark.conf.get(NOISE_KEY_CONF, None) or DEMO_KEY


def keyed_uniform(key: str, salt: str, *parts: Column) -> Column:
    """A uniform draw in [0, 1) from SHA-256 of (key, salt, parts).

    The first 52 bits of the digest give the draw, so distinct inputs give
    independent draws to any practical degree.
    """
    text = F.concat_ws("\u001f", F.lit(key), F.lit(salt), *[p.cast("string") for p in parts])
    digest = F.sha2(text, 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(float(2 ** 52))


def seeded_hash(seed: int, *parts: Column) -> Column:
    """A 64-bit hash of the parts under a public seed, for reproducible shuffles."""
    return F.xxhash64(F.lit(int(seed)), *parts)
