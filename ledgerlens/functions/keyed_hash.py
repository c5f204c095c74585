"""Keyed hashes (HMAC-SHA-256, RFC 2104) built from Spark's own functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def hmac_sha256(secret: str, value: Column) -> Column:
    """The keyed hash of a text column as 64 lower-case hexadecimal digits; NULL stays NULL.

    The secret becomes part of the query plan, so plans and event logs have to be as well kept as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pad = lambda byte: F.lit(bytes(x ^ byte for x in key))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), F.encode(value, "utf-8")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)
