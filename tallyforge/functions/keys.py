"""Surrogate keys for the marts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``|``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: it propagates NULL,
    while ``concat_ws`` would silently skip a NULL part and collide keys.
    Dates render as ``yyyy-MM-dd``.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``value`` as lowercase hex: equal values get equal tokens, and nobody can compute one without ``secret``.

    The key is the SHA-256 digest of ``secret``. NULL stays NULL.
    """
    key = hashlib.sha256(secret.encode("utf-8")).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)
