"""Column expressions for text features and identifiers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 32


def text_key(text_col: str) -> Column:
    """Build a grouping key of at most 32 bytes that uniquely identifies a text.

    Short texts use their raw bytes and long texts use the SHA-256 of the full text, so grouping
    by the key avoids shuffling long strings.
    """
    raw = F.col(text_col).cast("binary")
    return F.when(F.length(raw) < _DIGEST_BYTES, raw).otherwise(
        F.unhex(F.sha2(raw, 256))
    )


def uuid5(namespace: uuid.UUID, name: Column) -> Column:
    """Return the version 5 UUID of ``name`` (RFC 9562).

    Unlike a random id, it is deterministic across task retries and job reruns.
    """
    digest = F.sha1(
        F.concat(F.lit(namespace.bytes), F.encode(name.cast("string"), "UTF-8"))
    )
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
