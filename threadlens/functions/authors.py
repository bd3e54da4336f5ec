"""Author name checks and pseudonymization."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, sha2, unhex

# Placeholders used by collectors for a missing author and by the site for a deleted account.
NO_AUTHOR = "None"
DELETED_AUTHOR = "[deleted]"

# HMAC's block size for SHA-256 and its two padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def is_author(name: Column) -> Column:
    """Return whether the name is neither null nor a placeholder. The result is never null."""
    return name.isNotNull() & ~name.isin(NO_AUTHOR, DELETED_AUTHOR)


def derive_hmac_keys(salt: str | None) -> dict[str, bytes]:
    """Derive the `inner` and `outer` HMAC keys from the salt's digest. They are as sensitive as the salt."""
    if not salt:
        raise ValueError("pseudonyms need a salt that is not empty")
    key = hashlib.sha256(salt.encode()).digest().ljust(_BLOCK_BYTES, b"\0")
    return {
        "inner": bytes(byte ^ _INNER_PAD for byte in key),
        "outer": bytes(byte ^ _OUTER_PAD for byte in key),
    }


def pseudonymize_name(name: Column, inner_key: Column, outer_key: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the name."""
    inner_digest = unhex(sha2(concat(inner_key, name.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)
