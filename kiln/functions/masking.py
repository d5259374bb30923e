"""Replacing identifiers by others that only the holder of a secret can trace."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
ROUNDS = 4
HALF = 0xFFFFFFFF


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in lower-case hex."""
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def masked_id(value: Column, secret: bytes) -> Column:
    """A long for each long: equal for equal ones, different for different ones.

    In each round one half of the number is mixed with a keyed hash of the other. Each
    round can be undone with the secret, so no two numbers ever meet."""
    half = F.lit(HALF).cast("long")

    def mix(state: Column, step: Column) -> Column:
        digest = keyed_hash(F.concat_ws(":", step.cast("string"), state["right"].cast("string")), secret)
        mixed = state["left"].bitwiseXOR(F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long"))
        return F.struct(state["right"].alias("left"), mixed.alias("right"))

    start = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(half).alias("right"))
    steps = F.array(*[F.lit(i) for i in range(ROUNDS)])
    joined = F.aggregate(steps, start, mix, lambda s: F.shiftleft(s["left"], 32).bitwiseOR(s["right"]))
    return F.when(value.isNotNull(), joined)
