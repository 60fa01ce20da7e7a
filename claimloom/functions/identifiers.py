"""Deterministic IDs for feature rows, and HMAC tokens for pseudonymizing identifiers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Block size of SHA-256 and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def feature_id() -> Column:
    """Return a feature row's ID: 32 hex digits hashed from its key columns, excluding its value."""
    natural_key = F.concat_ws(
        "|", "entity_id", "entity_type", "feature_name", "as_of_date"
    )
    return F.substring(F.sha2(natural_key, 256), 1, 32)


class HmacTokenizer:
    """Generates HMAC-SHA-256 tokens with Spark's built-in hash function.

    The key is passed to tasks as data through scalar subqueries, because a literal would be
    exposed in query plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("the secret must not be empty")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        key = key.ljust(_BLOCK_BYTES, b"\0")
        padded_keys = {
            name: [bytes(byte ^ pad for byte in key)]
            for name, pad in _HMAC_PADS.items()
        }
        self._keys = spark.createDataFrame(pa.table(padded_keys))

    def token(self, id_type: str, identifier: Column) -> Column:
        """Tokenize `id_type:identifier`, so that equal IDs of different types cannot be linked."""
        message = F.concat(F.lit(f"{id_type}:"), identifier).cast("binary")
        return self._digest("outer", F.unhex(self._digest("inner", message)))

    def _digest(self, key_column: str, message: Column) -> Column:
        return F.sha2(F.concat(self._keys.select(key_column).scalar(), message), 256)
