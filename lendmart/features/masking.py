"""PII masking and tokenization for the feature store."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.schemas import PERSONAL_COLUMNS

# The block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
BLOCK_BYTES = 64
INNER_PAD, OUTER_PAD = 0x36, 0x5C


def mask_pii(feature_store: DataFrame, secret: str) -> DataFrame:
    """Drop name and SSN, and add `ssn_masked` (last four digits only) and `ssn_token`.

    The token is the HMAC-SHA256 of the SSN, keyed by `secret`. It is deterministic, so it still works
    as a join key, but the billion possible SSNs can't be brute-forced without the secret. Both
    columns are null where the SSN is missing.
    """
    has_ssn = F.col("no_ssn") == 0
    masked_columns = {
        "ssn_masked": F.when(has_ssn, F.expr("concat('***-**-', right(ssn, 4))")),
        "ssn_token": F.when(
            has_ssn, hmac_sha256(feature_store.sparkSession, "ssn", secret)
        ),
    }
    return feature_store.withColumns(masked_columns).drop(*PERSONAL_COLUMNS)


def hmac_sha256(spark: SparkSession, column: str, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(
        BLOCK_BYTES, b"\0"
    )
    padded_keys = tuple(
        bytes(byte ^ pad for byte in key) for pad in (INNER_PAD, OUTER_PAD)
    )
    # Pass the keys in a DataFrame, because literals would leak into query plans and event logs.
    keys_df = spark.createDataFrame(
        spark.sparkContext.parallelize([padded_keys], 1),
        "inner_key binary, outer_key binary",
    )
    inner_key, outer_key = (keys_df.select(name).scalar() for name in keys_df.columns)
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, F.encode(column, "UTF-8")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
