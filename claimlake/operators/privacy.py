"""Release claims without identifying members: keyed pseudonyms and groups of at least k people."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at a time
GROUP = ("birth_decade", "gender", "state")
ANY_STATE = "*"


def pseudonym(text: str | Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as hex: equal texts agree, and without the secret a list of texts is no help."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret must have at most {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = (F.col(text) if isinstance(text, str) else text).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _in_large_groups(members: DataFrame, k: int) -> DataFrame:
    """``members`` with whether their group has at least ``k`` of them, NULLs being equal."""
    sizes = members.groupBy(*[F.col(c).alias(f"_{c}") for c in GROUP]).agg((F.count(F.lit(1)) >= k).alias("large"))
    same = F.lit(True)
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return members.join(sizes, same).select(*members.columns, "large")


def deidentified_claims(claims: DataFrame, members: DataFrame, k: int = 10, secret: bytes | None = None) -> DataFrame:
    """Claims with a pseudonym, birth decade, gender and state of the member in place of all keys.

    Only members with a dated claim count. In groups of fewer than ``k`` of
    them the state becomes ``*``; groups that are then still too small are
    left out with their claims. Pass the same ``secret`` to get the same
    pseudonyms again; by default each release has its own, which nobody knows.
    """
    dated = claims.where(F.col("service_date").isNotNull())
    people = members.join(dated, F.col("member_id") == F.col("patient_id"), "left_semi").select(
        "member_id", (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade"), "gender", "state")
    people = _in_large_groups(people, k)
    coarse = people.where(~F.col("large")).drop("large").withColumn("state", F.lit(ANY_STATE))
    kept = people.where("large").unionByName(_in_large_groups(coarse, k).where("large"))
    return dated.join(kept, F.col("patient_id") == F.col("member_id")).select(
        pseudonym("member_id", secret or secrets.token_bytes(32)).alias("person"), *GROUP,
        F.year("service_date").alias("service_year"), "diagnosis_code", "procedure_code", "amount")
