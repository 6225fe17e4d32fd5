"""Clinical ECG documents without patient identity, for release to research.

Ids and subjects become keyed hashes, and dates move back by a number of days
that is the same for all documents of a patient.  The hashes are made inside
tasks by a function that holds the secret, so it appears in no plan or log.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveshape.operators import observations

KEPT = ("resourceType", "status", "code", "component")
MAX_DAYS = 365


def keyed_hash(secret: bytes) -> Callable[[Column], Column]:
    """A column function for the HMAC-SHA-256 of a text in hexadecimal; null stays null."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(secret, text.encode("utf-8", "surrogatepass"), "sha256").hex(), na_action="ignore")

    return digest


def deidentified(docs: DataFrame, secret: bytes) -> DataFrame:
    """``doc_id, person, body`` of every usable document, all versions included.

    ``body`` keeps the type, status, code and components as they are, with keys in
    alphabetical order, so that equal content stays equal.  Everything else is
    replaced or dropped; a date that can't be read is dropped.  Equal ids and
    subjects stay equal.  Whoever lacks the secret can't compute the replacements.
    A document with the same key twice in one object stops the release, for its
    readers would not agree on what it says.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    digest = keyed_hash(secret)
    subject, ident = F.col("doc.subject.reference"), F.col("doc.id")
    usable = observations.parsed_docs(docs).where("reason IS NULL")
    hashed = usable.select(
        "doc_id", F.parse_json("body").alias("content"), F.trim("doc.effectiveDateTime").alias("taken"),
        digest(F.concat(F.lit("id:"), ident)).alias("id"),
        digest(F.concat(F.lit("subject:"), subject)).alias("subject"),
        digest(F.coalesce(F.concat(F.lit("days of subject:"), subject), F.concat(F.lit("days of id:"), ident))).alias("days"),
    )
    person = F.concat(F.lit("Patient/"), F.substring("subject", 1, 32))
    days = (F.conv(F.substring("days", 1, 12), 16, 10).cast("long") % MAX_DAYS + 1).cast("int")
    moved = F.date_sub(F.to_date(F.substring("taken", 1, 10)), days).cast("string")
    taken = F.when(observations.effective_time(F.col("taken")).isNotNull(), F.concat(moved, F.substring("taken", 11, 100)))
    kept = [F.variant_get("content", f"$.{name}", "variant").alias(name) for name in KEPT]
    body = F.struct(*kept, F.substring("id", 1, 32).alias("id"), taken.alias("effectiveDateTime"),
                    F.when(person.isNotNull(), F.struct(person.alias("reference"))).alias("subject"))
    return hashed.select("doc_id", person.alias("person"), F.to_json(body).alias("body"))


def release_documents(docs: DataFrame, out: str, secret: bytes) -> None:
    """Write the documents as JSON, one per line, without receipt ids and times, and in an order that tells nothing."""
    rows = deidentified(docs, secret).select("body")
    rows.repartition("body").sortWithinPartitions("body").write.mode("errorifexists").text(out)
