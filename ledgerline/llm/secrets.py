"""Credentials in texts, told apart by how widely the corpus repeats them.

Each text is searched for values after a credential's name, access keys, long hex text,
and opaque text (long runs with both letters and digits). Digests of the values are then
counted over the whole corpus by distinct repositories and owners: a value that several
owners hold is a copied example, one that stays with its owner looks live, in however many
of the owner's repositories it stands. Opaque text is
too common to report by its look alone, so it is reported only where it looks live. The
other kinds are always reported, with the same verdict.

Only digests of values are stored between the steps.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.skew import with_facts
from ledgerline.session import saved
from ledgerline.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "opaque"]
# Searched in bytes with A-Z in lower case, which leaves offsets as they are.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
OPAQUE = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
ASSIGNED_LENGTH = 8

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.string())])


def candidates(raw: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, kind, end, value) of each candidate in a text, in bytes and in order."""
    found = [(m.start(), 0, m.end(), raw[m.start(1):m.end(1)]) for m in ASSIGN.finditer(raw.lower()) if m.end(1) - m.start(1) >= ASSIGNED_LENGTH]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(raw)]
    found.sort()
    starts, reach = [x[0] for x in found], list(accumulate((x[2] for x in found), max))
    for m in OPAQUE.finditer(raw):
        before = bisect_left(starts, m.end())
        overlaps = before and reach[before - 1] > m.start()
        if not overlaps and re.search(rb"[0-9]", m[0]) and re.search(rb"[A-Za-z]", m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _in_characters(raw: bytes, found: list) -> list[dict]:
    """Candidates with offsets in characters."""
    if not found:
        return []
    if not raw.isascii():
        before = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
        found = [(int(before[a]), kind, int(before[b]), value) for a, kind, b, value in found]
    return [{"kind": kind, "start": a, "end": b, "digest": hashlib.blake2b(value, digest_size=16).hexdigest()} for a, kind, b, value in found]


def scanned(text: Column) -> Column:
    """Every candidate of each text; NULL counts as an empty text."""
    @F.arrow_udf("array<struct<kind int, start int, end int, digest string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raws = pc.fill_null(texts, "").cast(pa.binary() if texts.type == pa.string() else pa.large_binary())
            yield pa.array([_in_characters(raw, candidates(raw)) for raw in (x.as_py() for x in raws)], pa.list_(SPAN))
    return scan(text)


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 2) -> DataFrame:
    """One row per document: its id and ``found``, its spans in order.

    A span has ``start``, ``kind`` (its place in ``KINDS``), ``end``, the numbers of
    ``owners`` and ``repositories`` that hold the same value, and ``live``: whether at
    most ``max_owners`` owners do. Repeated rows stay; rows without an
    owner or repository add nothing to those counts. Other columns are left out.
    """
    rows = saved(docs.select(docs[id].alias("id"), docs[repository].cast("string").alias("repository"), docs[owner].cast("string").alias("owner"),
                             F.monotonically_increasing_id().alias("row"), scanned(docs[text]).alias("spans")), "secret-spans")
    spans = rows.select("row", "repository", "owner", F.inline("spans"))
    seen = saved(spans.groupBy("digest").agg(F.count("*").alias("copies"), F.countDistinct("owner").alias("owners"),
                                             F.countDistinct("repository").alias("repositories")), "secret-values")
    judged = with_facts(spans.select("row", "start", "kind", "end", "digest"), seen, "digest", "copies").withColumn(
        "live", F.col("owners") <= max_owners)
    found = judged.where(F.col("live") | (F.col("kind") < KINDS.index("opaque"))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("found"))
    return rows.select("id", "row").join(found, "row", "left").select(F.col("id").alias(id), F.coalesce("found", F.array()).alias("found"))


def _listed(spans: Column) -> Column:
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: credentials by kind, where they are, and how many look live or copied."""
    found = find_secrets(read_table(spark, root, "documents"))
    of = lambda *kinds: F.filter("found", lambda x: x["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(of(0, 1, 2)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda x: ~x["live"])).cast("long").alias("n_copied"))
