"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Documents are the leaves of one tree per group (such as a language), and the groups' roots
are the leaves of one more tree. Every ``FAN`` consecutive nodes become one parent, until one
is left.

The trees are worked out by time-forward processing. Nodes are labelled by level and place, a
node's digest is sent to its parent's label, and a priority queue hands each node the digests
of its children when its turn comes. A sweep over the labels in reverse then hands each node
the end of its proof. Within a task the queue is a heap over a subtree of ``LEVELS`` levels;
what goes on to other tasks waits in a stored table, dealt out and sorted by label. So each
task holds a few hundred digests at a time, and each round leaves a few hundred times fewer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.rowstreams import batches_of, rows_of
from ledgerline.operators.ordered import numbered
from ledgerline.session import saved

FAN, FAN_BITS, LEVELS = 8, 3, 3
HEX = 64
#: The subtree that holds a node, among those of its round.
SUBTREE = f"shiftright(place, {FAN_BITS * LEVELS}) as subtree"

NODES = "tree string, place long, levels int, digest string"


def leaf_digest(*fields: Column | str) -> Column:
    """The digest of some fields: each is ``-`` if NULL, else its UTF-8 length, a colon and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joint(digests: list[str] | str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def sweep(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest of a subtree over some nodes, and each inner node's children in order of label."""
    queue = [(1, k // FAN, k, x) for k, x in enumerate(digests)]  # sorted, so a heap
    children = {}
    while queue[0][0] <= levels:
        level, node = queue[0][:2]
        got = []
        while queue and queue[0][:2] == (level, node):
            got.append(heappop(queue)[3])
        children[level, node] = got
        heappush(queue, (level + 1, node // FAN, node, joint(got)))
    return queue[0][3], children


def proofs(digests: list[str], levels: int, above: str) -> list[str]:
    """The proof of each node, from those of a subtree's top.

    A proof has a part for each level, split by commas: the node's place among its siblings and
    their digests without its own.
    """
    _, children = sweep(digests, levels)
    waiting = {(levels, 0): above}
    for (level, node), got in reversed(children.items()):
        end = waiting.pop((level, node))
        for k in range(len(got)):
            part = f"{k}{''.join(got[:k] + got[k + 1:])}"
            waiting[level - 1, node * FAN + k] = f"{part},{end}" if end else part
    return [waiting[0, k] for k in range(len(digests))]


def folded(digest: str, proof: str) -> str:
    """The root that a leaf's digest leads to with its proof."""
    for part in proof.split(",") if proof else ():
        at = 1 + int(part[0]) * HEX
        digest = joint(part[1:at] + digest + part[at:])
    return digest


def siblings(proof: str) -> str:
    """All digests of a proof, from the leaf's siblings to the root's children."""
    return "".join(part[1:] for part in proof.split(","))


def _by_label(nodes: DataFrame, *first: str) -> DataFrame:
    """Nodes dealt out by whole subtrees of ``LEVELS`` levels, in order."""
    return nodes.repartitionByRange("tree", "subtree").sortWithinPartitions("tree", "subtree", *first, "place")


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """The nodes from which each round starts: the leaves first, the roots of all trees last."""
    ddl = f"{NODES}, own {leaves.schema['own'].dataType.simpleString()}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops() -> Iterator[tuple]:
            for (tree, subtree), rows in groupby(rows_of(batches), itemgetter(0, 4)):
                _, _, levels, digests, _ = zip(*rows, strict=True)
                now = min(levels[0], LEVELS)
                yield tree, subtree, levels[0] - now, sweep(digests, now)[0], None
        return batches_of(tops(), schema)

    rounds = [leaves]
    while (rounds[-1].agg(F.max("levels")).first()[0] or 0) > 0:
        nodes = rounds[-1].select("tree", "place", "levels", "digest", F.expr(SUBTREE))
        rounds.append(saved(_by_label(nodes).mapInArrow(climb, ddl), "merkle-nodes"))
    return rounds


def _handed_down(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes with their ``proof`` and the ``note`` of their tree, from those of the subtrees' tops."""
    ddl = f"{NODES}, own {nodes.schema['own'].dataType.simpleString()}, proof string, note string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lower() -> Iterator[tuple]:
            for _, rows in groupby(rows_of(batches), itemgetter(0, 8)):
                top, *own = rows
                below = proofs([r[3] for r in own], min(own[0][2], LEVELS), top[5])
                yield from ((*row[:5], proof, top[6]) for row, proof in zip(own, below, strict=True))
        return batches_of(lower(), schema)

    both = (nodes.select("*", F.lit(1).alias("kind"), F.expr(SUBTREE))
            .unionByName(tops.select("tree", "proof", "note", F.lit(0).alias("kind"), F.col("place").alias("subtree")), allowMissingColumns=True))
    order = ["tree", "place", "levels", "digest", "own", "proof", "note", "kind", "subtree"]
    return _by_label(both.select(*order), "kind").mapInArrow(deliver, ddl)


def _proven(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs, from those of the roots."""
    for nodes in reversed(rounds[1:-1]):
        tops = saved(_handed_down(nodes, tops), "merkle-proofs")
    return _handed_down(rounds[0], tops)


def _leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their place in their tree, and the number of levels above them."""
    levels = F.when(F.col("members") > 1, F.ceil(F.length(F.bin(F.col("members") - 1)) / FAN_BITS)).otherwise(0).cast("int")
    placed = numbered(rows, ["tree"], order)
    return saved(placed.select("tree", "place", levels.alias("levels"), "digest", F.struct(*order, *[c for c in rows.columns if c == "copy"]).alias("own")), "merkle-leaves")


@F.arrow_udf(StructType([StructField(c, StringType()) for c in ("proof_sha256", "folded_root")]))
def _checked(copy: pa.Array, proof: pa.Array) -> pa.Array:
    both = list(zip(copy.to_pylist(), proof.to_pylist(), strict=True))
    return pa.StructArray.from_arrays([pa.array([joint(siblings(p)) for _, p in both], pa.string()), pa.array([folded(c, p) for c, p in both], pa.string())],
                                      names=["proof_sha256", "folded_root"])


def verified_manifest(docs: DataFrame, leaf: Column, copy: Column, id: str = "doc_id", group: str = "lang") -> DataFrame:
    """Per document: its proof in the manifest, and whether a copy of it still fits there.

    ``leaf`` and ``copy`` are digests of the document as listed and as found later. Leaves stand
    in order of ``id`` (NULL first, then by digest), groups in order of their UTF-8 bytes (NULL,
    a group of its own, first). The result has ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof`` (see ``proofs``), ``proof_sha256`` (of all its digests), ``folded_root`` (to which
    the copy leads with the proof) and ``verified`` (equal to the root). Repeated rows are leaves
    of their own. No documents give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit("")).alias("tree")
    rounds = _rounds(_leaves(saved(docs.select(docs[id].alias("id"), tree, leaf.alias("digest"), copy.alias("copy")), "document-digests"), ["id", "digest"]))
    upper = _rounds(_leaves(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]))
    root = upper[-1].agg(F.max("digest")).first()[0]  # of one row

    top = upper[-1].select("tree", "place", F.lit("").alias("proof"), F.lit(None).cast("string").alias("note"))
    subroots = saved(_proven(upper, top).select(F.col("own.of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("note")), "merkle-proofs")
    proven = _proven(rounds, subroots).withColumn("checked", _checked("own.copy", "proof"))
    return proven.select(F.col("own.id").alias(id), F.col("digest").alias("leaf"), F.col("note").alias("subroot"), F.lit(root).alias("root"), "proof", "checked.*",
                         (F.col("checked.folded_root") == root).alias("verified"))
