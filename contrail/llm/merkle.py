"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Rows are leaves. Within each source they are ordered by id, and every sixteen
neighbours are hashed into one node until one is left; the sources' own digests
are joined the same way into the root. A row's proof is the list of its
siblings on every level, so anyone who holds the root can check a single row.

Rows are dealt to aligned blocks of 4096, which hash their lowest levels alone.
Above that, blocks work as in a butterfly network: in each round, groups of
sixteen exchange what they have, every block asking only the partner at its own
place in each neighbouring part of the tree, and every block hashes the common
ancestor itself. After the last round each block holds the root and the upper
part of its rows' proofs, so nothing has to be passed down again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.operators.ranking import sequential_rank

FANOUT = 16
#: Levels that a block of rows hashes alone, and the rows in a block.
LOW_LEVELS = 3
BLOCK = FANOUT**LOW_LEVELS

SIBLINGS = "array<struct<before:string,after:string>>"


def digest(text: str | Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text."""
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value; a null field is a dash."""
    values = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)))


def folded(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    leaf, siblings = (F.col(x) if isinstance(x, str) else x for x in (leaf, siblings))
    return F.aggregate(siblings, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_digest(siblings: str | Column) -> Column:
    """One digest for a whole proof: all siblings, level by level and from left to right."""
    siblings = F.col(siblings) if isinstance(siblings, str) else siblings
    return digest(F.array_join(F.transform(siblings, lambda x: F.concat(x["before"], x["after"])), ""))


def climb(nodes: Sequence[str], levels: int, whole: bool) -> tuple[list[str], list[list[tuple[str, str]]]]:
    """The nodes ``levels`` up, and on each level what stands before and after every starting node's own.

    With ``whole``, the nodes are a whole tree, which ends as soon as one node is left.
    """
    beside: list[list[tuple[str, str]]] = []
    nodes, width = list(nodes), 1  # width: starting nodes below one of the current ones
    n = len(nodes)
    for _ in range(levels):
        if whole and len(nodes) == 1:
            break
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        around = [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
        beside.append([around[i // width] for i in range(n)])
        nodes, width = [sha256("".join(run).encode()).hexdigest() for run in runs], width * FANOUT
    return nodes, beside


def _exchange(blocks: DataFrame, place: str, size: Column, width: int) -> DataFrame:
    """One round: blocks swap their nodes with up to fifteen partners and hash the common ancestor.

    ``place`` counts the blocks of a source, or the sources; ``size`` is how
    many there are and ``width`` how many of them one node stands for. Blocks
    that already hold the top of their tree keep what they have.
    """
    own = F.floor(F.col(place) / width)
    first = F.floor(own / FANOUT) * FANOUT
    last = F.least(first + FANOUT, F.ceil(size / width)) - 1
    begins = F.col("_part") * width
    # The last part of a tree may be smaller; its blocks then answer several askers.
    partner = (begins + F.pmod(F.col(place), F.least(F.lit(width), size - begins))).cast("long")
    to_source, to_block = (F.col("_source"), partner) if place == "_block" else (partner, F.lit(0).cast("long"))
    climbing = blocks.where(size > width)
    asked = climbing.withColumns({"_own": own, "_part": F.explode(F.sequence(first, last))})
    asked = asked.select("_source", "_block", "_part", (F.col("_part") - F.col("_own")).alias("_side"), to_source.alias("_to"), to_block.alias("_to_block"))
    answers = asked.join(climbing.select(F.col("_source").alias("_to"), F.col("_block").alias("_to_block"), "node"), ["_to", "_to_block"])
    runs = answers.groupBy("_source", "_block").agg(F.sort_array(F.collect_list(F.struct("_part", "_side", "node"))).alias("_run"))
    text = lambda keep: F.array_join(F.transform(F.filter("_run", keep), lambda x: x["node"]), "")
    runs = runs.select("_source", "_block", text(lambda x: x["_side"] < 0).alias("before"), text(lambda x: x["_side"] > 0).alias("after"))
    joined = climbing.join(runs, ["_source", "_block"]).withColumns({
        "node": digest(F.concat("before", "node", "after")), "siblings": F.concat("siblings", F.array(F.struct("before", "after"))),
    })
    return joined.select(*blocks.columns).unionByName(blocks.where(size <= width))


def manifest(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``rows`` with their source's digest ``subroot``, the ``root`` of all, and the proof ``siblings``.

    ``leaf`` holds each row's digest (see ``leaf_digest``). Within a source,
    rows go by id, null first, and rows of equal id by digest; rows equal in
    both may change places. Sources go by their bytes, null first. All other
    columns are carried along, so leave texts out. ``siblings`` lists, from
    the leaf's level to the root, what stands before and after the row's own
    node in its run. A table without rows has no root and gives no rows.
    """
    group = F.when(F.col(source).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    ordered = rows.withColumns({"_group": group, "_tie": F.monotonically_increasing_id()})
    ordered = sequential_rank(ordered, [F.col(key).asc_nulls_first(), F.col(leaf).asc()], ["_group"], "_place", F.col("_tie")).drop("_tie")
    ordered = ordered.withColumn("_block", F.floor((F.col("_place") - 1) / BLOCK).cast("long"))

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("_place")
        nodes, _ = climb(table[leaf].to_pylist(), LOW_LEVELS, table["_block"][0].as_py() == 0)
        return pa.table({"_group": table["_group"][:1], "_block": table["_block"][:1], "node": nodes})

    leaves = ordered.select("_group", "_block", "_place", leaf)
    tops = stored(leaves.groupBy("_group", "_block").applyInArrow(top, "_group string, _block long, node string"), "block-digests")
    sources = tops.groupBy("_group").agg(F.count(F.lit(1)).alias("_blocks"))
    sources = stored(sequential_rank(sources, [F.col("_group").asc()], name="_source").withColumn("_source", F.col("_source") - 1), "source-order")
    n_sources, most_blocks = sources.agg(F.count(F.lit(1)), F.max("_blocks")).first()
    blocks = tops.join(sources, "_group").withColumn("siblings", F.array().cast(SIBLINGS))
    for place, size, most in (("_block", F.col("_blocks"), most_blocks or 0), ("_source", F.lit(n_sources), n_sources)):
        width = 1
        while width < most:
            blocks = stored(_exchange(blocks, place, size, width), "butterfly")
            width *= FANOUT
        if place == "_block":
            blocks = blocks.withColumn("subroot", F.col("node"))
    return _with_proofs(ordered, blocks.select("_group", "_block", "subroot", F.col("node").alias("root"), "siblings"), rows, leaf)


def _with_proofs(ordered: DataFrame, blocks: DataFrame, rows: DataFrame, leaf: str) -> DataFrame:
    """Join each block's rows with what the block learned, and add the siblings inside the block."""
    names = rows.columns

    def proofs(table: pa.Table, block: pa.Table) -> pa.Table:
        table = table.sort_by("_place")
        _, levels = climb(table[leaf].to_pylist(), LOW_LEVELS, table["_block"][0].as_py() == 0)
        levels += [[(x["before"], x["after"])] * table.num_rows for x in block["siblings"][0].as_py()]
        pairs = [pair for of_row in zip(*levels, strict=True) for pair in of_row]
        beside = pa.StructArray.from_arrays([pa.array([x[i] for x in pairs], pa.string()) for i in (0, 1)], names=["before", "after"])
        edges = pa.array([i * len(levels) for i in range(table.num_rows + 1)], pa.int32())
        same = {name: pa.array([block[name][0].as_py()] * table.num_rows, pa.string()) for name in ("subroot", "root")}
        return pa.table({**{c: table[c] for c in names}, **same, "siblings": pa.ListArray.from_arrays(edges, beside)})

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema)
    both = ordered.groupBy("_group", "_block").cogroup(blocks.groupBy("_group", "_block"))
    return both.applyInArrow(proofs, f"{fields}subroot string, root string, siblings {SIBLINGS}")
