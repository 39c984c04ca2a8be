"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns with which one or more conversations begin.  The trie is a
burst trie.  A node below which many turns lie is a head: its conversations have been burst
apart by their next turn, and its figures come from joins and sums.  Whatever hangs below
the heads is a container of suffixes that fits a task; each task sorts its containers and
sweeps them into nodes.  So an opening that a third of all conversations share, and a
conversation with very many turns, are both taken apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Turns in a container before it bursts.
CONTAINER_TURNS = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()
# The opening that a node stands for is named by 128 bits, which all turns up to it add to.
PATH = ("a", "b")
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _schema(names: tuple[str, ...]) -> tuple[pa.Schema, str]:
    """Arrow and Spark types of rows that tasks return: whole numbers, and digests as text."""
    text = [name.endswith("sha256") for name in names]
    arrow = pa.schema([(name, pa.string() if t else pa.int64()) for name, t in zip(names, text)])
    return arrow, ", ".join(f"{name} {'string' if t else 'long'}" for name, t in zip(names, text))


SWEPT, SWEPT_SQL = _schema((*NODE, "up_a", "up_b"))
ENDS, ENDS_SQL = _schema((*PATH, "ends_sha256"))


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: its opening of so many turns, and the turns that follow."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", role.alias("role"), said.alias("said"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.select(F.col("conv_id").cast("long")))
    roots = ids.where("conv_id is not null").distinct().withColumn("kind", F.lit(0))
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "said")
    placed = rows.unionByName(roots, allowMissingColumns=True).select(
        "conv_id", "said", F.coalesce("words", F.lit(0).cast("long")).alias("words"),
        (F.row_number().over(order) - 1).cast("long").alias("depth"),
        (F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.row_number().over(order)).alias("below"),
    )
    along = Window.partitionBy("conv_id").orderBy("depth")
    own = {p: F.when(F.col("depth") > 0, F.xxhash64(F.lit(i), "depth", "said")).otherwise(0) for i, p in enumerate(PATH)}
    return placed.select(
        "conv_id", "depth", "below", "words",
        *[F.bit_xor(own[p]).over(along).alias(p) for p in PATH],
        *[own[p].alias(f"own_{p}") for p in PATH],
    ).select("conv_id", "depth", "below", "words", *PATH, *[F.col(p).bitwiseXOR(F.col(f"own_{p}")).alias(f"up_{p}") for p in PATH])


class _Container:
    """The nodes of one container, in the order in which its sorted suffixes reach them."""

    def __init__(self, up: tuple[int, int]):
        self.up, self.nodes, self.open = up, [], []

    def add(self, conv: int, suffix: list[dict]) -> None:
        shared = 0
        for index, step in zip(self.open, suffix):
            if self.nodes[index]["path"] != (step["a"], step["b"]):
                break
            shared += 1
        del self.open[shared:]
        for step in suffix[shared:]:
            parent = self.open[-1] if self.open else None
            self.open.append(len(self.nodes))
            self.nodes.append({"path": (step["a"], step["b"]), "depth": step["depth"], "words": step["words"], "parent": parent, "ends": []})
        self.nodes[self.open[-1]]["ends"].append(conv)

    def rows(self) -> Iterator[dict]:
        for node in self.nodes:
            ends = node["ends"]
            node |= {"n": len(ends), "least": min(ends, default=None), "children": 0, "leaves": 0, "saved": 0}
        for node in reversed(self.nodes):
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["n"] - 1) * node["words"]
            if node["parent"] is not None:
                parent = self.nodes[node["parent"]]
                parent["children"] += 1
                parent["n"] += node["n"]
                parent["leaves"] += node["leaves"]
                parent["saved"] += node["saved"]
                parent["least"] = node["least"] if parent["least"] is None else min(parent["least"], node["least"])
        for node in self.nodes:
            top = node["parent"] is None
            yield {
                "conv_id": node["least"], "depth": node["depth"], "parent_conv_id": None if top else self.nodes[node["parent"]]["least"],
                "n_convs": node["n"], "n_children": node["children"], "n_leaves": node["leaves"], "saved_tokens": node["saved"],
                "ends_sha256": hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest(),
                "up_a": self.up[0] if top else None, "up_b": self.up[1] if top else None,
            }


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn suffixes, sorted within their containers, into nodes; one container is held at a time."""
    top, container = None, None
    for batch in batches:
        done = []
        for conv, suffix, *up in zip(batch["conv_id"].to_pylist(), batch["suffix"], batch["up_a"].to_pylist(), batch["up_b"].to_pylist()):
            suffix = suffix.as_py()
            first = suffix[0]["a"], suffix[0]["b"]
            if top != first:
                done += container.rows() if container else []
                top, container = first, _Container(tuple(up))
            container.add(conv, suffix)
        yield pa.RecordBatch.from_pylist(done, SWEPT)
    if container:
        yield pa.RecordBatch.from_pylist(list(container.rows()), SWEPT)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node, sorted, as they stream by."""
    path, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id"))):
            if path == (a, b):
                digest.update(b",%d" % conv)
                continue
            if path:
                done.append(dict(zip(ENDS.names, (*path, digest.hexdigest()))))
            path, digest = (a, b), hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_pylist(done, ENDS)
    if path:
        yield pa.RecordBatch.from_pylist([dict(zip(ENDS.names, (*path, digest.hexdigest())))], ENDS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node of the prefix trie of all conversations, from the root without turns.

    ``turns`` has conv_id, turn, role and text; the turns of a conversation are ordered by ``turn``, null
    first, and equal numbers by role and content.  ``conversations`` may name further conv_ids, which
    then have no turns.  A null role or text is empty, rows without a conv_id are left out, repeated
    rows are turns of their own, other columns are ignored and no conversations give no rows.

    Per node: the smallest ``conv_id`` that begins with its turns, its ``depth`` in turns, the
    conv_id of its parent, how many conversations begin so, its children, the leaves below it
    or itself, the words that need not be kept twice below it, and the SHA-256 of the
    ids of conversations that end there, ascending and joined by commas.  A digest can't
    be split, so the ids that end in one node stream through one task; they are never held there.
    """
    steps = stored(_steps(turns, conversations), "trie-steps")
    sizes = steps.groupBy(*PATH).agg(
        F.sum(F.col("below") + 1).alias("size"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("depth").alias("depth"), F.first("words").alias("words"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
    )
    heads = stored(sizes.where(F.col("size") > container_turns).drop("size"), "trie-heads")
    marked = steps.join(heads.select(*PATH, F.lit(True).alias("head")), [*PATH], "left")

    step = F.struct("depth", *PATH, "words")
    suffixes = marked.where("head is null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(step)).alias("suffix"), F.min(F.struct("depth", "up_a", "up_b")).alias("top")
    )
    dealt = suffixes.select("conv_id", "suffix", "top.up_a", "top.up_b", F.col("suffix")[0]["a"].alias("_shard")).repartition("_shard")
    swept = stored(dealt.sortWithinPartitions("suffix", "conv_id").drop("_shard").mapInArrow(_sweep, SWEPT_SQL), "trie-nodes")

    tops = swept.where("up_a is not null")
    ups = tops.select("up_a", "up_b").unionByName(heads.where("depth > 0").select("up_a", "up_b"))
    children = ups.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = heads.join(children, [*PATH], "left").fillna(0, ["n_children"])
    # What a node adds to all heads above it is carried by its smallest conversation, which passes through them.
    own = counted.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    carried = own.unionByName(tops.select("conv_id", "depth", "n_leaves", "saved_tokens"))
    passed = marked.where("head").join(carried.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", "depth", *PATH)
    from_below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    totals = (
        carried.unionByName(passed, allowMissingColumns=True)
        .select(*PATH, F.sum("n_leaves").over(from_below).alias("n_leaves"), F.sum("saved_tokens").over(from_below).alias("saved_tokens"))
        .where("a is not null").groupBy(*PATH).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    ends = marked.where("head and below = 0").select(*PATH, "conv_id").repartition(*PATH).sortWithinPartitions(*PATH, "conv_id")
    digests = ends.mapInArrow(_digest_ends, ENDS_SQL)
    parents = heads.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    columns = [above if c == "parent_conv_id" else F.col(c) for c in NODE]
    upper = counted.join(totals, [*PATH]).join(digests, [*PATH], "left").fillna(NO_ENDS, ["ends_sha256"]).join(parents, ["up_a", "up_b"])
    lower = tops.drop("parent_conv_id").join(parents, ["up_a", "up_b"], "left")
    within = swept.where("up_a is null").select(*NODE)
    return within.unionByName(lower.select(columns)).unionByName(upper.select(columns))
