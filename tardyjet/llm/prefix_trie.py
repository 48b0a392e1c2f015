"""The trie of conversations that begin alike: which openings are shared, by how many, and what that saves.

Conversations are sorted by their turns and divided among range shards. In a shard, runs of turns are
laid out as padded matrices of turn ids and sorted column by column. Where a row first differs from
the one above it, new nodes of the trie start, and all figures of a node are sums over its run of
rows. Each shard knows the row before and after it, so a node that spans shards is started once and
its parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import stored
from tardyjet.session import bounded_broadcast

# Turns in a shard, about, and turns that are compared at once.
SHARD_TURNS = 1 << 17
COLUMNS = 16

_NO_TURN = np.iinfo(np.int64).min
_NOTHING = hashlib.sha256(b"").hexdigest()

_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECE = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int32())]
    + [(c, pa.int64()) for c in ["conv_id", "depth", "parent_conv_id", *_FIGURES]]
    + [("ends", pa.binary()), ("ends_sha256", pa.string())]
)
_PIECE_DDL = (
    "key binary, parent_key binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string"
)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id, position, role, text``; a row without a position only names a conversation,
    which may have no turns. Positions are distinct within a conversation and need no order or start.
    Other columns are ignored, rows without ``conv_id`` too; a null role or text is empty. No
    conversations give no rows.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id``
    (that of the opening without its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    openings that begin so, itself included), ``saved_tokens`` (words that need no second reading if
    everything that begins so is read as a tree) and ``ends_sha256`` (of the ids of the conversations that
    end there, ascending, joined by commas).

    Turns are compared by 126 bits of hashes. A task holds the hashes of a shard of conversations, not
    their texts; the longest conversation's hashes must fit.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "position",
        F.shiftright(F.xxhash64(role, text), 1).alias("a"),
        F.shiftright(F.xxhash64(text, F.lit(1), role), 1).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
            F.col("turns.words").alias("words"),
        )
    )
    rows = stored(rows, "trie-conversations")
    size = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = stored(
        rows.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "ids", "conv_id").withColumn("shard", F.spark_partition_id()),
        "trie-shards",
    )
    key = F.struct("ids", "conv_id")
    in_order = Window.orderBy("shard")  # one row per shard
    edges = (
        shards.groupBy("shard")
        .agg(F.min(key)["ids"].alias("first"), F.max(key)["ids"].alias("last"))
        .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    )
    pieces = stored(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_nodes_of_shard, _PIECE_DDL), "trie-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]

    # nodes that span shards are few; their parts are brought together in the shards' order
    spanning = pieces.where("key is not null").repartition("key").sortWithinPartitions("key", "shard")
    spanning = stored(spanning.mapInArrow(_merged, _PIECE_DDL), "trie-spanning")
    parents = bounded_broadcast(spanning.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    below = pieces.where("key is null and parent_key is not null").unionByName(spanning)
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    return pieces.where("key is null and parent_key is null").select(columns).unionByName(below.select(columns))


def _in_order(conv: np.ndarray, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by their turns and then by ``conv``, and how many turns each shares with the row above.

    ``COLUMNS`` turns are compared at a time; only rows that are equal so far go on.
    """
    order, shared = np.arange(len(conv)), np.full(len(conv), -1)
    tied, group, done = order.copy(), np.zeros(len(conv), dtype=np.int64), 0
    while len(tied):
        rows = order[tied]
        turn = done + np.arange(COLUMNS)
        there = turn < lengths[rows][:, None]
        at = np.where(there, starts[rows][:, None] + turn, 0)
        matrix = np.full((len(rows), COLUMNS, 2), _NO_TURN)
        matrix[there] = ids[at[there]]
        flat = matrix.reshape(len(rows), -1)
        by = np.lexsort((conv[rows], *flat.T[::-1], group))
        rows, matrix = rows[by], matrix[by]
        order[tied] = rows
        beside = np.append(False, group[1:] == group[:-1])
        changed = np.ones((len(rows), COLUMNS), dtype=bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed |= ~beside[:, None]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        common = np.minimum(done + (~changed).sum(axis=1), lengths[rows])
        shared[tied[beside]] = common[beside]
        done += COLUMNS
        group = np.cumsum(changed[:, -1]) - 1
        firsts = np.flatnonzero(changed[:, -1])
        open_ = (np.diff(firsts, append=len(rows)) > 1) & (np.maximum.reduceat(lengths[rows], firsts) > done)
        tied, group = tied[open_[group]], group[open_[group]]
    return order, shared


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(differs[0]) if len(differs) else n


def _turns(ids: pa.Scalar) -> np.ndarray | None:
    return ids.values.to_numpy().reshape(-1, 2) if ids.is_valid else None


def _path_keys(ids: np.ndarray, depth: int) -> list[bytes]:
    """A name for each opening of ``ids``, up to ``depth`` turns."""
    path = hashlib.blake2b(digest_size=16)
    keys = [path.digest()]
    for turn in ids[: max(depth, 0)]:
        path.update(turn.tobytes())
        keys.append(path.digest())
    return keys[: depth + 1]


def _nodes_of_shard(rows: pa.Table, edge: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    shard = rows["shard"][0].as_py()
    lists = rows["words"].combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    ids = rows["ids"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    words = np.append(0, np.cumsum(lists.flatten().to_numpy()))
    conv = rows["conv_id"].to_numpy()
    order, shared = _in_order(conv, ids, starts, lengths)
    conv, starts, lengths = conv[order], starts[order], lengths[order]

    first, last = (ids[starts[i] : starts[i] + lengths[i]] for i in (0, -1))
    before, after = _turns(edge["before"][0]), _turns(edge["after"][0])
    shared[0] = -1 if before is None else _common(before, first)
    beyond = -1 if after is None else _common(last, after)
    from_before, to_after = _path_keys(first, int(shared[0])), _path_keys(last, beyond)

    leaf = (np.append(shared[1:], beyond) < lengths).astype(np.int64)
    read_before = words[starts + np.maximum(shared, 0)]
    alive, depth, parts = np.arange(len(conv)), 0, []
    node_of, above, keys_above = np.zeros(len(conv), dtype=np.int64), None, {}
    while len(alive):
        begins = np.flatnonzero(np.append(True, shared[alive[1:]] < depth))
        sizes = np.diff(begins, append=len(alive))
        low = np.minimum.reduceat(conv[alive], begins)
        repeated = np.where(shared[alive] >= depth, read_before[alive] - words[starts[alive] + max(depth - 1, 0)], 0)
        splits = (shared[alive] <= depth) & (lengths[alive] > depth)
        ending = np.add.reduceat((lengths[alive] == depth).astype(np.int64), begins)
        keys = {}
        if depth < len(from_before):
            keys[0] = from_before[depth]
        if depth < len(to_after):
            keys[len(begins) - 1] = to_after[depth]
        ends, digests = [None] * len(begins), [_NOTHING] * len(begins)
        for i in np.flatnonzero(ending).tolist():
            ids_there = ",".join(map(str, conv[alive[begins[i] : begins[i] + ending[i]]].tolist())).encode()
            if i in keys:
                ends[i] = ids_there
            else:
                digests[i] = hashlib.sha256(ids_there).hexdigest()
        parent = node_of[alive[begins]]
        parts.append(
            pa.table(
                [
                    pa.array([keys.get(i) for i in range(len(begins))], pa.binary()),
                    pa.array([keys_above.get(i) for i in parent.tolist()], pa.binary()),
                    pa.array(np.full(len(begins), shard), pa.int32()),
                    low,
                    np.full(len(begins), depth),
                    pa.nulls(len(begins), pa.int64()) if above is None else above[parent],
                    sizes,
                    np.add.reduceat(splits.astype(np.int64), begins),
                    np.add.reduceat(leaf[alive], begins),
                    np.add.reduceat(repeated, begins),
                    pa.array(ends, pa.binary()),
                    pa.array(digests, pa.string()),
                ],
                schema=_PIECE,
            )
        )
        node_of[alive] = np.repeat(np.arange(len(begins)), sizes)
        above, keys_above = low, keys
        depth += 1
        alive = alive[lengths[alive] >= depth]
    return pa.concat_tables(parts)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of each node, which follow one another in the order of the shards."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": None, "ends_sha256": digest.hexdigest()}], schema=_PIECE)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield finished()
                node, digest, some = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for figure in _FIGURES:
                    node[figure] += part[figure]
            if part["ends"] is not None:
                digest.update(b"," + part["ends"] if some else part["ends"])
                some = True
    if node is not None:
        yield finished()
