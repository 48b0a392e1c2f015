"""Hard negatives for contrastive training, read from blocks of vectors with zone maps.

Vectors are put in the order of a Hilbert curve, so that neighbours in space mostly stay neighbours,
and stored as Parquet rows of a block each, with the smallest and largest value per dimension.
Interval arithmetic on these bounds tells how large and how small an anchor's inner product with any
vector of a block can be. Only blocks that can hold a closer positive, or a negative within a window
of scores, are read for an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import stored

# Vectors in a stored block, anchors that are searched together, and zone maps that are compared at once.
BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
ZONES = 1024

# Tasks that read blocks; each takes its blocks one after the other.
MAX_TASKS = 4096

_CURVE_BITS = 2

_BLOCK_DDL = "block long, ids binary, labels binary, vectors binary, low array<long>, high array<long>, label_low long, label_high long"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The places along a Hilbert curve of rows of cell numbers from 0 to ``2**bits - 1``, as sortable bytes.

    The cell numbers are transformed dimension by dimension, for all rows at once, after Skilling
    (Programming the Hilbert curve, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        lower = bit - 1
        for axis in x:
            high = (axis & bit) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(high, lower, swap)
            axis ^= swap
        bit >>= 1
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip, bit = np.zeros(x.shape[1], dtype=np.int64), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    planes = np.concatenate([(x >> b) & 1 for b in reversed(range(bits))]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes, axis=0).T]


def hard_negatives(
    items: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest negatives in a window below the positive.

    ``items`` has ``vec_id, label, vector, is_anchor``, where ``vector`` is an array of whole numbers;
    nearness is the inner product, ties go to the smaller ``vec_id``. The positives of an anchor are the
    nearest other items of its label. Negatives have another label and a score from ``low_percent`` to
    ``high_percent`` of the positive's. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; where fewer fit, there are fewer rows.

    Rows with a null id, label or vector, or a null in the vector, take no part; a null ``is_anchor`` is
    false. Rows repeated in full count once, and a shorter vector counts as ending in zeros. All items are
    compared, in blocks, unless the bounds rule a block out.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    items = items.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"),
    ).where(usable & ~F.exists("vector", lambda x: x.isNull()))
    items = stored(items.distinct(), "negatives-items")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, anchors, width, longest, mean = items.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(square), F.avg(square)
    ).first()
    spark = items.sparkSession
    if not anchors or not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    # float64 products are exact as long as no sum can pass 2**53
    number = np.float64 if longest < 2.0**53 else np.int64
    spread = max(0.6745 * float(np.sqrt(mean / width)), 1e-300)  # a quarter of normally spread values lies above it

    @F.arrow_udf("binary")
    def curve(vectors: pa.Array) -> pa.Array:
        cells = np.digitize(_matrix(vectors, width), [-spread, 0, spread])
        return pa.array(hilbert_keys(cells, _CURVE_BITS), pa.binary())

    placed = items.withColumn("place", curve("vector"))

    def blocks_of(rows: DataFrame, size: int, total: int, purpose: str) -> DataFrame:
        ordered = rows.repartitionByRange(max(1, total // (4 * size)), "place", "vec_id").sortWithinPartitions("place", "vec_id")
        in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        ordered = stored(ordered.select("vec_id", "label", "vector", F.spark_partition_id().alias("part"), in_part.alias("at")), "negatives-order")
        # blocks run on across the parts, whatever their number
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        offsets = offsets.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
        block = F.floor((F.col("offset") + F.col("at")) / size).alias("block")
        numbered = ordered.join(F.broadcast(offsets), "part").select(block, "vec_id", "label", "vector")  # one offset per part
        return stored(numbered.groupBy("block").applyInArrow(lambda rows: _block_of(rows, width), _BLOCK_DDL), purpose)

    blocks = blocks_of(placed, BLOCK_ROWS, count, "negatives-blocks")
    groups = blocks_of(placed.where("is_anchor"), ANCHOR_ROWS, anchors, "negatives-anchors")
    groups = groups.select(F.col("block").alias("anchors"), F.struct("ids", "labels", "vectors").alias("group"))

    n_blocks = blocks.count()
    pages, tasks = -(-n_blocks // ZONES), min(n_blocks, MAX_TASKS)
    zone = F.struct("block", "low", "high", "label_low", "label_high")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(zone).alias("zones"))
    contents = blocks.select("block", F.struct("ids", "labels", "vectors").alias("content")).repartition(tasks, "block")

    def read(asked: DataFrame, search: _Search) -> DataFrame:
        """``asked`` (anchors, group, targets) against every block that can matter to one of the group's anchors."""
        every_page = asked.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page")
        chosen = every_page.select("anchors", "group", "targets", "zones").mapInArrow(search.choose, "anchors long, block long")
        wanted = chosen.join(asked, "anchors").repartition(tasks, "block").join(contents, "block")
        return wanted.select("anchors", "group", "targets", "content").mapInArrow(search.read, _FOUND_DDL)

    nothing = F.lit(None).cast("array<struct<at:int,id:long,score:long>>")
    near = read(groups.withColumn("targets", nothing), _Search(width, number, positives, None))
    by_anchor = Window.partitionBy("anchors", "at").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(by_anchor)).where(F.col("rank") <= positives)
    targets = near.groupBy("anchors").agg(F.collect_list(F.struct("at", "id", "score")).alias("targets"))
    asked = stored(groups.join(targets, "anchors"), "negatives-windows")
    found = read(asked, _Search(width, number, negatives, (low_percent, high_percent)))
    by_pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(by_pair))
        .where(F.col("rank") <= negatives)
        .select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )


_FOUND_DDL = "anchors long, at int, anchor_id long, positive_id long, positive_score long, id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _block_of(rows: pa.Table, width: int) -> pa.Table:
    """The rows of a block as one row, with the bounds of their values."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    vectors = _matrix(rows["vector"].combine_chunks(), width)
    row = {
        "block": rows["block"][0].as_py(),
        "ids": ids.tobytes(),
        "labels": labels.tobytes(),
        "vectors": vectors.tobytes(),
        "low": vectors.min(axis=0).tolist(),
        "high": vectors.max(axis=0).tolist(),
        "label_low": int(labels.min()),
        "label_high": int(labels.max()),
    }
    return pa.Table.from_pylist([row])


class _Search:
    """Chooses and reads blocks for groups of anchors.

    Without a ``window`` it looks for the ``k`` nearest of the anchor's own label; with one, for the ``k``
    nearest of other labels whose score lies in the window below each target.
    """

    def __init__(self, width: int, number: type, k: int, window: tuple[int, int] | None):
        self.width, self.number, self.k, self.window = width, number, k, window

    def _block(self, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(block["vectors"], dtype=np.int64).reshape(-1, self.width)
        return np.frombuffer(block["ids"], dtype=np.int64), np.frombuffer(block["labels"], dtype=np.int64), vectors.astype(self.number)

    def _windows(self, group: dict, targets: list[dict] | None) -> tuple[np.ndarray, ...]:
        """For each window: its anchor's row, the target's id and score, and the lowest and highest score in question."""
        ids, labels, vectors = self._block(group)
        if self.window is None:
            rows = np.arange(len(ids))
            target, score = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
            low, high = np.full(len(ids), np.iinfo(np.int64).min), np.full(len(ids), np.iinfo(np.int64).max)
        else:
            rows, target, score = (np.array([t[c] for t in targets], dtype=np.int64) for c in ("at", "id", "score"))
            low, high = -(-self.window[0] * score // 100), self.window[1] * score // 100
        # other anchors of the group are items too: the k-th best of them is a lower bound
        fits, scores = self._fitting(rows, low, high, (ids, labels, vectors), (ids, labels, vectors))
        if len(ids) >= self.k:
            kth = np.partition(np.where(fits, scores, np.iinfo(np.int64).min), len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            low = np.maximum(low, kth)
        return rows, target, score, low, high

    def _fitting(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, anchors: tuple, items: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Which items fit each window, and their scores."""
        scores = (anchors[2] @ items[2].T).astype(np.int64)[rows]
        same = anchors[1][rows][:, None] == items[1]
        fits = same & (anchors[0][rows][:, None] != items[0]) if self.window is None else ~same
        return fits & (scores >= low[:, None]) & (scores <= high[:, None]), scores

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that some anchor of a group must read."""
        for batch in batches:
            for row in batch.to_pylist():
                _, labels, vectors = self._block(row["group"])
                rows, _, _, low, high = self._windows(row["group"], row["targets"])
                block, least, most, label_low, label_high = (
                    np.array([z[c] for z in row["zones"]], dtype=np.int64) for c in ("block", "low", "high", "label_low", "label_high")
                )
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                least, most = least.T.astype(self.number), most.T.astype(self.number)
                largest, smallest = (up @ most + down @ least)[rows], (up @ least + down @ most)[rows]
                label = labels[rows][:, None]
                if self.window is None:
                    possible = (label_low <= label) & (label <= label_high)
                else:
                    possible = (label_low != label) | (label_high != label)
                needed = (possible & (largest >= low[:, None]) & (smallest <= high[:, None]) & (low <= high)[:, None]).any(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(needed.sum(), row["anchors"])), pa.array(block[needed])], ["anchors", "block"]
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best matches of each window in one block."""
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                anchors, items = self._block(row["group"]), self._block(row["content"])
                rows, target, score, low, high = self._windows(row["group"], row["targets"])
                fits, scores = self._fitting(rows, low, high, anchors, items)
                window, item = np.nonzero(fits)
                value = scores[window, item]
                order = np.lexsort((items[0][item], -value, window))
                window, item, value = window[order], item[order], value[order]
                begins = np.searchsorted(window, window)
                best = np.arange(len(window)) - begins < self.k
                window, item, value = window[best], item[best], value[best]
                at = rows[window]
                columns = [np.full(len(at), row["anchors"]), at.astype(np.int32), anchors[0][at], target[window], score[window]]
                columns += [items[0][item], value]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FOUND_COLUMNS)


_FOUND_COLUMNS = ["anchors", "at", "anchor_id", "positive_id", "positive_score", "id", "score"]
