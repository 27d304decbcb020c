"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels.

Similarity is the inner product of integer vectors.  A row that is nearly as
similar to the anchor as the positive may be a mislabelled positive, and one
that is far less similar teaches little, so negatives come from a window of
scores relative to the positive's.

Vectors lie in a tree.  Each of its nodes holds split points, and a vector
belongs to the nearest of them.  For every pair of siblings the node knows how
near and how far the vectors under one are from the split point of the other.
A window of scores is a ring around the anchor, and a subtree whose distances
cannot meet the ring is left out.  All vectors of the leaves that remain are
compared exactly, so the tree decides how much is read, not what is found.

The tree is laid out on a bounded sample.  Spark files all vectors under its
leaves in the shared folder, and each search task reads the leaves that its
block of anchors needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.files import open_folder

# Split points of a node, and rows that a leaf is meant to hold.
SPLITS = 16
LEAF_ROWS = 4096
# The sample that shapes the tree: at most so many rows, and so many numbers in all.
SAMPLE_ROWS, SAMPLE_NUMBERS = 20_000, 4 << 20
# A part of the sample smaller than this is not split further.
_LEAST_SAMPLE = 8
# Anchors that a task searches for at once, and rows it compares them with at once.
ANCHOR_BLOCK, ROW_BLOCK = 1024, 2048
# Rows that a file of the index is meant to hold.
_FILE_ROWS = 32_768

SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Node:
    points: np.ndarray
    heights: np.ndarray
    children: list[int]  # a node's place, or -1 - a leaf's
    # least[i, j] and most[i, j]: distances from split point i to the vectors under child j.
    least: np.ndarray
    most: np.ndarray


@dataclass
class Tree:
    """Vectors of any length lie on a sphere: one more coordinate, the height, makes up for what they are short of its radius.

    On it, the nearer a vector is to an anchor, the greater is their inner product.
    """

    size: int
    radius: float
    nodes: list[Node] = field(default_factory=list)
    leaves: int = 0

    def heights(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius**2 - np.einsum("ij,ij->i", rows, rows), 0))

    def distances(self, rows: np.ndarray, heights: np.ndarray, node: Node) -> np.ndarray:
        """From each row to each split point."""
        square = np.einsum("ij,ij->i", rows, rows) + heights**2
        return np.sqrt(np.maximum(square[:, None] + self.radius**2 - 2 * (rows @ node.points.T + np.outer(heights, node.heights)), 0))

    def grow(self, rows: np.ndarray, leaf_rows: float) -> int:
        """Make a subtree for sampled rows; its place as in ``Node.children``."""
        rng = np.random.default_rng(len(self.nodes))
        picked = np.unique(rows[rng.choice(len(rows), min(len(rows), 3 * SPLITS), replace=False)], axis=0) if len(rows) else rows
        if len(rows) <= max(leaf_rows, _LEAST_SAMPLE) or len(picked) < 2:
            self.leaves += 1
            return -self.leaves
        # Points far from each other: each next one is the farthest from those before it.
        chosen = [int(rng.integers(len(picked)))]
        apart = np.full(len(picked), np.inf)
        while len(chosen) < min(SPLITS, len(picked)):
            apart = np.minimum(apart, np.square(picked - picked[chosen[-1]]).sum(axis=1))
            chosen.append(int(apart.argmax()))
        points = picked[chosen]
        unknown = np.full((len(points), len(points)), np.inf)
        node, place = Node(points, self.heights(points), [], unknown, -unknown), len(self.nodes)
        self.nodes.append(node)
        nearest = self.distances(rows, self.heights(rows), node).argmin(axis=1)
        node.children = [self.grow(rows[nearest == k], leaf_rows) for k in range(len(points))]
        return place

    def descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node that rows pass: its place, the rows, their distances from its split points, and the nearest one."""
        heights, todo = self.heights(rows), [(0, np.arange(len(rows)))] if self.nodes else []
        while todo:
            place, own = todo.pop()
            node = self.nodes[place]
            found = self.distances(rows[own], heights[own], node)
            nearest = found.argmin(axis=1)
            yield place, own, found, nearest
            todo += [(child, own[nearest == k]) for k, child in enumerate(node.children) if child >= 0 and (nearest == k).any()]

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), np.int32)
        for place, own, _, nearest in self.descend(rows):
            out[own] = -1 - np.array(self.nodes[place].children)[nearest]
        return out

    def rings(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest distance that each leaf's vectors can have from each anchor."""
        low, high = np.zeros((len(anchors), self.leaves)), np.full((len(anchors), self.leaves), np.inf)
        flat, todo = np.zeros(len(anchors)), []
        if self.nodes:
            todo = [(0, flat, high[:, 0].copy())]
        while todo:
            place, above_low, above_high = todo.pop()
            node = self.nodes[place]
            own = self.distances(anchors, flat, node)
            for k, child in enumerate(node.children):
                least = np.maximum(above_low, np.maximum(node.least[:, k] - own, own - node.most[:, k]).max(axis=1))
                most = np.minimum(above_high, (own + node.most[:, k]).min(axis=1))
                if child < 0:
                    low[:, -1 - child], high[:, -1 - child] = least, most
                else:
                    todo.append((child, least, most))
        slack = 1e-5 * self.radius
        return low - slack, high + slack


class Best:
    """The greatest scores of each anchor, equal ones by id."""

    def __init__(self, anchors: int, size: int):
        self.scores = np.full((anchors, size), -np.inf)
        self.ids = np.zeros((anchors, size), np.int64)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a row of scores for each of some anchors; minus infinity is no score."""
        size = self.scores.shape[1]
        enough = np.maximum(self.scores[anchors, -1:], np.finfo(float).min)
        hits = scores >= enough
        if hits.sum() > 4 * size * len(anchors) and scores.shape[1] > size:
            hits &= scores >= np.partition(scores, -size, axis=1)[:, -size, None]
        own, column = np.nonzero(hits)
        if not len(own):
            return
        changed = np.unique(own)
        rows = np.concatenate([np.repeat(changed, size), own])
        score = np.concatenate([self.scores[anchors[changed]].ravel(), scores[own, column]])
        name = np.concatenate([self.ids[anchors[changed]].ravel(), ids[column]])
        order = np.lexsort((name, -score, rows))
        first = np.searchsorted(rows[order], changed)
        kept = order[first[:, None] + np.arange(size)]
        self.scores[anchors[changed]], self.ids[anchors[changed]] = score[kept], name[kept]


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _leaf_rows(folder: str, leaf: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors under a leaf, block by block."""
    files, path = open_folder(folder)
    for found in files.get_file_info(fs.FileSelector(f"{path}/leaf={leaf}", allow_not_found=True)):
        if found.path.endswith(".parquet"):
            with files.open_input_file(found.path) as source:
                for part in pq.ParquetFile(source).iter_batches(ROW_BLOCK, columns=["vec_id", "label", "vector"]):
                    yield part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], size)


@dataclass
class Search:
    """What search tasks know: the tree, its files, how many to find, and the window in percent of the positive's score."""

    tree: Tree
    folder: str
    positives: int
    negatives: int
    window: tuple[int, int]

    def run(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
        low, high = self.tree.rings(anchors)
        square = np.einsum("ij,ij->i", anchors, anchors)[:, None] + self.tree.radius**2
        distance = lambda scores: np.sqrt(np.maximum(square - 2 * scores, 0))
        # Leaves that may hold the nearest rows come first, for what they hold rules out others.
        leaves = np.argsort(low.mean(axis=0), kind="stable").tolist()

        near = Best(len(ids), self.positives)
        for leaf in leaves:
            rows = np.flatnonzero(low[:, leaf] <= distance(near.scores[:, -1:])[:, 0])
            for other, label, vectors in _leaf_rows(self.folder, leaf, self.tree.size) if len(rows) else ():
                fit = (labels[rows, None] == label) & (ids[rows, None] != other)
                near.offer(rows, np.where(fit, anchors[rows] @ vectors.T, -np.inf), other)

        known = near.scores > -np.inf
        whole = np.where(known, near.scores, 0).astype(np.int64)
        least = np.where(known, -(-self.window[0] * whole // 100), np.inf)
        most = np.where(known, self.window[1] * whole // 100, -np.inf)
        inner = distance(np.where(known, most, 0))
        hard = [Best(len(ids), self.negatives) for _ in range(self.positives)]
        for leaf in leaves:
            least = np.maximum(least, np.stack([x.scores[:, -1] for x in hard], axis=1))
            meets = (least <= most) & (low[:, leaf, None] <= distance(np.where(known, least, 0))) & (high[:, leaf, None] >= inner)
            rows = np.flatnonzero(meets.any(axis=1))
            for other, label, vectors in _leaf_rows(self.folder, leaf, self.tree.size) if len(rows) else ():
                scores = np.where((labels[rows, None] != label) & (ids[rows, None] != other), anchors[rows] @ vectors.T, -np.inf)
                for k, best in enumerate(hard):
                    fit = (scores >= least[rows, k, None]) & (scores <= most[rows, k, None])
                    best.offer(rows, np.where(fit, scores, -np.inf), other)

        found = np.stack([x.scores for x in hard], axis=1)
        row, positive, rank = np.nonzero(found > -np.inf)
        columns = (
            ids[row],
            near.ids[row, positive],
            (rank + 1).astype(np.int32),
            np.stack([x.ids for x in hard], axis=1)[row, positive, rank],
            whole[row, positive],
            found[row, positive, rank].astype(np.int64),
        )
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in SCHEMA.split(", ")])


def _usable(vectors: DataFrame) -> DataFrame:
    whole = "transform(embedding, x -> cast(floor(256 * cast(x as double)) as double))"
    finite = "forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    given = vectors.where(f"vec_id is not null and label is not null and embedding is not null and {finite}")
    return given.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.expr(whole).alias("vector"))


def _build(rows: DataFrame, folder: str) -> Tree:
    """Lay the tree out, file all rows under its leaves in ``folder``, and measure the ranges between siblings."""
    length = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
    count, size, radius = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    tree = Tree(size or 0, radius or 0.0)
    share = min(1.0, SAMPLE_ROWS / max(1, count), SAMPLE_NUMBERS / max(1, count * tree.size))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("vector").toArrow()
    tree.grow(_matrix(sample["vector"].combine_chunks(), tree.size), LEAF_ROWS * share)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf(_matrix(batch["vector"], tree.size))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, _, distances, nearest in tree.descend(_matrix(batch["vector"], tree.size)):
                for child in np.unique(nearest):
                    own = distances[nearest == child]
                    columns = {"node": node, "child": child, "point": np.arange(own.shape[1]), "least": own.min(axis=0), "most": own.max(axis=0)}
                    yield pa.RecordBatch.from_pydict({k: pa.array(np.broadcast_to(v, own.shape[1])) for k, v in columns.items()})

    placed = rows.mapInArrow(place, "vec_id long, label long, vector array<double>, leaf int")
    # Ranges of leaf and id, so that a crowded leaf is cut into several files.
    files = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // _FILE_ROWS))
    placed.repartitionByRange(files, "leaf", "vec_id").write.partitionBy("leaf").parquet(folder)
    # A row for each pair of siblings; their number is bounded by the sample.
    ranges = rows.mapInArrow(measure, "node long, child long, point long, least double, most double")
    for r in ranges.groupBy("node", "child", "point").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        tree.nodes[r.node].least[r.point, r.child], tree.nodes[r.node].most[r.point, r.child] = r.least, r.most
    return tree


def mine_hard_negatives(
    vectors: DataFrame, folder: str, anchors: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Mine negatives for the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) that meet the SQL condition ``anchors``.

    A component ``x`` counts as the integer ``floor(256 * x)``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the result has the ``negatives`` rows of other labels with
    the highest scores within the ``window``, in percent of the positive's score;
    equal scores go by ``vec_id``.  All of them are returned if there are fewer.
    The index is written to ``folder``, a new one that all workers reach.

    Rows take no part if their id, label, vector or any component is null, or a
    component is not finite.  Shorter vectors count as ending in zeros.  Repeated
    rows each take part, but none as its own positive or negative.  Other columns
    are ignored.  Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    tree = _build(_usable(vectors), folder)
    search = Search(tree, folder, positives, negatives, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b.slice(k, ANCHOR_BLOCK) for b in batches for k in range(0, len(b), ANCHOR_BLOCK)):
            yield search.run(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], tree.size))

    wanted = spark.read.schema("vec_id long, label long, vector array<double>, leaf int").parquet(folder).where(anchors)
    tasks = max(spark.sparkContext.defaultParallelism, -(-wanted.count() // ANCHOR_BLOCK))
    # Anchors of one leaf need much the same leaves.
    return wanted.repartitionByRange(tasks, "leaf", "vec_id").select("vec_id", "label", "vector").mapInArrow(run, SCHEMA)
