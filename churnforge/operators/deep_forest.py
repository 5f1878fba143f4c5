"""Forests of deep trees, grown part by part.

A tree over a large table has nearly as many nodes as rows, so a forest fits neither one machine's memory nor
passes that keep a histogram for each node. Here the upper nodes of all trees are split by sums over the whole table, one pass for
each level, until few rows are left below a node. The rows of each such part are then brought together and the part is
finished in one task (Panda et al., 2009). The parts stay a distributed table; rows to be scored travel to them.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.session import materialize

#: Expected rows below a node from which on it is finished in one task.
PART_ROWS = 200_000
BLOCK_ROWS = 20_000
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
NODE = np.dtype([("feature", "u2"), ("bin", "u1"), ("left", "i4"), ("mean", "f8")])


def draw_weights(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn into a tree's bootstrap sample: Poisson(1) numbers that depend on its key alone."""
    z = keys.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ z >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(POISSON_CDF, (z ^ z >> np.uint64(31)) / 2.0**64, side="right").astype(np.float64)


def sum_cells(cell: np.ndarray, cells: int, w: np.ndarray, wy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells that hold rows, ascending, and the sums of ``w`` (above 0) and ``wy`` in each."""
    if cells <= 8 * len(cell):
        sums = np.bincount(cell, w, cells)
        found = np.flatnonzero(sums)
        return found, sums[found], np.bincount(cell, wy, cells)[found]
    # Few rows for many cells: sorting numbers that hold cell and row is faster than np.argsort.
    bits = len(cell).bit_length()
    order = np.sort(cell << bits | np.arange(len(cell)))
    cell, rows = order >> bits, order & (1 << bits) - 1
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[first], np.add.reduceat(w[rows], first), np.add.reduceat(wy[rows], first)


def best_splits(node: np.ndarray, bins: np.ndarray, w: np.ndarray, wy: np.ndarray, nodes: int, min_leaf: int,
                widths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the largest decrease in squared error by one feature, and the last bin that goes left.

    ``widths`` holds the number of bins at each node, by default 256; every node has rows. For labels 0 and 1 this is the
    best Gini split. Without a valid split the decrease is 0.
    """
    widths = np.full(nodes, 256) if widths is None else widths
    start = np.cumsum(widths) - widths
    cell, lw, ls = sum_cells(start[node] + bins, int(widths.sum()), w, wy)
    before = np.searchsorted(cell, start)
    size = np.diff(before, append=len(cell))
    ends = before + size - 1
    lw, ls = np.cumsum(lw), np.cumsum(ls)
    w0, s0 = np.concatenate([[0.0], lw[ends[:-1]]]), np.concatenate([[0.0], ls[ends[:-1]]])
    all_w, all_s = lw[ends] - w0, ls[ends] - s0
    # Only cells with others of their node after them can end a left side.
    inner = np.ones(len(cell), bool)
    inner[ends] = False
    inner = np.flatnonzero(inner)
    at = np.repeat(np.arange(nodes), size - 1)
    lw, ls = lw[inner] - w0[at], ls[inner] - s0[at]
    rw, rs = all_w[at] - lw, all_s[at] - ls
    gain = np.where((lw >= min_leaf) & (rw >= min_leaf), ls**2 / lw + rs**2 / rw - (all_s**2 / all_w)[at], 0.0)
    found, cut = np.zeros(nodes), np.zeros(nodes, np.int64)
    split = np.flatnonzero(size > 1)
    if len(split):
        found[split] = np.maximum.reduceat(gain, (before - np.arange(nodes))[split])
        first = np.flatnonzero(gain == found[at])[::-1]
        cut[at[first]] = cell[inner[first]] - start[at[first]]
    return found, cut


def tried_features(rng: np.random.Generator, nodes: int, width: int, tried: int) -> np.ndarray:
    return np.argsort(rng.random((nodes, width)), axis=1)[:, :tried]


def grow_part(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, tried: int, min_leaf: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """All nodes below one node, level by level, and each feature's decrease in squared error."""
    levels, decrease, made = [], np.zeros(x.shape[1]), 1
    widths, flat = x.max(axis=0).astype(np.int64) + 1, x.ravel()
    rows, wy = np.arange(0, x.size, x.shape[1]), w * y  # where each row begins in ``flat``
    wyy = wy * y
    node, count = np.zeros(len(x), np.int64), 1
    for level in range(depth + 1):
        weight, total, squares = (np.bincount(node, v, count) for v in (w, wy, wyy))
        nodes = np.zeros(count, NODE)
        nodes["left"], nodes["mean"] = -1, total / weight
        levels.append(nodes)
        spread = squares - total**2 / weight
        open_ = (spread > 1e-9 * np.maximum(squares, 1e-9)) & (weight >= 2 * min_leaf)
        if level == depth or not open_.any():
            break
        kept = np.flatnonzero(open_[node])
        rows, w, wy, wyy, node = rows[kept], w[kept], wy[kept], wyy[kept], (np.cumsum(open_) - 1)[node[kept]]
        numbers = np.flatnonzero(open_)
        gain, cut, feature = np.zeros(len(numbers)), np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        for choice in tried_features(rng, len(numbers), len(widths), tried).T:
            found, bin_ = best_splits(node, flat[rows + choice[node]], w, wy, len(numbers), min_leaf, widths[choice])
            better = found > gain
            gain, cut, feature = np.where(better, found, gain), np.where(better, bin_, cut), np.where(better, choice, feature)
        split = gain > 1e-9 * spread[numbers]
        rank = np.cumsum(split) - 1
        numbers = numbers[split]
        nodes["feature"][numbers], nodes["bin"][numbers] = feature[split], cut[split]
        nodes["left"][numbers] = made + 2 * np.arange(len(numbers))
        decrease += np.bincount(feature[split], gain[split], len(decrease))
        kept = np.flatnonzero(split[node])
        rows, w, wy, wyy, node = rows[kept], w[kept], wy[kept], wyy[kept], node[kept]
        node = 2 * rank[node] + (flat[rows + feature[node]] > cut[node])
        count = 2 * len(numbers)
        made += count
        if not count:
            break
    return np.concatenate(levels), decrease


def descend(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The number of the last node that each row reaches."""
    at = np.zeros(len(x), np.int64)
    going = np.arange(len(x)) if nodes["left"][0] >= 0 else np.array([], np.int64)
    while len(going):
        here = nodes[at[going]]
        at[going] = here["left"] + (x[going, here["feature"]] > here["bin"])
        going = going[nodes["left"][at[going]] >= 0]
    return at


def read_down(above: list[float], nodes: np.ndarray, x: np.ndarray, depths: set[int]) -> dict[int, np.ndarray]:
    """The mean of the node that each row of a part has reached after each of ``depths`` splits.

    ``above`` holds the means of the nodes above the part. So a tree can be read as one that was grown less deep.
    """
    found = {depth: np.full(len(x), above[depth]) for depth in depths if depth < len(above)}
    at, going = np.zeros(len(x), np.int64), np.arange(len(x))
    for depth in range(len(above), max(depths) + 1):
        if depth in depths:
            found[depth] = nodes["mean"][at]
        going = going[nodes["left"][at[going]] >= 0]
        here = nodes[at[going]]
        at[going] = here["left"] + (x[going, here["feature"]] > here["bin"])
    return found


@dataclass
class DeepForest:
    """``tops`` holds the upper nodes of each tree, ``parts`` (tree, part, nodes, decrease) what is below their leaves."""

    parts: DataFrame
    tops: list[np.ndarray]
    edges: list[np.ndarray]
    top_decrease: np.ndarray
    features: str = "features"
    seed: int = 42

    def importances(self) -> np.ndarray:
        """Each feature's share of a tree's decrease in impurity, averaged over the trees."""
        found = self.decreases()
        totals = found.sum(axis=1, keepdims=True)
        shares = np.divide(found, totals, out=np.zeros_like(found), where=totals > 0).sum(axis=0)
        return shares / (shares.sum() or 1.0)

    def decreases(self) -> np.ndarray:
        """How far the splits by each feature lower the squared error, for each tree."""
        sums = [F.sum(F.col("decrease")[i]).alias(f"d{i}") for i in range(len(self.edges))]
        found = self.top_decrease.copy()
        for row in self.parts.groupBy("tree").agg(*sums).collect():
            found[row["tree"]] += row[1:]
        return found

    def score(self, df: DataFrame, out: str = "score", unseen_by: str | None = None) -> DataFrame:
        """``df`` with the mean of the trees' leaves; with a key column ``unseen_by``, of the trees that didn't draw the row (null if all did)."""
        tops, seed, width = self.tops, self.seed, len(self.edges)
        number = f"_{out}_row"
        rows = materialize(df.withColumn(number, F.monotonically_increasing_id()))
        key = F.lit(0).cast("long") if unseen_by is None else F.xxhash64(unseen_by)
        blocks = pack_rows(rows.select(self.features, F.col(number).alias("y"), key.alias("key")), self.features, self.edges, "<i8")

        def send(batches):
            for block in (row for batch in batches for row in batch.itertuples()):
                x, numbers, keys = unpack(block, width, "<i8")
                for tree, top in enumerate(tops):
                    chosen = slice(None) if unseen_by is None else draw_weights(keys, tree, seed) == 0
                    bins, ids = x[chosen], numbers[chosen]
                    at = descend(top, bins)
                    yield pd.DataFrame([(tree, part, block.block, ids[at == part].tobytes(), bins[at == part].tobytes())
                                        for part in np.unique(at)], columns=["tree", "part", "block", "numbers", "x"])

        def reach(sent: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
            nodes = [np.frombuffer(n, NODE) for n in parts["nodes"][:len(sent)]] * len(sent)
            means = [n["mean"][descend(n, np.frombuffer(x, np.uint8).reshape(-1, width))].tobytes() for n, x in zip(nodes, sent["x"])]
            return sent[["tree", "part", "block", "numbers"]].assign(means=means)

        def add(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["tree", "part"])  # sums don't depend on the order of arrival
            ids, place = np.unique(np.frombuffer(b"".join(block["numbers"]), "<i8"), return_inverse=True)
            means = np.frombuffer(b"".join(block["means"]), "<f8")
            return pd.DataFrame({number: ids, out: np.bincount(place, means) / np.bincount(place)})

        tasks = 3 * df.sparkSession.sparkContext.defaultParallelism
        sent = blocks.mapInPandas(send, "tree int, part int, block long, numbers binary, x binary").repartition(tasks, "tree", "part")
        scores = (sent.groupBy("tree", "part").cogroup(self.parts.repartition(tasks, "tree", "part").groupBy("tree", "part"))
                  .applyInPandas(reach, "tree int, part int, block long, numbers binary, means binary")
                  .groupBy("block").applyInPandas(add, f"`{number}` long, `{out}` double"))
        return rows.join(scores, number, "left").drop(number)


def unpack(block, width: int, label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins, labels and keys of the rows of a block."""
    return np.frombuffer(block.x, np.uint8).reshape(-1, width), np.frombuffer(block.y, label), np.frombuffer(block.key, "<i8")


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def pack_rows(df: DataFrame, features: str, edges: list[np.ndarray], label: str) -> DataFrame:
    """Blocks of the rows of ``df`` (features, y, key): the bin of every feature in a byte, labels and keys."""

    def pack(batches):
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[first:first + BLOCK_ROWS]
                bins = to_bins(np.stack(rows["x"].to_numpy()), edges)
                yield pd.DataFrame({"block": [rows["id"].iloc[0]], "x": [bins.tobytes()], "y": [rows["y"].to_numpy(label).tobytes()],
                                    "key": [rows["key"].to_numpy("<i8").tobytes()]})

    numbered = df.select(vector_to_array(features).alias("x"), "y", "key", F.monotonically_increasing_id().alias("id"))
    return numbered.mapInPandas(pack, "block long, x binary, y binary, key binary")


def bin_edges(df: DataFrame, features: str, bins: int) -> list[np.ndarray]:
    """The values of each feature that rows are cut at: its quantiles, or all values if there are few."""
    x = df.select(vector_to_array(features).alias("x")).transform(materialize)
    width = x.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return []
    shares = F.array(*[F.lit(i / (bins - 1)) for i in range(bins)])
    found = x.agg(*[F.percentile_approx(F.col("x")[i], shares, 1000).alias(f"q{i}") for i in range(width)]).first()
    return [np.unique(values)[:-1] for values in found]


def split_tops(blocks: DataFrame, tops: list[np.ndarray], sizes: dict[tuple[int, int], float], width: int, tried: int, min_leaf: int,
               depth: int, seed: int) -> np.ndarray:
    """Split the upper nodes of all trees, in place, while more than ``PART_ROWS`` rows are below one; each feature's decrease by tree."""
    decrease = np.zeros((len(tops), width))
    wide = {key for key, size in sizes.items() if size > PART_ROWS}
    for level in range(depth):
        if not wide:
            break

        def count(batches):
            sums = {}
            for block in (row for batch in batches for row in batch.itertuples()):
                x, y, keys = unpack(block, width, "<f8")
                for tree in {tree for tree, _ in wide}:
                    w, at = draw_weights(keys, tree, seed), descend(tops[tree], x)
                    for node in (n for t, n in wide if t == tree):
                        here = np.flatnonzero((at == node) & (w > 0))
                        for f in tried_features(np.random.default_rng([seed, tree, node]), 1, width, tried)[0]:
                            b = x[here, f]
                            found = np.array([np.bincount(b, w[here], 256), np.bincount(b, w[here] * y[here], 256)])
                            sums[tree, node, f] = sums.get((tree, node, f), 0) + found
            yield pd.DataFrame([(*key, found.tobytes()) for key, found in sums.items()], columns=["tree", "node", "feature", "sums"])

        def choose(group: pd.DataFrame) -> pd.DataFrame:
            w, wy = sum(np.frombuffer(s, "<f8").reshape(2, 256) for s in group["sums"])
            bins = np.flatnonzero(w)
            gain, cut = best_splits(np.zeros(len(bins), np.int64), bins, w[bins], wy[bins], 1, min_leaf)
            left = slice(0, int(cut[0]) + 1)
            return pd.DataFrame({"tree": group["tree"].iloc[:1], "node": group["node"].iloc[0], "feature": group["feature"].iloc[0], "gain": gain,
                                 "cut": cut, "lw": w[left].sum(), "rw": w.sum() - w[left].sum(), "mean": wy.sum() / w.sum()})

        found = (blocks.mapInPandas(count, "tree int, node int, feature int, sums binary").groupBy("tree", "node", "feature")
                 .applyInPandas(choose, "tree int, node int, feature int, gain double, cut int, lw double, rw double, mean double")
                 .groupBy("tree", "node").agg(F.max(F.struct("gain", "feature", "cut", "lw", "rw", "mean")).alias("best")).collect())
        wide = set()
        for tree, node, best in sorted(found):
            if best["gain"] > 1e-9:
                top = tops[tree]
                top[node] = (best["feature"], best["cut"], len(top), best["mean"])
                wide |= {(tree, len(top) + side) for side, size in enumerate((best["lw"], best["rw"])) if size > PART_ROWS}
                tops[tree] = np.concatenate([top, np.array([(0, 0, -1, 0.0)] * 2, NODE)])
                decrease[tree, best["feature"]] += best["gain"]
    return decrease


@dataclass
class PackedRows:
    """Training rows in blocks, every feature as a bin between its ``edges``."""

    blocks: DataFrame
    edges: list[np.ndarray]
    rows: int


def pack_training(train: DataFrame, bins: int, features: str = "features", label: str = "label", key: str | None = None) -> PackedRows:
    """Rows that forests can be grown on. Those with the same ``key`` are drawn together; by default each row is drawn on its own."""
    keys = F.monotonically_increasing_id() if key is None else F.xxhash64(key)
    train = materialize(train.select(features, F.col(label).cast("double").alias("y"), keys.alias("key")))
    edges = bin_edges(train, features, bins)
    return PackedRows(materialize(pack_rows(train, features, edges, "<f8")), edges, train.count())


def fit_deep_forest(train: DataFrame, trees: int, tried: str, depth: int, min_leaf: int = 1, bins: int = 64, seed: int = 42,
                    features: str = "features", label: str = "label", key: str | None = None) -> DeepForest:
    """A forest of ``trees`` trees on bootstrap samples; ``tried`` features at each split: 'sqrt', 'all' or a number.

    Rows with the same ``key`` are drawn together; by default each row is drawn on its own.
    """
    return grow_forest(pack_training(train, bins, features, label, key), trees, tried, depth, min_leaf, seed, features)


def grow_forest(packed: PackedRows, trees: int, tried: str, depth: int, min_leaf: int = 1, seed: int = 42, features: str = "features") -> DeepForest:
    """The forest of :func:`fit_deep_forest` on packed rows, which serve any number of forests."""
    blocks, edges, width = packed.blocks, packed.edges, len(packed.edges)
    chosen = {"sqrt": math.ceil(math.sqrt(width)), "all": width}.get(tried) or int(tried)
    tops = [np.array([(0, 0, -1, 0.0)], NODE) for _ in range(trees)]
    decrease = split_tops(blocks, tops, {(tree, 0): packed.rows for tree in range(trees)}, width, chosen, min_leaf, depth, seed)

    def send(batches):
        for block in (row for batch in batches for row in batch.itertuples()):
            x, y, keys = unpack(block, width, "<f8")
            for tree, top in enumerate(tops):
                w = draw_weights(keys, tree, seed)
                at = np.where(w > 0, descend(top, x), -1)
                yield pd.DataFrame([(tree, part, block.block, *(v[at == part].tobytes() for v in (x, y, w.astype(np.uint8))))
                                    for part in np.unique(at) if part >= 0], columns=["tree", "part", "block", "x", "y", "w"])

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block")
        x, y, w = (np.frombuffer(b"".join(part[c]), kind) for c, kind in (("x", np.uint8), ("y", "<f8"), ("w", np.uint8)))
        tree, number = int(part["tree"].iloc[0]), int(part["part"].iloc[0])
        nodes, found = grow_part(x.reshape(-1, width), y, w.astype(np.float64), depth - len(path_above(tops[tree], number)), chosen, min_leaf,
                                 np.random.default_rng([seed, tree, number, 1]))
        return pd.DataFrame({"tree": [tree], "part": [number], "nodes": [nodes.tobytes()], "decrease": [found]})

    tasks = 3 * blocks.sparkSession.sparkContext.defaultParallelism
    parts = (blocks.mapInPandas(send, "tree int, part int, block long, x binary, y binary, w binary").repartition(tasks, "tree", "part")
             .groupBy("tree", "part").applyInPandas(grow, "tree int, part int, nodes binary, decrease array<double>"))
    return DeepForest(materialize(parts), tops, edges, decrease, features, seed)


def path_above(top: np.ndarray, node: int) -> list[int]:
    """The nodes on the way from the root to ``node``, without it."""
    path = []
    while node:
        node = int(np.flatnonzero((top["left"] == node) | (top["left"] == node - 1) & (top["left"] > 0))[0])
        path.append(node)
    return path[::-1]


def save_forest(forest: DeepForest, path: str) -> None:
    """Write ``forest`` under a new ``path``."""
    forest.parts.write.parquet(f"{path}/parts")
    rest = {"tops": [top.tolist() for top in forest.tops], "edges": [e.tolist() for e in forest.edges],
            "top_decrease": forest.top_decrease.tolist(), "features": forest.features, "seed": forest.seed}
    forest.parts.sparkSession.createDataFrame([(json.dumps(rest),)], "rest string").coalesce(1).write.text(f"{path}/rest")


def load_forest(spark: SparkSession, path: str) -> DeepForest:
    """Read a forest written by :func:`save_forest`."""
    rest = json.loads(spark.read.text(f"{path}/rest").first()[0])
    tops = [np.array([tuple(node) for node in top], NODE) for top in rest["tops"]]
    return DeepForest(spark.read.parquet(f"{path}/parts"), tops, [np.array(e) for e in rest["edges"]], np.array(rest["top_decrease"]),
                      rest["features"], rest["seed"])
