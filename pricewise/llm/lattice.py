"""Near duplicates among vectors by hashing them to points of the E8 lattice."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed, share_by_id
from pricewise.llm.components import components

#: Vectors that the width of the cells is fitted on; all vectors are indexed.
SAMPLE = 2_000

#: Vectors compared at once.
BLOCK = 2_048

#: The steps from a lattice point to its 240 neighbours: two whole steps, or eight half ones with an even number of minuses.
WHOLE = [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
HALVES = [s for s in itertools.product((0.5, -0.5), repeat=8) if math.prod(s) > 0]
NEIGHBOURS = np.array([*WHOLE, *HALVES], float)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of whole numbers with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row of eight numbers: an even point, or one moved by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(x: np.ndarray, probes: int) -> np.ndarray:
    """Keys of the lattice point nearest to each row of ``x`` and of the ``probes`` next ones."""
    own = lattice_point(x)
    towards = (x - own) @ NEIGHBOURS.T - (NEIGHBOURS**2).sum(axis=1) / 2
    next_ones = np.argpartition(-towards, probes - 1, axis=1)[:, :probes]
    points = np.concatenate((own[:, None], own[:, None] + NEIGHBOURS[next_ones]), axis=1)
    odd = np.random.default_rng(8).integers(1, 1 << 62, 8, dtype=np.int64) | 1
    return ((2 * points).astype(np.int64) * odd).sum(axis=2)


def projected(units: np.ndarray, tables: int, width: float) -> np.ndarray:
    """Eight random projections for each table, in units of ``width`` and moved at random.

    A component's factors don't depend on how many follow it, so a vector that
    is padded with zeros has the same projections.
    """
    factors = np.random.default_rng(1).standard_normal((units.shape[1], tables * 8)) / width
    return units @ factors + np.random.default_rng(2).uniform(0, 2, tables * 8)


def unit_vectors(column: pd.Series) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones end in zeros."""
    out = np.zeros((len(column), max([1, *map(len, column)])))
    for at, v in enumerate(column):
        out[at, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def lattice_layout(sample: np.ndarray, n: int, cosine: float, recall: float) -> tuple[int, float, int]:
    """(tables, width, probes) with the least expected work for ``n`` vectors.

    For each width and number of probes, pairs made at exactly ``cosine`` tell
    how often one table brings such a pair together, and so how many tables
    reach ``recall``. Pairs of the sample tell how many candidates that makes.
    """
    rng = np.random.default_rng(3)
    one, other = rng.standard_normal((2, 4_000, 8))
    other = cosine * one + math.sqrt(1 - cosine**2) * other
    move = rng.uniform(0, 2, 8)
    best = (math.inf, (1, 1.0, 1))
    for width, probes in itertools.product((0.6, 0.8, 1.0, 1.3, 1.7), (1, 2, 4)):
        near = (cells(one / width + move, probes)[:, :, None] == cells(other / width + move, probes)[:, None]).any(axis=(1, 2)).mean()
        if near < 0.05:
            continue
        tables = max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - near, 1e-9))))
        _, sizes = np.unique(cells(projected(sample, 1, width), probes), return_counts=True)
        chance = (sizes * (sizes - 1.0)).sum() / max(1, len(sample) * (len(sample) - 1))
        cost = tables * n * ((1 + probes) * 500 + n * chance / 2)
        best = min(best, (cost, (tables, width, probes)))
    return best[1]


def least_reached(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least of the numbers ``a`` and ``b`` that each row and column is connected to by ``near``."""
    none = np.iinfo(np.int64).max
    before = -1
    while before != (before := int(a.sum() % none) + int(b.sum() % none)):
        b = np.minimum(b, np.where(near, a[:, None], none).min(axis=0))
        a = np.minimum(a, np.where(near, b, none).min(axis=1))
    return a, b


def connect(a: np.ndarray, b: np.ndarray, rows: pd.DataFrame, others: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links from the least vector of each connected set to its others: fewer than vectors, however dense the set is."""
    ends = [rows["node"].to_numpy(), others["node"].to_numpy()]
    near = a @ b.T >= cosine
    tops = least_reached(near, *ends) if near.any() else ends
    out = pd.DataFrame({"a": np.concatenate(tops), "b": np.concatenate(ends)})
    return out[out["a"] != out["b"]].drop_duplicates()


def degrees(a: np.ndarray, b: np.ndarray, rows: pd.DataFrame, others: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """How many vectors each of ``rows`` is linked with, copies counted; and each of ``others`` that is in a core."""
    near = a @ b.T >= cosine
    near &= rows["node"].to_numpy()[:, None] != others["node"].to_numpy()
    seen = [(rows["node"], near @ others["copies"].to_numpy(float))]
    core = others["core"].to_numpy(bool)
    seen.append((others["node"][core], rows["copies"].to_numpy(float) @ near[:, core]))
    return pd.concat([pd.DataFrame({"node": node, "n": n.astype(np.int64)}) for node, n in seen])


def within_groups(rows: DataFrame, compare, schema: str, cosine: float, block: int, job: str) -> tuple[DataFrame, DataFrame]:
    """What ``compare`` returns for the vectors ``v`` of each ``group``, and the cores of large groups.

    Groups of up to ``block`` vectors are compared whole. Of a larger one, all
    vectors within half the angle of its mean are linked with each other for
    certain: this core isn't compared. Blocks of the others meet blocks of all.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("size"))
    large = landed(sizes.where(F.col("size") > block), f"{job}-large")
    n = sizes.where("size > 1").agg(F.sum("size")).first()[0] or 0
    some = sizes.where(F.col("size").between(2, block)).select("group")
    few = rows.join(some, "group").withColumn("cell", F.pmod(F.xxhash64("group", F.lit(job)), F.lit(n // block + 1)))

    def whole(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("group", ignore_index=True).assign(core=False)
        units, group = unit_vectors(cell["v"]), cell["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(cell)]
        return pd.concat([compare(units[a:b], units[a:b], cell[a:b], cell[a:b], cosine) for a, b in itertools.pairwise(cuts)])

    found = few.groupBy("cell").applyInPandas(whole, schema)
    if large.isEmpty():
        return found, rows.limit(0).select("group", "node", "copies")

    many = rows.join(large, "group")
    mean = many.select("group", F.posexplode("v").alias("at", "x")).groupBy("group", "at").agg(F.avg(F.col("x").cast("double")).alias("x"))
    mean = mean.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("mean"))
    half = math.cos(math.acos(cosine) / 2 - 1e-6)

    @F.pandas_udf("boolean")
    def in_core(v: pd.Series, mean: pd.Series) -> pd.Series:
        both = unit_vectors(pd.concat([v, mean.map(lambda m: m if np.any(m) else [1.0])], ignore_index=True))
        return pd.Series(np.einsum("ij,ij->i", both[: len(v)], both[len(v) :]) >= half)

    parts = F.ceil(F.col("size") / block).cast("int")
    many = many.join(mean, "group").select("group", "node", "copies", "v", parts.alias("parts"), in_core("v", "mean").alias("core"))
    many = landed(many.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")), f"{job}-many")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rims = many.where("not core").select("group", F.col("part").alias("r")).distinct()
    full = many.withColumnRenamed("part", "q").join(rims, "group").drop("parts")
    rim = landed(many.where("not core"), f"{job}-rim").select("group", F.col("part").alias("r"), every.alias("q"), "node", "copies", "v")

    def meet(rim: pd.DataFrame, full: pd.DataFrame) -> pd.DataFrame:
        if rim.empty or full.empty:
            return pd.DataFrame(columns=[f.split()[0] for f in schema.split(", ")])
        both = unit_vectors(pd.concat([rim["v"], full["v"]], ignore_index=True))
        return compare(both[: len(rim)], both[len(rim) :], rim, full, cosine)

    met = rim.groupBy("group", "r", "q").cogroup(full.groupBy("group", "r", "q")).applyInPandas(meet, schema)
    return found.unionByName(met), many.where("core").select("group", "node", "copies")


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", recall: float = 0.98, block: int = BLOCK) -> DataFrame:
    """The near duplicates of each vector among those with its label.

    Vectors are projected at random and hashed to their nearest points of the
    E8 lattice, in several tables and also to neighbouring points. Those that
    share a point are compared; a pair at exactly ``cosine`` is found with a
    chance of ``recall``, a closer one with a higher chance. Links are counted
    by comparing all vectors of a connected set, so a link that no table found
    also counts if other links connect its ends.

    Returns a row per vector: the id, ``n_links`` (other vectors with a cosine
    of at least ``cosine``), ``component_id`` (the smallest id that links lead
    to) and ``kept`` (true for that one). Vectors that are null or zero, that
    hold null or non-finite components or have no label link with nothing.
    Shorter vectors end in zeros. Repeated rows are copies of each other.
    """
    v = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    key = [F.when(usable, F.xxhash64(F.lit(k), label_col, v)).alias(f"k{k}") for k in (1, 2)]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("v"), *key)
    same = rows.where("k1 is not null").groupBy("k1", "k2", "label", "v").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    distinct = landed(same.withColumn("node", F.monotonically_increasing_id()), "lattice-distinct")

    n = distinct.count()
    sample = distinct.where(share_by_id(F.col("node"), min(1.0, 1.5 * SAMPLE / max(n, 1)))).limit(SAMPLE).select("v").toPandas()["v"]
    tables, width, probes = lattice_layout(unit_vectors(sample), n, cosine, recall)

    @F.pandas_udf("array<long>")
    def keys(v: pd.Series) -> pd.Series:
        x = projected(unit_vectors(v), tables, width)
        return pd.Series(list(np.concatenate([cells(x[:, 8 * t : 8 * t + 8], probes) ^ t for t in range(tables)], axis=1)))

    probed = distinct.select("label", "node", "v", "copies", F.posexplode(keys("v")).alias("at", "key"))
    table = F.floor(F.col("at") / (probes + 1))
    probed = landed(probed.select(F.xxhash64("label", table, "key").alias("group"), "node", "v", "copies"), "lattice-probed")
    links, cores = within_groups(probed, connect, "a long, b long", cosine, block, "lattice-cells")
    tops = cores.groupBy("group").agg(F.min("node").alias("a"))
    links = links.unionByName(cores.join(tops, "group").select("a", F.col("node").alias("b")))
    found = landed(components(links), "lattice-components")
    found = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())

    joined = landed(distinct.join(found, "node").select(F.col("root").alias("group"), "node", "v", "copies", "first"), "lattice-joined")
    counted, cores = within_groups(joined.drop("first"), degrees, "node long, n long", cosine, block, "lattice-links")
    sums = cores.groupBy("group").agg(F.sum("copies").alias("all"))
    counted = counted.unionByName(cores.join(sums, "group").select("node", (F.col("all") - F.col("copies")).alias("n")))
    counted = counted.groupBy("node").agg(F.sum("n").alias("n"))
    least = joined.groupBy("group").agg(F.min("first").alias("least"))
    named = joined.join(least, "group").join(counted, "node").select("node", "least", "n")

    told = distinct.join(named, "node", "left").select("k1", "k2", F.coalesce("least", "first").alias("least"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    out = rows.select("id", "k1", "k2").join(told, ["k1", "k2"], "left")
    root = F.coalesce("least", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), F.coalesce(root == F.col("id"), F.lit(False)).alias("kept"))
