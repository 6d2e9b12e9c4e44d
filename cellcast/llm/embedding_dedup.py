"""Near-duplicate vectors by a pruned neighbour graph that is built in overlapping shards.

Every vector joins the shards of its nearest few centres.  Centres lie more
than twice the link range apart, so a dense group has one centre at most and
falls into the same shards as a whole.  An audit against all vectors tells
whether linked vectors share a shard; if not, fewer centres make larger shards,
in the end a single one.  Each shard builds a
graph whose lists are pruned to neighbours in different directions; the lists
of a vector from all its shards are united.  A greedy search then walks from
the shard's medoid to each vector and, once within range, expands through
everything in range.  Links are verified in double precision.  A shard audits
its search against brute force on some of its vectors and widens it until
enough of their links are found.  Where the widest search still misses too many,
or the links are too many to hold, blocks of vectors are compared whole and only
the sums are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored
from cellcast.llm.components import connected_components, local_labels

SHARD = 1500  # vectors that a shard should hold; a larger one is searched in pairs of blocks
MAX_CENTRES = 8192  # bound of the centres that travel with the tasks
OVERLAP = 3  # shards of each vector
NEAREST, RANDOM, DEGREE = 40, 8, 24  # candidates and length of a pruned list
ALPHA = 1.2  # how much nearer a kept neighbour must be to stand in for another
BEAMS, AUDITED, RECALL = (8, 16, 32, 64), 64, 0.98
PLACED = 512  # vectors whose links are looked up among all vectors, to audit the shards
MOST_HITS = 1 << 22  # links, in both directions, that a search may hold


def pruned_lists(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """Neighbour positions (-1: none) of unit vectors, at most DEGREE for each.

    Candidates are the nearest vectors and a few random ones.  The nearest
    candidate is kept, and all that lie clearly nearer to it than to the vector
    itself are dropped; so on with the rest.
    """
    n = len(x)
    lists = np.full((n, DEGREE), -1)
    if n < 2:
        return lists
    some = np.random.default_rng(seed).integers(0, n, (n, RANDOM))
    near = min(NEAREST, n - 1)
    for at in range(0, n, 256):
        own = np.arange(at, min(at + 256, n))
        likeness = x[own] @ x.T
        likeness[np.arange(len(own)), own] = -np.inf
        found = np.concatenate([np.argpartition(-likeness, near - 1, axis=1)[:, :near], some[own]], axis=1)
        far = 1 - np.take_along_axis(likeness, found, axis=1)
        order = np.argsort(far, axis=1, kind="stable")
        found, far = np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)
        between = 1 - np.einsum("nid,njd->nij", x[found], x[found], optimize=True)
        alive, rows = np.isfinite(far), np.arange(len(own))
        for place in range(DEGREE):
            first = alive.argmax(axis=1)
            has = alive[rows, first]
            lists[own[has], place] = found[rows, first][has]
            alive &= (ALPHA * between[rows, first] > far) & has[:, None]
            alive[rows, first] = False
    return lists


def search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``queries``, vector) with a cosine of about ``least`` or more that the graph leads to."""
    medoid = int((x @ x.mean(axis=0)).argmax())
    q, rows = x[queries], np.arange(len(queries))
    seen = np.zeros((len(queries), len(x) + 1), dtype=bool)
    seen[:, -1] = True  # the place of missing neighbours
    seen[:, medoid] = True
    best = np.full((len(queries), beam), -1)
    likeness = np.full((len(queries), beam), -np.inf)
    closed = np.ones((len(queries), beam), dtype=bool)
    best[:, 0], likeness[:, 0], closed[:, 0] = medoid, q @ x[medoid], False
    hits_q, hits_v = [rows[likeness[:, 0] >= least]], [np.full((likeness[:, 0] >= least).sum(), medoid)]
    while not closed.all():
        active = np.flatnonzero(~closed.all(axis=1))
        pick = np.where(closed[active], -np.inf, likeness[active]).argmax(axis=1)
        closed[active, pick] = True
        near = graph[best[active, pick]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.where(new, np.einsum("nrd,nd->nr", x[near], q[active]), -np.inf)
        a, b = np.nonzero(found >= least)
        hits_q.append(active[a])
        hits_v.append(near[a, b])
        every = np.concatenate([likeness[active], found], axis=1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        likeness[active] = np.take_along_axis(every, top, axis=1)
        best[active] = np.take_along_axis(np.concatenate([best[active], near], axis=1), top, axis=1)
        closed[active] = np.take_along_axis(np.concatenate([closed[active], ~new], axis=1), top, axis=1)
    # Each vector is in range of itself, which opens its own neighbourhood as well.
    fresh = ~seen[rows, queries]
    seen[rows, queries] = True
    hits_q.append(rows[fresh])
    hits_v.append(queries[fresh])
    at_q, at_v = np.concatenate(hits_q), np.concatenate(hits_v)
    all_q, all_v = [at_q], [at_v]
    while len(at_q):
        next_q, next_v = [], []
        for i in range(0, len(at_q), 4096):
            near, who = graph[at_v[i : i + 4096]].ravel(), np.repeat(at_q[i : i + 4096], graph.shape[1])
            new = ~seen[who, near]
            who, near = who[new], near[new]
            _, once = np.unique(who * seen.shape[1] + near, return_index=True)
            who, near = who[once], near[once]
            seen[who, near] = True
            hit = np.einsum("nd,nd->n", x[near], q[who]) >= least
            next_q.append(who[hit])
            next_v.append(near[hit])
        at_q, at_v = np.concatenate(next_q), np.concatenate(next_v)
        all_q.append(at_q)
        all_v.append(at_v)
    return np.concatenate(all_q), np.concatenate(all_v)


def audited_search(x: np.ndarray, graph: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Search for all vectors, with a wider beam while an audit against brute force misses too many links.

    None if the widest beam misses too many as well, or if the links are too many to hold.
    """
    some = np.unique(np.linspace(0, len(x) - 1, AUDITED).astype(int))
    linked = x[some] @ x.T >= least
    linked[np.arange(len(some)), some] = False
    truth = linked.sum()
    if truth * len(x) > MOST_HITS * len(some):
        return None
    for beam in BEAMS:
        a, b = search(x, graph, some, least, beam)
        if (some[a] != b).sum() >= RECALL * truth:
            break
    else:
        return None
    parts = [np.arange(i, min(i + 1024, len(x))) for i in range(0, len(x), 1024)]
    found = [search(x, graph, part, least, beam) for part in parts]
    return np.concatenate([part[a] for part, (a, _) in zip(parts, found)]), np.concatenate([b for _, b in found])


def compare_blocks(
    x: np.ndarray, least: float, one: np.ndarray, two: np.ndarray, copies: np.ndarray, shards: np.ndarray, shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the links between the positions ``one`` and ``two``, and the smallest position each reaches over them.

    Both are the same or have nothing in common.  Links of vectors that also
    share an earlier shard carry no weight.
    """
    weight, label, others, same = np.zeros(len(x)), np.arange(len(x)), x[two].T, np.array_equal(one, two)
    for at in range(0, len(one), 512):
        own = one[at : at + 512]
        linked = x[own] @ others >= least
        if same:
            linked &= own[:, None] < two
        a, b = np.nonzero(linked & (label[own][:, None] != label[two]))
        label = local_labels(len(x), np.concatenate([np.arange(len(x)), own[a]]), np.concatenate([label, two[b]]))
        for earlier in np.unique(shards[own][shards[own] < shard]):
            linked[np.ix_((shards[own] == earlier).any(axis=1), (shards[two] == earlier).any(axis=1))] = False
        weight[own] += linked @ copies[two]
        weight[two] += copies[own] @ linked
    return weight, label


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids, lists = rows["id"].to_numpy(), pruned_lists(_unit(rows["vector"]).astype(np.float32))
    return pd.DataFrame({"id": ids, "near": [ids[own[own >= 0]] for own in lists]})


def _links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per vector of one shard (or pair of blocks): weight of its links counted here, and the smallest id it reaches."""
    rows = rows.sort_values("id", ignore_index=True)
    ids, x = rows["id"].to_numpy(), _unit(rows["vector"])
    sizes = [len(v) for v in rows["near"]]
    who, near = np.repeat(np.arange(len(ids)), sizes), np.concatenate(rows["near"].tolist())
    at = np.searchsorted(ids, near).clip(max=len(ids) - 1)
    held = ids[at] == near
    ends = np.unique(np.concatenate([np.stack([who[held], at[held]]), np.stack([at[held], who[held]])], axis=1), axis=1)
    # United lists, links in both directions, nearest first; the widest list sets the width.
    far = np.concatenate([-np.einsum("nd,nd->n", x[a], x[b]) for a, b in (ends[:, i : i + 65536] for i in range(0, max(1, ends.shape[1]), 65536))])
    ends = ends[:, np.lexsort((far, ends[0]))]
    degree = np.bincount(ends[0], minlength=len(ids))
    place = np.arange(ends.shape[1]) - np.repeat(np.cumsum(degree) - degree, degree)
    ends, place = ends[:, place < 4 * DEGREE], place[place < 4 * DEGREE]
    graph = np.full((len(ids), place.max(initial=0) + 1), -1)
    graph[ends[0], place] = ends[1]
    # A pair that meets in several shards is counted in the first they share, and within a
    # shard of several blocks only where its own two blocks are paired.
    shards, shard, copies = np.array(rows["shards"].tolist()), rows["shard"].iloc[0], rows["copies"].to_numpy()
    block, left, right = rows["block"].to_numpy(), rows["left"].iloc[0], rows["right"].iloc[0]
    found = audited_search(x.astype(np.float32), graph, least - 1e-4)
    if found is None:
        weight, label = compare_blocks(x, least, np.flatnonzero(block == left), np.flatnonzero(block == right), copies, shards, shard)
    else:
        a, b = found
        keep = a < b
        back = a > b
        a, b = np.concatenate([a[keep], b[back]]), np.concatenate([b[keep], a[back]])
        a, b = np.divmod(np.unique(a * len(ids) + b), len(ids))
        exact = np.concatenate([np.einsum("nd,nd->n", x[a[i : i + 65536]], x[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[exact], b[exact]
        label = local_labels(len(ids), a, b)
        both = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
        first = np.where(both, shards[a], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max) == shard
        first &= (np.minimum(block[a], block[b]) == left) & (np.maximum(block[a], block[b]) == right)
        weight = np.bincount(a[first], copies[b[first]], len(ids)) + np.bincount(b[first], copies[a[first]], len(ids))
    linked = (weight > 0) | (label != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[linked], "links": weight[linked].astype(np.int64), "low": ids[label[linked]]})


def spread_out(x: np.ndarray, least: float) -> np.ndarray:
    """The unit vectors, in their order, without those in twice the link range of one kept before."""
    alike, kept = np.cos(min(np.pi, 2 * np.arccos(min(1.0, least)))), x[:0]
    for at in range(0, len(x), 256):
        part = x[at : at + 256]
        part = part[(part @ kept.T < alike).all(axis=1)]
        near, chosen = part @ part.T >= alike, []
        for i in range(len(part)):
            if not near[i, chosen].any():
                chosen.append(i)
        kept = np.concatenate([kept, part[chosen]])
    return kept


def _first(centres: np.ndarray, most: int) -> np.ndarray:
    """At most so many centres; one, if every vector would join the shards of all."""
    return centres[: most if min(most, len(centres)) > OVERLAP else 1]


def _centres(nodes: DataFrame, least: float) -> dict[int, np.ndarray]:
    """Centres for the vectors of each length."""
    sizes = {r["n"]: r["count"] for r in nodes.groupBy(F.size("vector").alias("n")).count().collect()}
    centres = {}
    for n, count in sizes.items():
        wanted = min(-(-count * OVERLAP // SHARD), MAX_CENTRES * count // sum(sizes.values()))
        centres[n] = np.zeros((1, n), dtype=np.float32)
        if wanted > OVERLAP:
            chosen = nodes.where(F.size("vector") == n).orderBy(F.xxhash64("id")).limit(wanted).select("vector").collect()
            centres[n] = _first(spread_out(_unit(pd.Series([r["vector"] for r in chosen])).astype(np.float32), least), wanted)
    return centres


def _place(nodes: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add the ``shards`` of each vector: its nearest centres among those of its length."""
    starts = np.cumsum([0] + [len(c) for c in centres.values()]).tolist()
    shared = nodes.sparkSession.sparkContext.broadcast({n: (start, c) for start, (n, c) in zip(starts, centres.items())})

    @F.pandas_udf("array<long>")
    def nearest(batch: pd.Series) -> pd.Series:
        found, lengths = [None] * len(batch), batch.map(len).to_numpy()
        for n in np.unique(lengths).tolist():
            start, own = shared.value[n]
            rows, overlap = np.flatnonzero(lengths == n), min(OVERLAP, len(own))
            for i in range(0, len(rows), 1024):
                likeness = _unit(batch.iloc[rows[i : i + 1024]]).astype(np.float32) @ own.T
                places = np.sort(start + np.argpartition(-likeness, overlap - 1, axis=1)[:, :overlap], axis=1)
                for row, place in zip(rows[i : i + 1024], places.tolist()):
                    found[row] = place
        return pd.Series(found)

    return nodes.withColumn("shards", nearest("vector"))


def links_in_shards(placed: DataFrame, n: int, least: float) -> float:
    """Share of the links of some vectors of length ``n``, searched among all, whose two ends share a shard.

    The smaller of two shares counts: that of all these links, and the mean over the vectors.
    """
    same = placed.where(F.size("vector") == n).select("id", "vector", "shards")
    some = same.orderBy(F.xxhash64("id", F.lit(1))).limit(PLACED).toPandas()
    shared = placed.sparkSession.sparkContext.broadcast((some["id"].to_numpy(), _unit(some["vector"]).astype(np.float32), np.array(some["shards"].tolist())))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, x, shards = shared.value
        links, met = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            a, b = np.nonzero(_unit(batch["vector"]).astype(np.float32) @ x.T >= least)
            other = batch["id"].to_numpy()[a] != ids[b]
            a, b = a[other], b[other]
            own = np.array(batch["shards"].tolist())
            together = (own[a][:, :, None] == shards[b][:, None, :]).any(axis=(1, 2))
            links += np.bincount(b, minlength=len(ids))
            met += np.bincount(b[together], minlength=len(ids))
        yield pd.DataFrame({"id": ids, "links": links, "met": met})

    sums = same.mapInPandas(count, "id long, links long, met long").groupBy("id").agg(F.sum("links").alias("links"), F.sum("met").alias("met"))
    found = sums.where("links > 0").toPandas()
    return min(found["met"].sum() / found["links"].sum(), (found["met"] / found["links"]).mean()) if len(found) else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """For every row of (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more,
    ``component_id`` is the smallest vec_id reachable over such links, and
    ``kept`` marks the rows that are their own component's smallest.  Vectors
    that are null, zero, or hold a null or non-finite component link with
    nothing, the others with vectors of their own length.  Equal vectors are
    searched as one.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    rows = stored(vectors.select("vec_id", "embedding").withColumn("usable", F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))), "vectors")
    nodes = stored(
        rows.where("usable").groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors"
    )
    centres = _centres(nodes, least)
    while True:
        shards = stored(_place(nodes, centres), "vector_shards")
        apart = [n for n, own in centres.items() if len(own) > 1 and links_in_shards(shards, n, least) < RECALL]
        if not apart:
            break
        centres |= {n: _first(centres[n], len(centres[n]) // 2) for n in apart}
    placed = shards.withColumn("shard", F.explode("shards"))
    sizes = placed.groupBy("shard").agg(F.expr(f"cast(ceil(count(*) / {4 * SHARD}) as int)").alias("blocks"))
    members = placed.join(F.broadcast(sizes), "shard").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    lists = members.groupBy("shard", "block").applyInPandas(_build, "id long, near array<long>")
    graph = stored(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "vector_graph")
    paired = members.join(graph, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("blocks", "other")
    links = stored(
        paired.groupBy("shard", "left", "right").applyInPandas(lambda rows: _links(rows, least), "id long, links long, low long"), "vector_links"
    )
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = (
        nodes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(parts, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    named = rows.where("usable").join(found, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.expr("vec_id <=> component_id"))
