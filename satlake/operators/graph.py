"""Iterative graph jobs over the ledger: ancestry depth, clusters, traces and PageRank.

Each is a loop of DataFrame joins and aggregates.  The driver only holds the
loop counter and one scalar per round (has anything changed?).  Every round's
state is checkpointed into the session's checkpoint folder: the next round
starts from a short plan (a round that refers to the last state twice would
otherwise double the plan each time), and a lost executor never recomputes
earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from satlake.session import delete_path, scratch_path

class _Rounds:
    """Write each round's state as Parquet under the checkpoint folder and read it back.

    One job per round, a short plan for the next round, and nothing to
    recompute after a lost executor.  The folders of earlier rounds were made
    by this run and are deleted once two newer rounds exist.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.folder = scratch_path(self.spark, name)
        self.round = 0
        self._paths: list[str] = []
        self.current = self._save(df)

    def _save(self, df: DataFrame, drop: tuple[str, ...] = (), **metrics) -> DataFrame:
        path = f"{self.folder}/round-{self.round:05d}"
        self.metrics = {}
        obs = None
        if metrics:
            obs = Observation(f"{self.folder.rsplit('/', 1)[-1]}-{self.round}")
            df = df.observe(obs, *[m.alias(k) for k, m in metrics.items()])
        df.drop(*drop).write.mode("overwrite").parquet(path)
        if obs is not None:
            self.metrics = obs.get
        # Keep this round and the one before it (convergence checks compare the two).
        for old in self._paths[:-1]:
            delete_path(self.spark, old)
        self._paths = self._paths[-1:] + [path]
        return self.spark.read.parquet(path)

    def advance(self, df: DataFrame, drop: tuple[str, ...] = (), **metrics) -> DataFrame:
        """Save ``df`` (computed from the current state) and make it the current state.

        ``metrics`` are aggregate columns observed while writing, so a
        convergence test costs no extra job; read them from ``self.metrics``.
        """
        self.round += 1
        self.current = self._save(df, drop, **metrics)
        return self.current


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write an input that several steps read, once, under the checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(nodes: DataFrame, name: str) -> DataFrame:
    """Write distinct ``nodes`` with a number ``id`` for each.

    The steps of a loop then shuffle numbers of 8 bytes instead of hashes and
    addresses.  Numbers are fixed once they are written.
    """
    return _stage(nodes.withColumn("id", F.monotonically_increasing_id()), name)


def _edge_digest() -> dict[str, Column]:
    """Count and hash sums of a distinct ``(u, v)`` edge set; equal for equal sets, whatever the row order."""
    return {"edges": F.count(F.lit(1)), "digest": F.bit_xor(F.xxhash64("u", "v")),
            "reverse_digest": F.bit_xor(F.xxhash64("v", "u"))}


#: Steps chained into one saved round.  A depth step refers to the previous
#: state twice, so its rounds hold up to 2**steps copies of a step (exchange
#: reuse computes each once); a PageRank step refers to it once, so many
#: steps chain at linear plan size.
DEPTH_STEPS_PER_ROUND = 2
RANK_STEPS_PER_ROUND = 8


def ancestry_depth(txs: DataFrame, inputs: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """Per transaction: the longest chain of in-file spends leading to it, and its parent count.

    ``txs`` has ``tx_hash, height``; ``inputs`` has ``tx_hash, prev_tx_hash``.
    Parents are transactions of ``txs`` whose outputs an input spends.  Depths
    are relaxed (``depth = 1 + max parent depth``) until none changes; each
    step only follows edges out of transactions whose depth just changed.
    """
    nodes = _numbered(txs.select("tx_hash", "height"), "spend-nodes")
    edges = _stage(inputs.select("tx_hash", F.col("prev_tx_hash").alias("parent"))
                   .join(nodes.select(F.col("tx_hash").alias("parent"), F.col("id").alias("_parent")), "parent")
                   .join(nodes.select("tx_hash", "id"), "tx_hash")
                   .select("id", F.col("_parent").alias("parent")).distinct(), "spend-edges")
    parents = edges.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("parents"))

    def step(state: DataFrame) -> DataFrame:
        moved = state.where("changed").select(F.col("id").alias("parent"), F.col("depth").alias("_pd"))
        cand = edges.join(moved, "parent").groupBy("id").agg((F.max("_pd") + 1).alias("_cand"))
        upd = F.col("_cand").isNotNull() & (F.col("_cand") > F.col("depth"))
        return (state.join(cand, "id", "left")
                .select("id", F.when(upd, F.col("_cand")).otherwise(F.col("depth")).alias("depth"),
                        upd.alias("changed")))

    state = _Rounds(nodes.select("id", F.lit(0).alias("depth"), F.lit(True).alias("changed")),
                    "ancestry-depth")
    cur = state.current
    for _ in range(max_rounds):
        nxt = cur
        for _ in range(DEPTH_STEPS_PER_ROUND):
            nxt = step(nxt)
        cur = state.advance(nxt, changed=F.sum(F.col("changed").cast("long")))
        if not state.metrics["changed"]:
            break
    else:
        raise RuntimeError(f"ancestry depths still change after {max_rounds} rounds")
    return (nodes.join(cur, "id").join(parents, "id", "left")
            .select("tx_hash", "height", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("parents", F.lit(0)).alias("parents")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (oriented.join(m, "u").where(F.col("v") != F.col("m"))
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return spokes.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node of its component: ``(node, component)``.

    Alternates the large-star and small-star steps (Kiveris et al., 2014),
    which turn every component into a star around its minimum in a
    logarithmic number of rounds.  ``edges`` has ``u, v`` (undirected).  The
    digest of the edges, taken while they are written, tells when they stay
    the same.
    """
    state = _Rounds(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), "components")
    before = None
    for _ in range(max_rounds):
        cur = state.advance(_small_star(_large_star(state.current)), **_edge_digest())
        if state.metrics == before:
            break
        before = state.metrics
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    label = cur.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return (nodes.select("node").distinct().join(label, "node", "left")
            .select("node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")))


def common_input_clusters(spends: DataFrame) -> DataFrame:
    """Clusters of addresses spent together: ``(address, cluster_id, cluster_size)``.

    ``spends`` has ``tx_hash, address``.  Each transaction links its input
    addresses as a star around its smallest one (never all pairs), then
    connected components give the clusters; ``cluster_id`` is the smallest
    address of the cluster in binary order.  The search follows numbers instead
    of addresses.
    """
    pairs = _stage(spends.select("tx_hash", "address").distinct(), "spending-addresses")
    hub = pairs.groupBy("tx_hash").agg(F.min("address").alias("hub"))
    names = _numbered(pairs.select("address").distinct(), "clustered-addresses")
    edges = (pairs.join(hub, "tx_hash").where(F.col("address") != F.col("hub")).select("address", "hub").distinct()
             .join(names.select("address", F.col("id").alias("u")), "address")
             .join(names.select(F.col("address").alias("hub"), F.col("id").alias("v")), "hub"))
    comps = connected_components(names.select(F.col("id").alias("node")), edges)
    labels = _stage(names.join(comps.withColumnRenamed("node", "id"), "id").select("address", "component"), "cluster-labels")
    clusters = labels.groupBy("component").agg(F.min("address").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(clusters, "component").select("address", "cluster_id", "cluster_size")


def trace_hops(seeds: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Shortest directed distance (0 to ``max_hops``) from any seed: ``(address, hops)``.

    Breadth-first: each hop joins the frontier to the edges and drops nodes
    already reached.  Seeds count only if they are a node of the graph.  The
    few hops form one plan over a staged copy of the edges.
    """
    e = _stage(edges.select("src", "dst").distinct(), "trace-edges")
    graph_nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    reached = seeds.select("node").distinct().join(graph_nodes, "node", "left_semi").select(
        "node", F.lit(0).alias("hops"))
    frontier = reached.select("node")
    for hop in range(1, max_hops + 1):
        nxt = (e.join(frontier.select(F.col("node").alias("src")), "src")
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti"))
        reached = reached.unionByName(nxt.select("node", F.lit(hop).alias("hops")))
        frontier = nxt
    return reached.select(F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 100) -> DataFrame:
    """Weighted PageRank: ``(node, rank)``, ranks summing to 1.

    ``edges`` has ``src, dst, weight``.  Rank leaving a node is split by edge
    weight; nodes without out-edges spread theirs evenly over all nodes.

    With that even spread, the ranks are the normalized fixed point of the
    simpler iteration ``y = 1/N + d * M y`` that lets the rank of nodes without
    out-edges leak away: both fixed points solve the same linear system up to
    one scalar factor.  Each step then reads the previous vector only once, so
    ``RANK_STEPS_PER_ROUND`` steps chain into one plan; rounds are saved until
    the largest relative change over a round is below ``tol`` (the remaining
    distance to the fixed point is then about ``tol`` as well), and a single
    sum normalizes the result.
    """
    e = _stage(edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")), "pagerank-weights")
    # Every address of an edge is a node; an edge of weight 0 carries no rank,
    # so a node whose edges all weigh 0 counts as having no out-edges.
    names = _numbered(e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct(),
                      "pagerank-nodes")
    e = (e.where(F.col("w") > 0).join(names.select(F.col("node").alias("src"), F.col("id").alias("_src")), "src")
         .join(names.select(F.col("node").alias("dst"), F.col("id").alias("_dst")), "dst")
         .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "w"))
    e = _stage(e, "pagerank-numbers")
    out_w = e.groupBy("src").agg(F.sum("w").alias("_wsum"))
    norm = _stage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_wsum")).alias("p")),
                  "pagerank-edges")
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))

    base = names.select(F.col("id").alias("node"), F.lit(1.0 / n).alias("y"))

    def step(y: DataFrame) -> DataFrame:
        passed_on = (norm.join(y.select(F.col("node").alias("src"), "y"), "src")
                     .select(F.col("dst").alias("node"), (damping * F.col("y") * F.col("p")).alias("y")))
        return base.unionByName(passed_on).groupBy("node").agg(F.sum("y").alias("y"))

    state = _Rounds(base, "pagerank")
    prev_total = 1.0
    for _ in range(max_rounds):
        nxt = state.current
        for _ in range(RANK_STEPS_PER_ROUND):
            nxt = step(nxt)
        old = state.current.select("node", F.col("y").alias("_old"))
        ratio = F.col("_old") / F.col("y")
        cur = state.advance(nxt.join(old, "node"), drop=("_old",), total=F.sum("y"), low=F.min(ratio),
                            high=F.max(ratio))
        # Relative change of the normalized ranks, which is largest where the ratio is smallest or largest.
        total = state.metrics["total"]
        delta = max(abs(1 - state.metrics[end] * total / prev_total) for end in ("low", "high"))
        prev_total = total
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    # ``total`` is a single row.
    total = cur.agg(F.sum("y").alias("_total"))
    return (names.join(cur.withColumnRenamed("node", "id"), "id").crossJoin(F.broadcast(total))
            .select("node", (F.col("y") / F.col("_total")).alias("rank")))
