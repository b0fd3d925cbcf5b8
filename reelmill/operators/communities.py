"""Community detection: groups of movies more strongly connected to each other than to the rest.

Implements the Louvain method (Blondel et al., 2008) with joins and aggregations. All nodes move
simultaneously to the neighbouring community with the highest modularity gain. Each community is
then contracted into one node of a coarser graph, and the process repeats.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.graph import symmetrise_edges, remap_labels, canonicalise_labels
from reelmill.operators.joins import lookup_join, lookup_join_pair, repeated_lookup
from reelmill.operators.similarity import audience_neighbours
from reelmill.session import estimate_partition_count, estimate_task_count
from reelmill.workspace import materialize_phase, materialize, release

log = logging.getLogger(__name__)

TOLERANCE = 1e-3
"""Minimum modularity gain required to run another pass over the graph."""

_WEIGHT_STEPS = 1_000_000
"""Scale factor for integer weights, which keep sums and results independent of row order."""

HUB_ARCS = 250_000
"""Arc count above which a node's candidate communities are evaluated across multiple tasks."""


class CommunityPartition(NamedTuple):
    """A community `label` for every `node`, and the resulting modularity."""

    labels: DataFrame
    modularity: float


def detect_movie_communities(
    rated_pairs: DataFrame, resolution: float = 4.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Assign each rated movie a `community_id` (the smallest member id) and `community_size`.

    `rated_pairs` holds distinct `(user_id, movie_id)` pairs. A higher `resolution` gives smaller
    communities. A movie with too few common raters to have neighbours (`is_core` is false) is
    assigned by a plurality vote of its raters' primary communities. `modularity` is computed on
    the core movies and repeated in every row.
    """
    rated_pairs = materialize(rated_pairs, "rated")
    edges = audience_neighbours(rated_pairs).select(
        F.col("movie_id").alias("node_a"),
        F.col("neighbour_id").alias("node_b"),
        F.ceil(F.col("affinity") * _WEIGHT_STEPS).alias("weight"),
    )
    core, modularity = optimise_modularity(edges, resolution, tolerance)
    log.info(
        "communities reach a modularity of %.4f at resolution %g",
        modularity,
        resolution,
    )
    links = rated_pairs.withColumnRenamed("movie_id", "node")
    user_labels = materialize(
        _plurality_vote(lookup_join(links, core, "node"), "user_id"), "homes"
    )
    non_core_links = lookup_join(links, core.select("node"), "node", "left_anti")
    non_core = _plurality_vote(
        lookup_join(non_core_links, user_labels, "user_id", traffic=links), "node"
    )

    communities = canonicalise_labels(
        links.select("node").distinct(), core.unionByName(non_core)
    )
    return communities.join(core, "node", "left").select(
        F.col("node").alias("movie_id"),
        F.col("group").alias("community_id"),
        F.col("size").alias("community_size"),
        F.isnotnull("label").alias("is_core"),
        F.lit(modularity).alias("modularity"),
    )


def _plurality_vote(votes: DataFrame, key: str) -> DataFrame:
    vote_counts = votes.groupBy(key, "label").count()
    return vote_counts.groupBy(key).agg(
        F.max(F.struct("count", "label"))["label"].alias("label")
    )


def optimise_modularity(
    edges: DataFrame,
    resolution: float = 1.0,
    tolerance: float = TOLERANCE,
    hub_arcs: int = HUB_ARCS,
) -> CommunityPartition:
    """Run Louvain community detection on `(node_a, node_b, weight)` edges.

    Local moves alternate with graph coarsening until the modularity gain falls below `tolerance`.
    Modularity is at most 1, which guarantees termination. `hub_arcs` does not affect the result.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")
    arcs = _sum_arc_weights(symmetrise_edges(edges, "node_a", "node_b"))
    (total_weight,) = arcs.agg(F.sum("weight")).first()
    objective = _ModularityObjective(total_weight or 1, resolution, tolerance, hub_arcs)

    level, gain = objective.local_moves(arcs)
    labels = materialize(level.labels.select("node", "label"), "labels")
    while gain >= tolerance:
        community_arcs = lookup_join_pair(arcs, level.labels, "node").select(
            "label_a", "label_b", "weight"
        )
        arcs, previous_arcs = _sum_arc_weights(community_arcs.toDF(*arcs.columns)), arcs
        release(previous_arcs, level.labels)
        level, gain = objective.local_moves(arcs)
        labels, previous_labels = remap_labels(labels, level.labels), labels
        release(previous_labels)
    release(arcs, level.labels)
    return CommunityPartition(labels, level.modularity)


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    summed = arcs.groupBy("node_a", "node_b").agg(F.sum("weight").alias("weight"))
    return materialize(summed, "arcs")


@dataclass(frozen=True)
class _ModularityObjective:
    total_weight: int
    resolution: float
    tolerance: float
    hub_arcs: int

    def modularity(self, sweep_result: DataFrame, self_loop_weight: int) -> float:
        """Compute the modularity of the labels as they were at the start of the sweep."""
        sum_squared_volumes = F.sum(
            F.col("degree").cast("decimal(19,0)") * F.col("volume")
        )
        internal_weight, sum_squares = sweep_result.agg(
            *map(F.zeroifnull, (F.sum("inside"), sum_squared_volumes))
        ).first()
        expected_weight = self.resolution * int(sum_squares) / self.total_weight
        return (
            internal_weight + self_loop_weight - expected_weight
        ) / self.total_weight

    def local_moves(self, arcs: DataFrame) -> tuple[CommunityPartition, float]:
        """Run the local moving phase; return the best partition and its gain over singletons."""
        degrees = arcs.groupBy(F.col("node_a").alias("node")).agg(
            F.sum("weight").alias("degree"),
            F.ceil(F.count("*") / self.hub_arcs).alias("parts"),
        )
        nodes = singletons = materialize(
            degrees.withColumn("label", F.col("node")), "nodes"
        )
        hubs = dict(nodes.filter(F.col("parts") > 1).select("node", "parts").collect())
        is_self_loop = F.col("node_a") == F.col("node_b")
        (self_loop_weight,) = (
            arcs.filter(is_self_loop).agg(F.zeroifnull(F.sum("weight"))).first()
        )
        self_arcs = nodes.select("node", "node", F.lit(0), "degree").toDF(
            *arcs.columns, "degree"
        )
        sweep_arcs = arcs.filter(~is_self_loop).unionByName(
            self_arcs, allowMissingColumns=True
        )
        num_tasks = estimate_task_count(arcs) or estimate_partition_count(arcs)

        with repeated_lookup(sweep_arcs, "node_b", numbers=2) as join_to_arcs:
            sweep = _LocalMoveSweep(
                join_to_arcs, self.resolution / self.total_weight, hubs, num_tasks
            )
            downhill_result = sweep.move(nodes, downhill=True)
            initial_modularity = best_modularity = self.modularity(
                downhill_result, self_loop_weight
            )
            gain = self.tolerance
            while gain >= self.tolerance:
                moved = sweep.move(downhill_result, downhill=False)
                release(downhill_result)
                downhill_result = sweep.move(moved, downhill=True)
                new_modularity = self.modularity(downhill_result, self_loop_weight)
                gain = new_modularity - best_modularity
                # Simultaneous moves can cancel each other's gains, so accept only improvements.
                if gain > 0:
                    nodes, moved, best_modularity = moved, nodes, new_modularity
                if moved is not singletons:
                    release(moved)
        release(downhill_result, *([] if nodes is singletons else [singletons]))
        return (
            CommunityPartition(nodes, best_modularity),
            best_modularity - initial_modularity,
        )


@dataclass(frozen=True)
class _LocalMoveSweep:
    """Runs local moves on one graph. Arcs stay in place; each emits one candidate per sweep.

    `along_ties` joins a table keyed by `node_b` to the arcs between distinct nodes, plus one
    zero-weight self-loop per node. Only these self-loops have a non-null `degree`. `hubs` maps
    each high-degree node to the number of salt buckets it needs.
    """

    along_ties: Callable[[DataFrame], DataFrame]
    crowding: float
    hubs: dict[int, int]
    tasks: int

    def move(self, nodes: DataFrame, downhill: bool) -> DataFrame:
        """Assign each node the best of its own and its neighbours' labels, and materialize them.

        A sweep allows moves in only one direction of a fixed label order. Otherwise two nodes that
        are each other's best choice would swap indefinitely. `inside` is the weight of a node's
        arcs into its community at the start of the sweep, and `volume` is that community's volume.
        """
        is_current = F.isnotnull("own_degree")
        node_window = Window.partitionBy("node", "part")
        candidates = (
            self._offers(nodes)
            .groupBy("node", "part", "option", "volume")
            .agg(F.sum("weight").alias("weight"), F.max("degree").alias("own_degree"))
            .select(
                "*",
                F.max("own_degree").over(node_window).alias("degree"),
                F.max(F.when(is_current, F.col("option")))
                .over(node_window)
                .alias("label"),
            )
        )
        volume_without_node = F.col("volume") - F.zeroifnull("own_degree")
        gain = F.col("weight") - self.crowding * F.col("degree") * volume_without_node
        allowed = candidates.filter(
            is_current | ((F.xxhash64("option") < F.xxhash64("label")) == downhill)
        )
        best_moves = allowed.groupBy("node", "degree").agg(
            F.max(F.struct(gain, is_current, "option"))["option"].alias("label"),
            F.sum(F.when(is_current, F.col("weight"))).alias("inside"),
            F.max(F.when(is_current, F.col("volume"))).alias("volume"),
        )
        return materialize_phase(best_moves, "nodes")

    def _offers(self, nodes: DataFrame) -> DataFrame:
        """Return the community label and volume of each arc's destination node.

        A hub's self-loop row is replicated to every salt bucket (`part`).
        """
        volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
        node_communities = lookup_join(nodes.select("label", "node"), volumes, "label")
        candidates = self.along_ties(
            node_communities.toDF("option", "node_b", "volume")
        )
        candidates = candidates.drop("node_b").withColumnRenamed("node_a", "node")
        if not self.hubs:
            return candidates.repartition(self.tasks, "node").withColumn(
                "part", F.lit(0)
            )
        num_salts = F.when(
            F.col("node").isin(list(self.hubs)), max(self.hubs.values())
        ).otherwise(1)
        hashed_salt = F.array(F.pmod(F.hash("option"), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salt = F.explode(F.when(F.isnull("degree"), hashed_salt).otherwise(all_salts))
        return candidates.withColumn("part", salt).repartition(
            self.tasks, "node", "part"
        )
