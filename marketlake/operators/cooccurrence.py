"""Co-occurrence graph in which two members have one edge for every group they share.

A group of n members implies n * (n - 1) directed edges, but is stored as only n membership rows.
Sums over its edges are computed exactly as group aggregates. Counting distinct neighbours requires
pairs, but a member's largest group contributes only its size, so it is not expanded for that member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup, union_by_name
from marketlake.workspace import Snapshot, materialize

MAX_ITERATIONS = 200
SMALL_GROUP_SIZE = 64


class CooccurrenceGraph:
    """Graph built from the member and group columns of `rows`. Isolated members are excluded.

    Attributes:
        nodes: One row per member, with a numeric `node` ID, group count (`groups`), weighted degree
            (`strength`), and the ID and size of its largest group (`main`, `main_size`).
        size: The number of nodes.
    """

    def __init__(
        self,
        rows: DataFrame,
        member_col: str,
        group: str,
        small_group_size: int = SMALL_GROUP_SIZE,
    ):
        members = rows.select(member_col, F.col(group).alias("name")).distinct()
        group_sizes = (
            members.groupBy("name").agg(F.count("*").alias("size")).filter("size > 1")
        )
        # Generated IDs depend on partitioning, so materialize them before they are referenced.
        groups = Snapshot(
            group_sizes.withColumn("group", F.monotonically_increasing_id())
        )
        connected_members = Snapshot(lookup(members, groups.rows, "name").drop("name"))
        largest_group = F.max(F.struct("size", "group"))
        nodes = Snapshot(
            connected_members.rows.groupBy(member_col)
            .agg(
                F.count("*").alias("groups"),
                F.sum(F.col("size") - 1).alias("strength"),
                largest_group["group"].alias("main"),
                largest_group["size"].alias("main_size"),
            )
            .withColumn("node", F.monotonically_increasing_id()),
            count=F.count("*"),
            mean_strength=F.avg("strength"),
            in_large_groups=F.count_if(F.col("main_size") > small_group_size),
        )
        self.nodes = nodes.rows
        self.size = nodes.metrics["count"]
        self._mean_strength = nodes.metrics["mean_strength"]
        self._has_large_groups = nodes.metrics["in_large_groups"] > 0
        self._is_large = F.col("size") > small_group_size
        memberships = lookup(connected_members.rows, self.nodes, member_col)
        self._memberships = materialize(
            memberships.select("node", "main", "group", "size")
        )
        groups.discard()
        connected_members.discard()

    def page_rank(self, damping: float = 0.85, tolerance: float = 9e-4) -> DataFrame:
        """Compute the weighted PageRank `score` of each `node`, with relative error below `tolerance`.

        Edges are symmetric, which allows Chebyshev acceleration. This takes about a third as many
        iterations as standard power iteration.

        Scores are scaled to a mean of 1 while iterating. If an unaccelerated step would change no
        score by more than `(1 - damping) * (a + b * strength)`, each error is bounded by
        `a * score + b * strength`. Iteration stops when both terms are within half the tolerance.
        """
        initial_score = (
            1 - damping + damping * F.col("strength") / F.lit(self._mean_strength)
        )
        state = self.nodes.withColumns(
            {"score": initial_score, "previous": initial_score}
        )
        momentum, min_share, previous = 1.0, 0.0, None
        for iteration in range(MAX_ITERATIONS):
            current = Snapshot(
                self._step(state, damping, momentum),
                movement=F.max(F.col("residual") / (1 + min_share * F.col("strength"))),
                least_share=F.min(F.col("score") / F.col("strength")),
            )
            if previous:
                previous.discard()
            if (current.metrics["movement"] or 0) <= (1 - damping) * tolerance / 2:
                score = F.try_divide("previous", F.lit(self.size))
                return current.rows.select("node", score.alias("score"))
            state = current.rows
            min_share = max(current.metrics["least_share"], 0)
            previous = current
            momentum = 1 / (1 - damping**2 * (2 if iteration == 0 else momentum) / 4)
        raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} steps")

    def _step(self, state: DataFrame, damping: float, momentum: float) -> DataFrame:
        """Run one PageRank iteration, distributing each node's score evenly across its edges."""
        share = F.col("score") / F.col("strength")
        received = self._received(state.select("node", share.alias("share")))
        # Each node has one state row, so summing preserves its values and avoids another join.
        columns = ("groups", "strength", "score", "previous", "received")
        totals = (
            union_by_name([state, received])
            .groupBy("node")
            .agg(*(F.sum(c).alias(c) for c in columns))
        )
        target = 1 - damping + damping * (F.col("received") - F.col("groups") * share)
        return totals.select(
            "node",
            "groups",
            "strength",
            (F.col("previous") + momentum * (target - F.col("previous"))).alias(
                "score"
            ),
            F.col("score").alias("previous"),
            F.abs(target - F.col("score")).alias("residual"),
        )

    def _received(self, shares: DataFrame) -> DataFrame:
        """Return the total contribution each `node` receives per group, including its own share."""
        contributions = lookup(self._memberships, shares, "node")
        group_totals = contributions.groupBy("group").agg(
            F.sum("share").alias("received")
        )
        return lookup(self._memberships, group_totals, "group").select(
            "node", "received"
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact number of distinct `neighbours` of each `node`.

        Counts the other members of the node's main group, plus additional neighbours from its
        other groups. Nodes in the same set of large groups form an equivalence class with the same
        neighbours in those groups, so large groups are processed per class instead of per node.
        """
        main_counts = self.nodes.select(
            "node", (F.col("main_size") - 1).alias("neighbours")
        )
        node_pairs = _get_pairs_outside_main_group(
            self._memberships.filter(~self._is_large), self._memberships, "node"
        )
        partial_counts = [main_counts]
        if self._has_large_groups:
            large_memberships = self._memberships.filter(self._is_large)
            # A 128-bit fingerprint identifies each set of groups without having to collect the set.
            fingerprint = F.array(
                *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (0, 1))
            )
            classes = materialize(
                large_memberships.groupBy("node").agg(fingerprint.alias("class"))
            )
            class_groups = lookup(large_memberships, classes, "node")[
                "class", "main", "group"
            ].distinct()
            class_pairs = materialize(
                _get_pairs_outside_main_group(class_groups, class_groups, "class")
            )
            class_sizes = classes.groupBy(F.col("class").alias("other")).count()
            neighbour_count = F.sum("count").alias("neighbours")
            counts_by_class = (
                lookup(class_pairs, class_sizes, "other")
                .groupBy("class")
                .agg(neighbour_count)
            )
            partial_counts.append(lookup(classes, counts_by_class, "class"))

            join_keys = ["class", "other_class"]
            node_pairs = lookup(node_pairs, classes, "node", "left")
            node_pairs = lookup(
                node_pairs, classes.toDF("other", "other_class"), "other", "left"
            )
            node_pairs = lookup(
                node_pairs, class_pairs.toDF(*join_keys), join_keys, "left_anti"
            )
        return (
            union_by_name(
                [*partial_counts, node_pairs.withColumn("neighbours", F.lit(1))]
            )
            .groupBy("node")
            .agg(F.sum("neighbours").alias("neighbours"))
        )


def _get_pairs_outside_main_group(
    memberships: DataFrame, all_memberships: DataFrame, member_col: str
) -> DataFrame:
    """Pair each member with its neighbours (`other`) in `memberships` that are not in its main group."""
    others = memberships.select("group", F.col(member_col).alias("other"))
    pairs = lookup(memberships.filter("group != main"), others, "group")
    main_members = all_memberships.select(
        F.col("group").alias("main"), F.col(member_col).alias("other")
    )
    return (
        lookup(pairs, main_members, ["main", "other"], "left_anti")
        .select(member_col, "other")
        .distinct()
    )
