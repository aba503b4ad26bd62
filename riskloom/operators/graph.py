"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to truncate the lineage. Joins are salted when a high-degree node would cause skew.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from riskloom.operators.skew import has_hot_key, salted_join, spread_join
from riskloom.storage.scratch import materialize, materialize_with_cleanup


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member's id.

    Each iteration relabels every node with the lowest-ranked node in its neighbourhood and contracts the edges,
    until no edge connects different labels. Random ranks shrink the graph by a constant factor per iteration,
    regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    return materialize_with_cleanup(
        links.sparkSession, lambda: _contract_graph(links), "components"
    )


def _contract_graph(links: DataFrame) -> DataFrame:
    links = materialize(links.filter("a != b"), "links")
    label_mappings = []
    while not links.isEmpty():
        # Callers link each group member to the group's lowest id, so ranking by id first contracts it in one iteration.
        rank_template = (
            f"xxhash64({{}}, {len(label_mappings)})" if label_mappings else "{}"
        )
        lower_node_expr = (
            f"IF({rank_template.format('a')} < {rank_template.format('b')}, a, b)"
        )
        mapping = (
            links.selectExpr(
                "explode(array(a, b)) AS node", f"{lower_node_expr} AS lower"
            )
            .groupBy("node")
            .agg(
                expr(f"min_by(lower, {rank_template.format('lower')}) AS component"),
                expr("count(*) AS degree"),
            )
        )
        mapping = materialize(mapping, "renaming")
        is_skewed = has_hot_key(mapping, "degree")
        label_mappings.append((mapping.drop("degree"), is_skewed))
        for end, other_end in (("a", "b"), ("b", "a")):
            lookup = mapping.toDF(end, f"new_{end}", f"degree_{end}")
            links = (
                salted_join(links, lookup, end, f"degree_{end}", other_end)
                if is_skewed
                else links.join(lookup, end)
            )
        relabeled = links.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        links = materialize(relabeled.distinct(), "links")

    labels = (
        label_mappings.pop()[0] if label_mappings else links.toDF("node", "component")
    )
    for mapping, is_skewed in reversed(label_mappings):
        resolved = labels.toDF("component", "final")
        join = (
            partial(spread_join, mapping, spread_by="node")
            if is_skewed
            else mapping.join
        )
        labels = join(resolved, "component", how="left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def with_cluster_totals(nodes: DataFrame, links: DataFrame, *aggs: Column) -> DataFrame:
    """Add ``cluster_size`` and the given aggregates over each row's cluster. Isolated nodes form singleton clusters.

    Args:
        nodes: Rows with a unique ``node``.
        links: Edge list with columns ``a`` and ``b``.
    """
    members = nodes.join(connected_components(links), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "members"
    )
    clusters = materialize(
        members.groupBy("component").agg(expr("count(*) AS cluster_size"), *aggs),
        "clusters",
    )
    return salted_join(
        members, clusters, "component", size="cluster_size", spread_by="node"
    ).drop("component")


def follow_chains(steps: DataFrame) -> DataFrame:
    """Resolve chains of ``node`` to ``target`` edges, where each node has at most one outgoing edge.

    Returns each ``node`` with its terminal ``target``, the ``hops`` to it and an ``ended`` flag. If the path enters
    a cycle, ``ended`` is false and the other two are undefined. Pointer jumping doubles the distance covered in
    each iteration. A chain has a node at every distance from its end, so once an iteration resolves no new paths,
    all remaining paths lead into cycles.
    """
    return materialize_with_cleanup(
        steps.sparkSession, lambda: _apply_pointer_jumping(steps), "chains"
    )


def _apply_pointer_jumping(steps: DataFrame) -> DataFrame:
    steps = materialize(steps, "steps")
    successors = steps.selectExpr("node AS target", "true AS goes_on")
    first_hops = spread_join(steps, successors, "target", spread_by="node", how="left")
    paths = materialize(
        first_hops.selectExpr(
            "node", "target", "1L AS hops", "goes_on IS NULL AS ended"
        ),
        "walks",
    )
    prev_unresolved_count = 0
    while (unresolved_count := paths.filter("NOT ended").count()) not in (
        0,
        prev_unresolved_count,
    ):
        successors = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended_paths = (
            paths.filter("NOT ended")
            .transform(spread_join, successors, "target", spread_by="node")
            .selectExpr(
                "node", "onward.target", "hops + onward.hops AS hops", "onward.ended"
            )
        )
        prev_unresolved_count = unresolved_count
        paths = materialize(paths.filter("ended").union(extended_paths), "walks")
    return paths
