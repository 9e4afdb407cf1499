"""The cost-center forest: ancestor chains, closure, trees, paths and integrity.

Every hierarchy question here is answered from one structure: each node's
*ancestor chain*, the list of nodes met when following parent links upward
(the node first).  Chains are built by pointer doubling: a node whose chain
is unfinished appends the chain its last element had in the previous round,
so chain lengths double each round and a forest of depth d needs about
log2(d) + 1 rounds, each one shuffle join of the unfinished nodes with all
chains.  Rounds are checkpointed to the shared folder, which keeps lineage
short and lets a lost executor recompute only the current round.

A walk stops at a missing parent; with ``stop_on_revisit`` it also stops
before a node it has already visited (so parent cycles end), otherwise it
runs until ``max_nodes`` nodes.  Chains carry each node's id, name and
weight, so paths and cumulative weights need no further join.

* closure: explode the chains (position = distance);
* trees: chains built over eligible nodes only; a node is in the tree when
  its chain ends at a root within the depth limit (an ineligible or missing
  ancestor prunes the subtree below it);
* paths: names of the chain, reversed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import in_date
from planledger.session import checkpoint_root

CUMULATIVE = "decimal(24,10)"   # products of weights, rounded to 10 places at each level
WEIGHT_FACTOR = "decimal(13,6)"  # weight narrowed so each product fits 38 digits exactly


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_chains(cost_centers: DataFrame, stop_on_revisit: bool = True,
                    max_nodes: int | None = None) -> DataFrame:
    """(cost_center_id, chain) for every cost center; see ``parent_chains``."""
    return parent_chains(cost_centers, "cost_center_id", "parent_cost_center_id",
                         {"name": "cost_center_name", "weight": "allocation_weight"},
                         stop_on_revisit, max_nodes).withColumnRenamed("node_id", "cost_center_id")


def parent_chains(nodes: DataFrame, id_col: str, parent_col: str, carry: dict[str, str] | None = None,
                  stop_on_revisit: bool = True, max_nodes: int | None = None) -> DataFrame:
    """(node_id, chain) for every row of ``nodes``, following ``parent_col`` links upward.

    chain is an array of structs (id, parent, and the ``carry`` columns under
    their given names) from the node up to the last node reached; a parent
    that is not a node ends the walk.

    Each round, a node whose walk goes on (its ``_next`` is set) appends the
    chain its ``_next`` node had in the previous round and takes over that
    node's ``_next``; with ``stop_on_revisit`` the appended part is cut before
    the first node already in the chain, which ends the walk.
    """
    carry = carry or {}
    base = nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("_parent"),
                        *[F.col(c).alias(f"_c_{k}") for k, c in carry.items()])
    ids = base.select(F.col("node_id").alias("_pid"))
    entry = F.struct(F.col("node_id").alias("id"), F.col("_parent").alias("parent"),
                     *[F.col(f"_c_{k}").alias(k) for k in carry])
    follow = F.col("_pid").isNotNull()
    if stop_on_revisit:
        follow = follow & (F.col("_pid") != F.col("node_id"))
    if max_nodes is not None and max_nodes <= 1:
        follow = F.lit(False)
    state = _materialize(
        base.join(ids, F.col("_parent") == F.col("_pid"), "left")
        .select("node_id", F.array(entry).alias("chain"), F.when(follow, F.col("_pid")).alias("_next")))
    while not state.filter(F.col("_next").isNotNull()).isEmpty():
        other = state.select(F.col("node_id").alias("_oid"), F.col("chain").alias("_ochain"),
                             F.col("_next").alias("_onext"))
        moving = (state.filter(F.col("_next").isNotNull()).join(other, F.col("_next") == F.col("_oid"))
                  .withColumn("_seen", F.transform(F.col("chain"), lambda e: e["id"])))
        tail = F.col("_ochain")
        if stop_on_revisit:
            # Ids already in the chain are a column of their own: nested lambdas are avoided.
            cut = F.array_position(F.transform(tail, lambda t: F.array_contains(F.col("_seen"), t["id"])), True)
            kept = F.when(cut == 0, tail).otherwise(F.slice(tail, 1, (cut - 1).cast("int")))
            stopped = cut > 0
        else:
            kept, stopped = tail, F.lit(False)
        grown = F.concat(F.col("chain"), kept)
        if max_nodes is not None:
            stopped = stopped | (F.size(grown) >= max_nodes)
            grown = F.slice(grown, 1, max_nodes)
        moved = moving.select("node_id", grown.alias("chain"),
                              F.when(~stopped, F.col("_onext")).alias("_next"))
        state = _materialize(state.filter(F.col("_next").isNull()).unionByName(moved))
    return state.select("node_id", "chain")


def hierarchy_closure(cost_centers: DataFrame) -> DataFrame:
    """All (ancestor_id, descendant_id, distance) pairs, each node with itself at 0.

    Ancestors are the nodes reached by following parent links until a missing
    parent or an already visited node, so on a parent cycle every member is
    an ancestor of every other member.  Inactive and out-of-date nodes count.
    """
    chains = ancestor_chains(cost_centers, stop_on_revisit=True)
    return chains.select(F.col("cost_center_id").alias("descendant_id"),
                         F.posexplode("chain").alias("distance", "a")).select(
        F.col("a.id").alias("ancestor_id"), "descendant_id", F.col("distance").cast("int"))


def _padded_id(entry: Column) -> Column:
    """The id in at least 10 digits; a longer one stays whole."""
    text = entry["id"].cast("string")
    return F.when(F.length(text) < 10, F.lpad(text, 10, "0")).otherwise(text)


def _tree_from_chains(chains: DataFrame, max_depth: int | None) -> DataFrame:
    """Nodes whose chain ends at a root, with level, paths, weights and root-first ids."""
    root_first = F.reverse(F.col("chain"))
    tree = chains.filter(F.element_at(F.col("chain"), -1)["parent"].isNull())
    if max_depth is not None:
        tree = tree.filter(F.size("chain") <= max_depth + 1)
    start = F.lit(1).cast(CUMULATIVE)
    return tree.select(
        "cost_center_id",
        F.element_at(F.col("chain"), 1)["parent"].alias("parent_cost_center_id"),
        (F.size("chain") - 1).cast("int").alias("level"),
        F.array_join(F.transform(root_first, lambda e: e["name"]), " > ").alias("name_path"),
        F.array_join(F.transform(root_first, _padded_id), "/")
        .alias("sort_path"),
        F.aggregate(root_first, start, lambda acc, e: F.round(acc * e["weight"].cast(WEIGHT_FACTOR), 10)
                    .cast(CUMULATIVE)).alias("cumulative_weight"),
        F.transform(root_first, lambda e: e["id"]).alias("path_ids"))


def active_tree(cost_centers: DataFrame, as_of: dt.date, max_depth: int = 10,
                include_inactive: bool = False, root_ids: list[int] | None = None) -> DataFrame:
    """Nodes reachable from the roots through nodes that are active and in date on ``as_of``.

    A failing node prunes its subtree; levels stop at ``max_depth`` (roots
    are 0).  With ``root_ids`` the walk starts at those nodes instead of at
    every root; with ``include_inactive`` only the dates filter.
    """
    day = F.lit(as_of).cast("date")
    ok = in_date(day, F.col("effective_from_date"), F.col("effective_to_date"))
    if not include_inactive:
        ok = ok & F.col("is_active")
    eligible = cost_centers.filter(ok)
    if root_ids is not None:
        # The chosen nodes become the only roots (their own parents are not followed).
        eligible = (eligible.filter(F.col("cost_center_id").isin(*root_ids) | F.col("parent_cost_center_id").isNotNull())
                    .withColumn("parent_cost_center_id", F.when(~F.col("cost_center_id").isin(*root_ids),
                                                                F.col("parent_cost_center_id"))))
    return _tree_from_chains(ancestor_chains(eligible, stop_on_revisit=True), max_depth)


def explode_hierarchy(cost_centers: DataFrame, as_of: dt.date, max_depth: int = 10,
                      include_inactive: bool = False, root_ids: list[int] | None = None) -> DataFrame:
    """The active forest with paths, cumulative weights, child counts and leaf flags.

    cumulative_weight is the product of weights from the root, rounded half
    away from zero to 10 places at each level.  child_count counts children
    present in the result; is_leaf says no active cost center in the whole
    table names the node as parent, so a non-leaf may have 0 children here.
    """
    tree = active_tree(cost_centers, as_of, max_depth, include_inactive, root_ids)
    children = (tree.filter(F.col("parent_cost_center_id").isNotNull())
                .groupBy(F.col("parent_cost_center_id").alias("cost_center_id"))
                .agg(F.count(F.lit(1)).alias("child_count")))
    active_parents = (cost_centers.filter(F.col("is_active") & F.col("parent_cost_center_id").isNotNull())
                      .select(F.col("parent_cost_center_id").alias("cost_center_id")).distinct()
                      .withColumn("_has_active_child", F.lit(True)))
    return (tree.join(children, "cost_center_id", "left")
            .join(active_parents, "cost_center_id", "left")
            .select("cost_center_id", "parent_cost_center_id", "level", "name_path", "sort_path",
                    F.col("cumulative_weight").cast("decimal(38,10)"),
                    F.coalesce(F.col("child_count"), F.lit(0)).cast("long").alias("child_count"),
                    F.col("_has_active_child").isNull().alias("is_leaf"), "path_ids"))


def flatten_hierarchy(cost_centers: DataFrame) -> DataFrame:
    """Level, name path and leaf flag of every node reachable from a root, with no filters.

    Nodes on cycles or below missing parents are never reached.  is_leaf:
    no cost center names the node as parent.
    """
    tree = _tree_from_chains(ancestor_chains(cost_centers, stop_on_revisit=True), None)
    parents = (cost_centers.filter(F.col("parent_cost_center_id").isNotNull())
               .select(F.col("parent_cost_center_id").alias("cost_center_id")).distinct()
               .withColumn("_has_child", F.lit(True)))
    return (tree.join(parents, "cost_center_id", "left")
            .select("cost_center_id", "level", "name_path", F.col("_has_child").isNull().alias("is_leaf")))


def hierarchy_path(cost_centers: DataFrame, ids: DataFrame, max_nodes: int = 20,
                   delimiter: str = " > ") -> DataFrame:
    """Root-first name path of each id in ``ids`` (column cost_center_id).

    Walks up at most ``max_nodes`` nodes (the node included), stopping at a
    NULL or unknown parent; on a cycle names repeat until the limit.  An id
    that is not a cost center gets a NULL path.
    """
    chains = ancestor_chains(cost_centers, stop_on_revisit=False, max_nodes=max_nodes)
    wanted = ids.select("cost_center_id").distinct()
    paths = chains.select("cost_center_id", F.array_join(
        F.reverse(F.transform(F.col("chain"), lambda e: e["name"])), delimiter).alias("path"))
    return wanted.join(paths, "cost_center_id", "left")


def hierarchy_integrity(cost_centers: DataFrame, max_depth: int = 10) -> DataFrame:
    """Structural faults: ORPHAN_PARENT, CYCLE, UNREACHABLE and TOO_DEEP, one row per (node, fault)."""
    ids = cost_centers.select("cost_center_id")
    orphan = (cost_centers.filter(F.col("parent_cost_center_id").isNotNull())
              .join(ids.withColumnRenamed("cost_center_id", "parent_cost_center_id"),
                    "parent_cost_center_id", "left_anti")
              .select("cost_center_id", F.lit("ORPHAN_PARENT").alias("problem")))
    chains = ancestor_chains(cost_centers, stop_on_revisit=True)
    last = F.element_at(F.col("chain"), -1)
    # The walk stops before a revisit, so a node is on a cycle exactly when the
    # node after the last one reached is the node itself.
    cyclic = F.coalesce(last["parent"] == F.col("cost_center_id"), F.lit(False))
    ends_at_root = last["parent"].isNull()
    facts = chains.select("cost_center_id", cyclic.alias("_cycle"), ends_at_root.alias("_root"),
                          (F.size("chain") - 1).alias("_depth"))
    cycle = facts.filter(F.col("_cycle")).select("cost_center_id", F.lit("CYCLE").alias("problem"))
    unreachable = facts.filter(~F.col("_root")).select("cost_center_id", F.lit("UNREACHABLE").alias("problem"))
    too_deep = (facts.filter(F.col("_root") & (F.col("_depth") > max_depth))
                .select("cost_center_id", F.lit("TOO_DEEP").alias("problem")))
    return orphan.unionByName(cycle).unionByName(unreachable).unionByName(too_deep)


def hierarchy_subtotals(amounts: DataFrame, tree: DataFrame) -> DataFrame:
    """Per tree node: own amount and the total of the node and its descendants in the tree.

    ``amounts`` has (cost_center_id, amount), one row per cost center (sum
    before calling); ``tree`` is an ``active_tree`` or ``explode_hierarchy``
    result whose path_ids are the node's ancestors within the tree.
    """
    own = tree.select("cost_center_id", "level", "path_ids").join(amounts, "cost_center_id", "left") \
        .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(19,4)"))
    rolled = (own.select(F.explode("path_ids").alias("cost_center_id"), "amount")
              .groupBy("cost_center_id").agg(F.sum("amount").cast("decimal(19,4)").alias("subtotal_amount")))
    return (own.join(rolled, "cost_center_id", "left")
            .select("cost_center_id", F.col("level").cast("int"), F.col("amount").alias("own_amount"),
                    F.coalesce(F.col("subtotal_amount"), F.lit(0)).cast("decimal(19,4)").alias("subtotal_amount")))

