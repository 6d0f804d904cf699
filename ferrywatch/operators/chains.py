"""Resolve chains of rollbacks and redeployments to their root deployment."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.relational import skew_aware_join, union_all
from ferrywatch.sources.workspace import checkpoint, checkpoint_iteration


def resolve_rollback_chains(deployments: DataFrame) -> DataFrame:
    """Return each deployment's root and depth, or mark its chain as broken or cyclic.

    Uses pointer jumping (Wyllie, 1979): each iteration points a row at its target's target, so a chain
    of n links takes about log2(n) iterations. Every iteration resolves at least one row while an
    acyclic chain remains; once none is resolved, the remaining rows lead into cycles.
    """
    is_root = ~all_not_null("follows_deployment_id")
    is_unresolved = ~all_not_null("chain_state")
    initial_state = deployments.withColumns(
        {
            "chain_state": F.when(is_root, "rooted"),
            "target_id": F.col("deployment_id"),
            "root_change_id": F.when(is_root, F.col("change_id")),
            "depth": F.lit(0).cast("long"),
        }
    )
    parent_links = initial_state.filter(~is_root).withColumns(
        {"target_id": F.col("follows_deployment_id"), "depth": F.lit(1)}
    )
    chains = checkpoint(_jump(parent_links, initial_state))

    # No unresolved row points at a root any more, so the roots (most rows) are excluded from the loop.
    unresolved_count = None
    for iteration in count(1):
        previous_count = unresolved_count
        unresolved_count = chains.filter(is_unresolved).count()
        if unresolved_count in (0, previous_count):
            break
        updated_chains = chains.filter(~is_unresolved).unionByName(
            _jump(chains.filter(is_unresolved), chains)
        )
        chains = checkpoint_iteration(updated_chains, iteration)

    is_rooted = F.col("chain_state") == "rooted"
    return union_all([initial_state.filter(is_root), chains]).select(
        "deployment_id",
        F.coalesce("chain_state", F.lit("cycle")).alias("chain_state"),
        F.when(is_rooted, F.col("target_id")).alias("root_deployment_id"),
        "root_change_id",
        F.when(is_rooted, F.col("depth")).cast("int").alias("depth"),
    )


def _jump(unresolved: DataFrame, current_state: DataFrame) -> DataFrame:
    """Point each unresolved row at its target's target and copy the target's state, or mark it broken if missing."""
    target_struct = F.struct("chain_state", "target_id", "root_change_id", "depth")
    targets = current_state.select(
        F.col("deployment_id").alias("target_id"), target_struct.alias("target")
    )
    return skew_aware_join(unresolved, targets, ["target_id"]).select(
        "deployment_id",
        F.when(all_not_null("target"), F.col("target.chain_state"))
        .otherwise("broken")
        .alias("chain_state"),
        "target.target_id",
        "target.root_change_id",
        (F.col("depth") + F.col("target.depth")).alias("depth"),
    )
