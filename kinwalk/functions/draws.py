"""Deterministic, hash-based random draws that are reproducible in any engine.

Each draw hashes a key identifying the walker and hop, so it does not depend on partitioning, row order or task
retries, and a smaller forest is always a subset of a larger one with the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Labels that distinguish the two hops of a step in the key 'seed|tree|depth|hop|node'.
VIA_HOP = "via"
NODE_HOP = "node"


def key_digest_sql(seed: int, hop: str) -> str:
    """Return SQL for the MD5 digest of a draw's key. The first 15 hex digits are the random value.

    Reads the columns `tree`, `depth` (the destination depth) and `node` (the source node id).
    """
    return f"md5(concat_ws('|', '{int(seed)}', tree, depth, '{hop}', node))"


def draw_position(seed: int, hop: str, n_choices: str) -> Column:
    """Sample a position uniformly from `[0, n_choices)`, or return null if the SQL expression `n_choices` is 0."""
    return expr(
        f"cast(conv(substr({key_digest_sql(seed, hop)}, 1, 15), 16, 10) AS bigint) % nullif({n_choices}, 0)"
    )


def skip_excluded_positions(rank: str, excluded: str) -> Column:
    """Return the `rank`-th available position, given a sorted array of excluded positions."""
    return expr(
        f"aggregate({excluded}, {rank}, (slot, bar) -> if(bar <= slot, slot + 1, slot))"
    )
