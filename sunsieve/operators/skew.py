"""Handle data skew with a separate plan for hot keys, so small groups avoid its overhead."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKEW_THRESHOLD_CONF = "spark.sunsieve.busyGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000
# Above this number of hot keys, all groups are treated as skewed.
_MOST_LISTED = 10_000


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    quiet: Callable[[DataFrame], DataFrame],
    busy: Callable[[DataFrame], DataFrame],
    at_most: int | None = None,
) -> DataFrame:
    """Apply ``quiet`` to groups that fit easily in one task, and ``busy`` to skewed groups.

    Both must return the same result for any group; ``busy`` does so without collecting the group
    in one task. Group sizes are counted eagerly, unless ``at_most``, an upper bound on the row
    count, rules out skew. Hot keys are identified by hash, and a collision only sends a small
    group down the slower path.
    """
    threshold = int(
        rows.sparkSession.conf.get(
            SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    if at_most is not None and at_most <= threshold:
        return quiet(rows)
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        rows.groupBy(F.expr(key_hash_sql))
        .count()
        .filter(F.col("count") > threshold)
        .take(_MOST_LISTED + 1)
    )
    if not hot_keys:
        return quiet(rows)
    if len(hot_keys) > _MOST_LISTED:
        return busy(rows)
    is_hot_key = F.expr(
        f"{key_hash_sql} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})"
    )
    return quiet(rows.filter(~is_hot_key)).unionByName(busy(rows.filter(is_hot_key)))
