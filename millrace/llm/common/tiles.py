"""Partition the pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

TILE = ("low_block", "high_block")


def tiled(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate group members to tiles so that every candidate pair is compared in exactly one tile.

    Each row needs a ``node``, a ``settled`` flag, and its group's counts ``n_settled`` and ``n_open``. Pairs of settled
    members need no comparison, so the cost is linear for a group with many settled members and few open ones.

    Adds the member's ``block`` and the `TILE` columns. Within a tile, compare all members if the two `TILE` columns
    are equal, and otherwise only members of different blocks.
    """
    fits_one_block = col("n_open") + col("n_settled") <= block_rows
    open_blocks, settled_blocks = (
        ceil(col(name) / block_rows) for name in ("n_open", "n_settled")
    )
    node_hash = xxhash64("node")
    block = (
        when(fits_one_block, 0)
        .when(
            col("settled"),
            open_blocks + pmod(node_hash, greatest(settled_blocks, lit(1))),
        )
        .otherwise(pmod(node_hash, open_blocks))
    )
    num_replicas = (
        when(fits_one_block, 1)
        .when(col("settled"), open_blocks)
        .otherwise(open_blocks + settled_blocks)
    )
    replicated_df = members_df.filter(col("n_open") > 0).select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), num_replicas - 1)).alias("partner"),
    )
    tile_cols = dict(
        zip(TILE, (least("block", "partner"), greatest("block", "partner")))
    )
    return replicated_df.withColumns(tile_cols).drop("partner", "n_open", "n_settled")


def replicate_to_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate rows to tiles for a per-group cross join, so that every host-guest pair occurs in exactly one tile.

    Each row needs a ``node``, a ``guest`` flag giving its side, and its group's counts ``n_hosts`` and ``n_guests``,
    both positive. Adds the `TILE` columns, which hold the tile's host block and guest block respectively.
    """
    for tile_col, count_col, is_own_side in zip(
        TILE, ("n_hosts", "n_guests"), (~col("guest"), col("guest"))
    ):
        num_blocks = ceil(col(count_col) / block_rows)
        block_ids = when(
            is_own_side, array(pmod(xxhash64("node"), num_blocks))
        ).otherwise(sequence(lit(0), num_blocks - 1))
        members_df = members_df.withColumn(tile_col, explode(block_ids)).drop(count_col)
    return members_df
