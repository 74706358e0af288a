"""Placing rows in shards by weighted hash draws down a tree of regions, racks and shards.

At each node a row draws ``ln(u) / weight`` for every child, with ``u`` uniform
from a hash of the row's key and the child's name, and goes to the child with
the highest draw.  A child is therefore chosen in proportion to its weight, and
its draws do not depend on its siblings.  When a subtree gains weight, rows move
into it and nowhere else; within a subtree whose weights are unchanged, none move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.ranks import number_rows

Tree = dict[str, dict[str, dict[int, float]]]

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4


def even_tree(shards: int) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, in racks of four and regions of two racks."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = tree.setdefault(f"region {rack // RACKS_PER_REGION}", {})
        region.setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, which takes rows only into that shard."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(node: dict, keys: list[str], path: str) -> Column:
    children = [(i, name, child) for i, (name, child) in enumerate(node.items()) if _weight(child) > 0]
    if not children:
        raise ValueError("a tree needs a shard with a weight above zero")
    goals = [_descend(child, keys, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)
             for _, name, child in children]
    if len(children) == 1:
        return goals[0]
    draws = []
    for i, name, child in children:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(f"{path}/{name}")), 11)
        draws.append(F.struct((F.log((bits + 1) * F.lit(2.0 ** -53)) / F.lit(float(_weight(child)))).alias("draw"),
                              F.lit(i).alias("child")))
    chosen = F.greatest(*draws)["child"]
    place = F.when(chosen == children[0][0], goals[0])
    for (i, _, _), goal in zip(children[1:], goals[1:], strict=True):
        place = place.when(chosen == i, goal)
    return place


def shard_of(keys: list[str], tree: Tree) -> Column:
    """The shard that the tree gives to the row with these keys; null keys count as a value."""
    return _descend(tree, keys, "").cast("int")


def place_rows(rows: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard, gapless from 0) and ``grown_shard``.

    ``grown_shard`` is the shard under the tree ``grown``, or null without one.
    The key alone decides, so copies of a text with other keys are spread evenly,
    and rows that repeat a key share a shard.  An empty table gives an empty result.
    """
    placed = rows.withColumns({
        "shard": shard_of([key], tree),
        "grown_shard": shard_of([key], grown) if grown else F.lit(None).cast("int")})
    return number_rows(placed, ["shard"], [key], "slot")


def document_sizes(text: str = "text") -> dict[str, Column]:
    """Columns describing a stored document: bytes with its length prefix, and a checksum."""
    content = F.coalesce(F.col(text), F.lit(""))
    return {"size": (F.octet_length(content) + 8).cast("long"), "text_crc32": F.crc32(content)}
