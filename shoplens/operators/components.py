"""Connected components by contraction.

Each round puts the nodes in an order, lets every node join the first node
among itself and its neighbours, and replaces each link's ends by the nodes
they joined. The first round goes by the nodes themselves: callers mostly link
records to the least of a set, and such a star becomes one node at once. Each
later round has a new pseudo-random order, by which a constant share of the
nodes disappears whatever the shape of the graph, so a chain of n nodes takes
about log(n) rounds. Links shrink with the nodes; each round's tables are checkpointed to
the shared folder, which keeps plans short and lets hot nodes be split, since
no join side is an aggregate on the join key. Before each round, a task replaces the links it
holds by stars around the node that comes first, so links that fit in one partition need
only one more round; each round costs the driver plans and compiled code. Nothing is collected, and joins are
never broadcast: the hash tables of many small rounds would fill the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir

#: Links that a task contracts at once.
HELD_LINKS = 1 << 20


def _stars(links: pd.DataFrame) -> pd.DataFrame:
    """Links both ways between each node and the first node, by ``hu`` and ``hv``, that ``links`` connect it to."""
    codes, nodes = pd.factorize(pd.concat([links.u, links.v], ignore_index=True), sort=True)
    hashes = np.zeros(len(nodes), np.int64)
    hashes[codes] = np.concatenate([links.hu, links.hv])
    order = np.argsort(hashes, kind="stable")
    place = np.empty(len(nodes), np.int64)
    place[order] = np.arange(len(nodes))
    a, b = place[codes].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    leaf, centre = (np.asarray(nodes)[order[at]] for at in (leaves, root[leaves]))
    return pd.DataFrame({"u": np.concatenate([leaf, centre]), "v": np.concatenate([centre, leaf])})


def _contracted(pairs: DataFrame, turn: int) -> DataFrame:
    """``(u, v)`` both ways with the same components as ``pairs``, as stars where a task holds connected links."""

    def contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= HELD_LINKS:
                yield _stars(pd.concat(held, ignore_index=True))
                held, n = [], 0
        if n:
            yield _stars(pd.concat(held, ignore_index=True))

    one_way = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    return one_way.select("u", "v", _order("u", turn).alias("hu"), _order("v", turn).alias("hv")).mapInPandas(contract, pairs.schema).checkpoint(eager=True)


def _order(node: str, turn: int):
    return F.xxhash64(node, F.lit(turn)) if turn else F.lit(0).cast("long")


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the least node of the component. Repeated links, links
    of a node to itself and links with a NULL end are harmless.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = _contracted(pairs, 0)
    joined = []
    while not edges.isEmpty():
        turn = len(joined)
        first = F.min(F.struct(_order("v", turn).alias("h"), F.col("v").alias("n")))
        own = F.struct(_order("u", turn).alias("h"), F.col("u").alias("n"))
        step = (edges.groupBy("u").agg(first.alias("f"))
                .select("u", F.least(F.col("f"), own)["n"].alias("r")).checkpoint(eager=True))
        joined.append(step)
        left = (edges.where("u < v").join(step.withColumnRenamed("r", "ru").hint("merge"), "u")
                .join(step.select(F.col("u").alias("v"), F.col("r").alias("rv")).hint("merge"), "v")
                .where("ru <> rv").select(F.col("ru").alias("u"), F.col("rv").alias("v")))
        edges = _contracted(left, len(joined))
    if not joined:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("u").alias("r"), F.col("r").alias("root"))
        roots = joined.pop().join(later.hint("merge"), "r", "left").select("u", F.coalesce("root", "r").alias("r"))
    roots = roots.checkpoint(eager=True)
    least = roots.groupBy("r").agg(F.min("u").alias("component")).checkpoint(eager=True)
    return roots.join(least, "r").select(F.col("u").alias("node"), "component")


def connected_components(edges: DataFrame, node: str = "node", ident: str = "ident") -> DataFrame:
    """``(node, component)`` for records that share identifiers, directly or through a chain.

    ``edges`` holds (node, ident) pairs. The records of an identifier are
    linked to its least record rather than to each other, so an identifier
    shared by a million records costs a million links. Records that share no
    identifier with another are absent.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(node).alias("a"), F.col(ident).alias("i")).distinct().checkpoint(eager=True)
    least = pairs.groupBy("i").agg(F.min("a").alias("b")).checkpoint(eager=True)
    return components_of_links(pairs.join(least, "i")).withColumnRenamed("node", node)
