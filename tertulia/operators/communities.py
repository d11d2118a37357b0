"""Communities of the retweet network: groups whose members retweet each other more than outsiders.

A grouping is improved by moving single users, then by merging whole groups,
for as long as its modularity rises.  Many users move at once.  When their
moves get in each other's way and modularity does not rise, only moves that
touch different groups are made, whose gains add up exactly.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tertulia.operators.graph_algorithms import connected_components
from tertulia.session import new_run_dir

# Moves that raise modularity by less are not worth making.
LEAST_GAIN = 1e-7


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def undirected_links(edges: DataFrame) -> DataFrame:
    """``a, b, w``: the summed weight between two different users, once in each direction."""
    ends = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = edges.where(F.col("src") != F.col("dst")).select(F.explode(F.array(ends("src", "dst"), ends("dst", "src"))).alias("e"), "weight")
    return both.groupBy("e.a", "e.b").agg(F.sum("weight").cast("double").alias("w"))


def follow_the_most_retweeted(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """A first grouping, ``id, own``: retweeted users lead a group, the others join the user they retweet most."""
    between = edges.where(F.col("src") != F.col("dst"))
    leaders = between.select(F.col("dst").alias("id")).distinct().withColumn("leads", F.lit(True))
    first = F.min(F.struct((-F.col("weight")).alias("weight"), "dst"))
    joins = between.groupBy(F.col("src").alias("id")).agg(first.alias("first"))
    return vertices.join(leaders, "id", "left").join(joins, "id", "left").select(
        "id", F.when(F.col("leads"), F.col("id")).otherwise(F.coalesce("first.dst", "id")).alias("own")
    )


class _Moves:
    """One state of a grouping: for each node its group ``own``, the best other group ``to`` and the ``gain`` of moving there."""

    def __init__(self, links: DataFrame, members: DataFrame, total: float, turn: int):
        # A node's strength travels with it: members are (id, own, k).
        groups = members.groupBy("own").agg(F.sum("k").alias("d"))
        links_in = links.join(members.select(F.col("id").alias("b"), F.col("own").alias("to")), "b")
        pull = links_in.groupBy(F.col("a").alias("id"), "to").agg(F.sum("w").alias("w"))
        nodes = members.join(groups, "own")
        value = lambda w, d: w / total - F.col("k") * d / (2 * total**2)
        options = (
            pull.join(groups.select(F.col("own").alias("to"), F.col("d").alias("d_to")), "to")
            .join(nodes, "id", "right")
            .groupBy("id", "own", "k", "d")
            .agg(
                F.coalesce(F.max(F.when(F.col("to") == F.col("own"), F.col("w"))), F.lit(0.0)).alias("w"),
                F.max(F.when(F.col("to") != F.col("own"), F.struct(value(F.col("w"), F.col("d_to")).alias("value"), "to"))).alias("best"),
            )
        )
        # Standing alone has value 0; a new group's name holds the turn, so that it is in use nowhere else.
        alone = F.struct(F.lit(0.0).alias("value"), F.concat(F.lit(f"{turn}:"), "id").alias("to"))
        best = F.when(F.col("best.value") > 0, F.col("best")).otherwise(alone)
        chosen = options.select(
            "id", "own", "k", best["to"].alias("to"), (best["value"] - value(F.col("w"), F.col("d") - F.col("k"))).alias("gain"),
            (F.col("w") / (2 * total) - F.col("k") * F.col("d") / (4 * total**2)).alias("quality"),
        )
        seen = Observation()
        self.nodes = _stored(chosen.observe(seen, F.sum("quality").alias("quality"), F.count_if(F.col("gain") > LEAST_GAIN).alias("n")))
        self.quality, self.open = seen.get.get("quality") or 0.0, seen.get.get("n") or 0

    def moved(self, moves) -> DataFrame:
        """The grouping after the moves for which the column ``moves`` is true."""
        return self.nodes.select("id", F.when(moves, F.col("to")).otherwise(F.col("own")).alias("own"), "k")

    def about_half(self, turn: int) -> DataFrame:
        return self.moved((F.col("gain") > LEAST_GAIN) & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0))

    def apart(self) -> DataFrame:
        """Make each move that gains most among all that touch either of its two groups."""
        touched = self.nodes.where(F.col("gain") > LEAST_GAIN).select(F.explode(F.array("own", "to")).alias("group"), F.struct("gain", "id").alias("move"))
        wins = touched.groupBy("group").agg(F.max("move").alias("move")).groupBy("move.id").agg(F.count(F.lit(1)).alias("wins"))
        nodes = self.nodes.join(wins, "id", "left")
        return nodes.select("id", F.when(F.col("wins") == 2, F.col("to")).otherwise(F.col("own")).alias("own"), "k")


def _improve(links: DataFrame, members: DataFrame, total: float, turns) -> tuple[DataFrame, bool]:
    """Move single nodes until no move gains; also tells whether any did."""
    state, changed = _Moves(links, members, total, next(turns)), False
    while state.open:
        turn = next(turns)
        trial = _Moves(links, state.about_half(turn), total, turn)
        if trial.quality <= state.quality + LEAST_GAIN / 2:
            trial = _Moves(links, state.apart(), total, next(turns))
            if trial.quality <= state.quality:
                break
        state, changed = trial, True
    return state.nodes.select("id", "own", "k"), changed


def communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Group the vertices by modularity: ``id, community, size``.

    The weight between two users is the sum of both directions; self-loops add
    none.  In the result no single move to another community, or out alone,
    raises modularity by more than a millionth, and every community hangs
    together through its own members.  ``community`` is its smallest id.
    Vertices without links stand alone.
    """
    links = _stored(undirected_links(edges))
    total = (links.agg(F.sum("w")).first()[0] or 0.0) / 2
    vertices = vertices.select("id").distinct()
    if total:
        strength = links.groupBy(F.col("a").alias("id")).agg(F.sum("w").alias("k"))
        members = follow_the_most_retweeted(vertices, edges).join(strength, "id")
        turns = count()
        while True:
            members, _ = _improve(links, members, total, turns)
            group = members.select("id", "own")
            between = links.join(group.select(F.col("id").alias("a"), F.col("own").alias("from")), "a").join(
                group.select(F.col("id").alias("b"), F.col("own").alias("to")), "b"
            )
            # Whole groups move like single users of a smaller network.
            merged = _stored(between.where(F.col("from") != F.col("to")).groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("w").alias("w")))
            whole = members.groupBy(F.col("own").alias("id")).agg(F.sum("k").alias("k")).select("id", F.col("id").alias("own"), "k")
            joined, changed = _improve(merged, whole, total, turns)
            if changed:
                members = members.join(joined.select(F.col("id").alias("own"), F.col("own").alias("new")), "own").select("id", F.col("new").alias("own"), "k")
                continue
            inner = between.where((F.col("from") == F.col("to")) & (F.col("a") < F.col("b")))
            parts = _stored(connected_components(vertices, inner.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
            linked = parts.join(members.select("id", "own", "k"), "id")
            n = linked.agg(F.count_distinct("component").alias("parts"), F.count_distinct("own").alias("groups")).first()
            if n["parts"] == n["groups"]:
                break
            members = linked.select("id", F.col("component").alias("own"), "k")
    else:
        parts = vertices.select("id", F.col("id").alias("component"), F.lit(1).cast("long").alias("size"))
    return parts.select("id", F.col("component").alias("community"), "size")
