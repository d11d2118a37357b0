"""Jobs over replies and quotes: whole conversations, and the network of who answers and quotes whom."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tertulia.operators import conversations, graph
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


@dataclass(frozen=True)
class ConversationOutputs:
    replies: str
    loops: str


def run_conversations(spark: SparkSession, links: DataFrame, out_dir: str) -> ConversationOutputs:
    """Store every reply with its root and depth, and apart from them the replies whose chain runs into a loop."""
    out = ConversationOutputs(f"{out_dir}/replies", f"{out_dir}/loops")
    traced, loops = conversations.trace_replies(links)
    traced.join(links.select("id", "screen_name", "created_at"), "id").write.parquet(out.replies)
    links.join(loops, "id", "left_semi").write.parquet(out.loops)
    return out


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies, participants, depth and time span of every conversation."""
    out = run_conversations(spark, load(spark, data_dir, "post_links"), new_run_dir(spark, "conversations"))
    return conversations.conversation_summary(spark.read.parquet(out.replies), load(spark, data_dir, "posts"))


@dataclass(frozen=True)
class ReplyNetworkOutputs:
    edges: str
    vertices: str
    in_degrees: str
    out_degrees: str


def run_reply_quote_network(spark: SparkSession, links: DataFrame, out_dir: str, min_weight: int = 2) -> ReplyNetworkOutputs:
    """Store the edges first, then the vertices and degrees that follow from the stored edges."""
    out = ReplyNetworkOutputs(*(f"{out_dir}/{name}" for name in ReplyNetworkOutputs.__dataclass_fields__))
    graph.reply_quote_edges(links, min_weight).write.parquet(out.edges)
    network = graph.Graph.from_edges(spark.read.parquet(out.edges))
    network.vertices.write.parquet(out.vertices)
    network.in_degrees().write.parquet(out.in_degrees)
    network.out_degrees().write.parquet(out.out_degrees)
    return out


def reply_quote_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers and quotes whom at least twice, with how often."""
    out = run_reply_quote_network(spark, load(spark, data_dir, "post_links"), new_run_dir(spark, "reply_network"))
    return spark.read.parquet(out.edges)


def reply_responsiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts answer those who write to them, and how fast."""
    return conversations.reply_responsiveness(load(spark, data_dir, "post_links"))
