"""Graph jobs: the reviewer co-occurrence graph, its traversal, betweenness, components,
modularity, and the declared friendship network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import communities, friends, graph
from revmine.operators.skew import lookup
from revmine.session import checkpoint_base, stored
from revmine.sources import sinks
from revmine.sources.tables import Tables

MIN_COMMON = 7


def cooccurrence_graph(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Reviewers linked when they reviewed at least ``min_common`` of the same businesses."""
    return graph.cooccurrence_graph(Tables(spark, data_dir).review, "user_id", "business_id", min_common)


def _edges(spark: SparkSession, data_dir: str, min_common: int) -> DataFrame:
    return cooccurrence_graph(spark, data_dir, min_common).select("src", "dst")


def _stored_edges(spark: SparkSession, data_dir: str, min_common: int) -> DataFrame:
    """The edges for jobs that pass over them many times: Parquet keeps them small, as ids repeat."""
    return stored(_edges(spark, data_dir, min_common), "edges")


def vertex_degrees(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    return graph.vertex_degrees(_edges(spark, data_dir, min_common))


def shortest_path_dag(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Distances and shortest-path parents from every vertex."""
    return graph.shortest_path_dag(_stored_edges(spark, data_dir, min_common))


def edge_betweenness(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON, out_dir: str | None = None) -> DataFrame:
    """Edge betweenness with equal credit split among shortest-path parents, ranked; also as text, a line per edge."""
    scores = graph.edge_betweenness(_stored_edges(spark, data_dir, min_common), "equal")
    return sinks.save_with_report(scores, "edge-betweenness", sinks.write_betweenness_report, out_dir)


def edge_betweenness_brandes(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Textbook edge betweenness (credit in proportion to shortest-path counts), ranked."""
    return graph.edge_betweenness(_stored_edges(spark, data_dir, min_common), "paths")


def connected_components(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Each vertex with the smallest vertex of its component."""
    return graph.connected_components(_stored_edges(spark, data_dir, min_common))


def modularity(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Residual and standard modularity of the component partition."""
    edges = _stored_edges(spark, data_dir, min_common)
    return graph.modularity(edges, graph.connected_components(edges))


def reviewer_communities(spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON, out_dir: str | None = None) -> DataFrame:
    """Groups of reviewers who review the same businesses, by best modularity; also as text, a line per group."""
    found = communities.find_communities(_edges(spark, data_dir, min_common))
    return sinks.save_with_report(found, "reviewer-communities", sinks.write_community_report, out_dir)


def _friendships(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All reviewers and the links between them that either side's friends name."""
    reviewers = Tables(spark, data_dir).reviewer
    ids = reviewers.select(F.col("user_id").alias("vertex")).distinct()
    links = reviewers.select(F.col("user_id").alias("a"), F.explode("friends").alias("b"))
    known = links.join(ids.select(F.col("vertex").alias("b")), "b", "left_semi")
    checkpoint_base(spark)
    return ids, graph.canonical_edges(known, "a", "b").checkpoint(eager=True)


def friend_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of reviewers in the friendship lists, with group sizes."""
    ids, edges = _friendships(spark, data_dir)
    comps = graph.connected_components(edges, ids)
    sizes = comps.groupBy("community").agg(F.count("*").alias("size"))
    return lookup(comps, sizes, "community", spread_by="vertex").select(F.col("vertex").alias("user_id"), "community", "size")


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of each reviewer's friends are friends themselves, and their share of all such pairs."""
    ids, edges = _friendships(spark, data_dir)
    return friends.triangles(edges, ids).withColumnsRenamed({"vertex": "user_id", "degree": "n_friends"})


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tightest group of mutual friends that each reviewer belongs to, by the friends everyone has in it."""
    ids, edges = _friendships(spark, data_dir)
    return friends.core_numbers(edges, ids).withColumnsRenamed({"vertex": "user_id", "degree": "n_friends"})


def influential_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential every reviewer is among those who name friends, and by how many they are named."""
    reviewers = Tables(spark, data_dir).reviewer
    ids = reviewers.select(F.col("user_id").alias("vertex")).distinct()
    named = reviewers.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst")).where("src != dst").distinct()
    links = named.join(ids.select(F.col("vertex").alias("dst")), "dst", "left_semi").select("src", "dst")
    return graph.influence(links, ids).withColumnsRenamed({"vertex": "user_id"})
