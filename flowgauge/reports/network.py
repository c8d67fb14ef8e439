"""Graph reports that treat addresses as nodes and flows as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from flowgauge.operators import graph


def _build_edges(flows_df: DataFrame) -> DataFrame:
    """Return one edge per flow with a non-empty source and destination."""
    valid_df = flows_df.filter((col("src_ip") != "") & (col("dst_ip") != ""))
    return valid_df.select(col("src_ip").alias("src"), col("dst_ip").alias("dst"))


def find_address_components(flows_df: DataFrame) -> DataFrame:
    """Return each address's connected component, ignoring flow direction."""
    return graph.connected_components(_build_edges(flows_df)).select(
        col("node").alias("address"), "component", col("size").alias("n_addresses")
    )


def compute_address_pagerank(flows_df: DataFrame) -> DataFrame:
    """Compute each address's inbound flow count and PageRank, weighting edges by flow count."""
    weighted_edges_df = (
        _build_edges(flows_df).groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    ranks_df = graph.page_rank(weighted_edges_df)
    return ranks_df.withColumnsRenamed({"node": "address", "weight_in": "n_flows_in"})


def find_reachable_addresses(flows_df: DataFrame, origin: str) -> DataFrame:
    """Find the addresses reachable from ``origin`` and the shortest path to each."""
    reachable_df = graph.shortest_hops(_build_edges(flows_df), origin)
    return reachable_df.withColumnsRenamed({"node": "address", "via": "via_address"})
