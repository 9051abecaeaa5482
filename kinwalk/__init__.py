"""Album and tag similarity using coalescing random walks on Spark DataFrames."""

from kinwalk.functions.weights import Scoring
from kinwalk.operators.forest import (
    Forest,
    ancestor_paths,
    forest_sizes,
    merge_walkers,
    subtree_leaves,
    visited_sets,
)
from kinwalk.operators.forest_index import IndexedForest, index_forest
from kinwalk.operators.graph import (
    album_adjacency,
    degrees,
    drop_untagged,
    graph_counts,
    inverted_index,
    orient,
    to_edges,
    top_by_degree,
    vertices,
)
from kinwalk.operators.matrix import popular_similarity_matrix
from kinwalk.operators.neighbors import neighbor_lists, neighbors_of, top_k_similar
from kinwalk.operators.scores import first_meetings, score_pairs, similarity_scores
from kinwalk.operators.steps import avoiding_step, random_step, seed_walkers
from kinwalk.operators.walk import WalkSettings, build_forest, grow_forest
from kinwalk.operators.walk_index import StoredWalkIndex, WalkIndex, store_walk_index
from kinwalk.session import build_session
from kinwalk.sources.text import (
    read_tag_lists,
    write_neighbor_lists,
    write_similarity_matrix,
)

__all__ = [
    "Forest",
    "IndexedForest",
    "Scoring",
    "StoredWalkIndex",
    "WalkIndex",
    "WalkSettings",
    "album_adjacency",
    "ancestor_paths",
    "avoiding_step",
    "build_forest",
    "build_session",
    "degrees",
    "drop_untagged",
    "first_meetings",
    "forest_sizes",
    "graph_counts",
    "grow_forest",
    "index_forest",
    "inverted_index",
    "merge_walkers",
    "neighbor_lists",
    "neighbors_of",
    "orient",
    "popular_similarity_matrix",
    "random_step",
    "read_tag_lists",
    "score_pairs",
    "seed_walkers",
    "similarity_scores",
    "store_walk_index",
    "subtree_leaves",
    "to_edges",
    "top_by_degree",
    "top_k_similar",
    "vertices",
    "visited_sets",
    "write_neighbor_lists",
    "write_similarity_matrix",
]
