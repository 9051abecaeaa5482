"""A persistent forest index for looking up a leaf's ancestors and a node's leaves.

The leaves of each root are numbered from 0 in depth-first order, so the leaves of any node form a contiguous
range of `n_leaves` positions starting at `first_pos`. The index consists of three keyed tables:

- `paths`, keyed by leaf: its path in each tree, its position `pos`, and its root's leaf count `root_size`.
- `nodes`, keyed by internal node: its parent, root and leaf range.
- `pages`, keyed by root and page: `PAGE_LEAVES` consecutive leaves with their paths. Paging spreads a very
  large root across all buckets, and makes a narrow range scan as cheap there as on any other root.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from kinwalk.operators import skew
from kinwalk.operators.forest import TREE_NODE, Forest, filter_by_leaves
from kinwalk.session import run_concurrently
from kinwalk.sources import files
from kinwalk.sources.keyed_table import KeyedTable
from kinwalk.sources.scratch import StagedTable, scratch_scope

MANIFEST = "index.json"
PAGE_LEAVES = 256
ROOT = ["tree", "root_depth", "root"]

_PAGE = [*ROOT, "page"]
_ROOT_OF_PATH = ["size(path) AS root_depth", "element_at(path, -1) AS root"]


class LeafRange(NamedTuple):
    """A node's leaves, as a contiguous range of leaf positions under its root."""

    tree: int
    root_depth: int
    root: str
    first_pos: int
    n_leaves: int


def has_index(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{MANIFEST}")


def index_forest(forest: Forest, path: str) -> IndexedForest:
    """Write the forest's index to `path` if none exists, then open it.

    The manifest is written last, so readers never use the output of a build that fails or loses a race.
    """
    spark = forest.links.sparkSession
    if not has_index(spark, path):
        with scratch_scope():
            tables = _write_tables(forest, path)
        metadata = {
            "n_trees": forest.n_trees,
            "max_depth": forest.max_depth,
            "page_leaves": PAGE_LEAVES,
        }
        with suppress(FileExistsError):
            files.write_marker(spark, f"{path}/{MANIFEST}", metadata | tables)
    return IndexedForest(spark, path)


class IndexedForest(Forest):
    """A forest backed by the index at `path`. Operators given sources or roots read only the relevant part.

    The index is self-contained. If `steps` is omitted, the links are reconstructed from the indexed paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        steps: DataFrame | None = None,
        degrees: DataFrame | None = None,
    ):
        manifest = files.read_marker(spark, f"{path}/{MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no finished index")
        tables = (
            KeyedTable(spark, path, manifest[name])
            for name in ("paths", "nodes", "pages")
        )
        self._by_leaf, self._by_node, self._by_page = tables
        self._page_leaves = manifest["page_leaves"]
        if steps is None:
            steps = (
                self._all_nodes()
                .selectExpr("tree", "depth + 1 AS depth", "node AS child", "parent")
                .dropna()
            )
        super().__init__(steps, manifest["n_trees"], manifest["max_depth"], degrees)
        self._paths = self._by_leaf.rows.select("tree", "leaf", "path")

    @property
    def leaves(self) -> DataFrame:
        return self._paths.selectExpr("leaf AS node").distinct()

    @property
    def labels(self) -> DataFrame:
        """`(tree, depth, node, root, root_depth, first_pos, n_leaves)` for every node on a path, including leaves."""
        return self._all_nodes().drop("parent")

    def ancestors(self, ids: Sequence[str]) -> DataFrame:
        """Return `(leaf, tree, depth, node)` for all ancestors of a small set of leaves."""
        exploded = self._paths_of(ids).selectExpr(
            "leaf", "tree", "posexplode(path) AS (below, node)"
        )
        return exploded.selectExpr("leaf", "tree", "below + 1 AS depth", "node")

    def leaves_below(self, tree: int, depth: int, node: str) -> DataFrame:
        """Return `(pos, leaf)` for a node's leaves: the node itself at depth 0, or no rows if it is on no path."""
        if depth == 0:
            return (
                self._paths_of([node]).filter(col("tree") == tree).select("pos", "leaf")
            )
        leaf_range = self.spans([(tree, depth, node)]).get(
            (tree, depth, node), LeafRange(tree, depth, node, 0, 0)
        )
        same_root = (
            (col("tree") == tree)
            & (col("root_depth") == leaf_range.root_depth)
            & (col("root") == leaf_range.root)
        )
        in_range = col("pos").between(
            leaf_range.first_pos, leaf_range.first_pos + leaf_range.n_leaves - 1
        )
        return (
            self.pages([leaf_range]).filter(same_root & in_range).select("pos", "leaf")
        )

    def locate(self, ids: Sequence[str]) -> list[Row]:
        """Collect `(tree, leaf, path, root_size)` for a small set of leaves, one row per leaf and tree."""
        return self._paths_of(ids).select("tree", "leaf", "path", "root_size").collect()

    def spans(
        self, nodes: Iterable[tuple[int, int, str]]
    ) -> dict[tuple[int, int, str], LeafRange]:
        """Look up the leaf ranges of a small set of internal nodes `(tree, depth, node)`."""
        node_keys = set(nodes)
        key_filter = _in_ids_sql(
            "concat_ws(' ', tree, depth, node)",
            (" ".join(map(str, node)) for node in node_keys),
        )
        matched = (
            self._by_node.fetch(node_keys)
            .filter(key_filter)
            .select(*TREE_NODE, *LeafRange._fields)
        )
        return {row[:3]: LeafRange(*row[3:]) for row in matched.collect()}

    def pages(self, leaf_ranges: Iterable[LeafRange]) -> DataFrame:
        """Fetch pages covering `leaf_ranges` as `(tree, root_depth, root, pos, leaf, path)`; may include extra leaves."""
        page_size = self._page_leaves
        keys = (
            (*leaf_range[:3], page)
            for leaf_range in set(leaf_ranges)
            if leaf_range.n_leaves
            for page in range(
                leaf_range.first_pos // page_size,
                (leaf_range.first_pos + leaf_range.n_leaves - 1) // page_size + 1,
            )
        )
        return self._by_page.fetch(keys).select(*ROOT, "pos", "leaf", "path")

    def only(self, nodes: DataFrame) -> Forest:
        subforest = super().only(nodes)
        subforest._paths = self._paths_among(nodes).select("tree", "leaf", "path")
        return subforest

    def around(self, sources: DataFrame | None) -> Forest:
        if sources is None:
            return self
        source_paths = self._paths_among(sources)
        roots = source_paths.selectExpr(
            "tree", *_ROOT_OF_PATH, "0L AS first_pos", "root_size AS n_leaves"
        ).distinct()
        subforest = Forest(self.steps, self.n_trees, self.max_depth)
        subforest._paths = self._within(roots).select("tree", "leaf", "path")
        return subforest

    def paths_through(self, nodes: DataFrame) -> DataFrame:
        leaf_ranges = self._by_node.matching(nodes).join(nodes, TREE_NODE, "left_semi")
        return self._within(leaf_ranges).select(*TREE_NODE, "leaf", "path")

    def _within(self, leaf_ranges: DataFrame) -> DataFrame:
        """Join rows with `LeafRange` columns to the leaves in each range, using the page as the join key."""
        first, last = (
            f"({pos}) DIV {self._page_leaves}"
            for pos in ("first_pos", "first_pos + n_leaves - 1")
        )
        range_pages = StagedTable(
            leaf_ranges.selectExpr("*", f"explode(sequence({first}, {last})) AS page")
        )
        matched = self._by_page.matching(range_pages.rows).join(
            range_pages.lookup(), _PAGE
        )
        return matched.filter("pos >= first_pos AND pos < first_pos + n_leaves")

    def _paths_of(self, ids: Sequence[str]) -> DataFrame:
        return self._by_leaf.fetch(zip(ids)).filter(_in_ids_sql("leaf", ids))

    def _paths_among(self, nodes: DataFrame) -> DataFrame:
        return filter_by_leaves(
            self._by_leaf.matching(nodes.selectExpr("node AS leaf")), nodes
        )

    def _all_nodes(self) -> DataFrame:
        leaves = self._by_leaf.rows.selectExpr(
            "tree",
            "0",
            "leaf",
            "element_at(path, -1)",
            "size(path)",
            "pos",
            "1L",
            "path[0]",
        )
        return self._by_node.rows.union(leaves)


def _write_tables(forest: Forest, path: str) -> dict[str, dict]:
    numbered = StagedTable(
        _number_leaves(forest), n_visits="coalesce(sum(root_depth), 0)"
    )
    paths = numbered.rows.select("tree", "leaf", "path", "pos", "root_size")
    pages = numbered.rows.selectExpr(
        *ROOT, f"pos DIV {PAGE_LEAVES} AS page", "pos", "leaf", "path"
    )
    nodes = (
        numbered.rows.selectExpr("*", "posexplode(path) AS (below, node)")
        .groupBy(
            *ROOT,
            expr("below + 1 AS depth"),
            "node",
            expr("get(path, below + 1) AS parent"),
        )
        .agg(expr("min(pos) AS first_pos"), expr("count(1) AS n_leaves"))
        .select(*TREE_NODE, "root", "root_depth", "first_pos", "n_leaves", "parent")
    )
    tables = {
        "paths": (paths, ["leaf"], numbered.count),
        "nodes": (nodes, TREE_NODE, numbered.measures["n_visits"]),
        "pages": (pages, _PAGE, numbered.count),
    }
    table_metadata = run_concurrently(
        paths.sparkSession,
        lambda table: KeyedTable.write(*table, path),
        tables.values(),
    )
    return dict(zip(tables, table_metadata))


def _number_leaves(forest: Forest) -> DataFrame:
    """Number each root's leaves in root-to-leaf path order, without sorting a large root in a single task."""
    paths = (
        forest.paths
        if forest.is_traced
        else Forest(forest.steps, forest.n_trees, forest.max_depth).paths
    )
    keyed_paths = paths.selectExpr("*", *_ROOT_OF_PATH).selectExpr(
        f"struct({', '.join(reversed(ROOT))}) AS top",
        "array_append(reverse(path), leaf) AS way_down",
    )
    if (n_paths := paths.count()) <= skew.GROUP_LIMIT:
        numbered = skew.add_running_total(keyed_paths, "top", "way_down", "1L", n_paths)
    else:
        numbered = skew.add_skew_aware_running_total(
            keyed_paths, "top", "way_down", "1L"
        )
    path_exprs = (
        "element_at(way_down, -1) AS leaf",
        "reverse(slice(way_down, 1, root_depth)) AS path",
    )
    return numbered.select("*", "top.*").selectExpr(
        *ROOT, *path_exprs, "top_start AS pos", "top_total AS root_size"
    )


def _in_ids_sql(column: str, ids: Iterable[str]) -> str:
    """Build a SQL `IN` predicate, hex-encoding the ids because they may contain any character."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in ids)
    return f"{column} IN ({literals or 'NULL'})"
