"""The forest of merged random walks, and queries on its hierarchy.

A link `(tree, depth, child, parent)` records that the walker at `child` at `depth - 1` moved to
`parent`. A *tree node* is a vertex at one depth of one tree, so the same vertex at two depths is
two nodes. The leaves are the children of the links at depth 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinwalk.functions import parcels
from kinwalk.functions.parcel_paths import paths_from_below
from kinwalk.operators import skew
from kinwalk.sources import files
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

TREE_NODE = ["tree", "depth", "node"]
# Above this total file size, a forest's levels are considered too large for broadcast joins.
DOUBLING_BYTES = 32 << 20
PATHS_PER_TASK = 500_000
_ADDRESSED_ENDS = [("parent", "address"), ("child", "next_address")]


class Forest:
    """A link table with its tree count (used to normalize scores) and depth limit.

    `steps` may contain dead ends (a null `parent`) and extra columns; `links` has neither. `degrees`
    holds the source graph's `(node, degree)` rows, if known. `by_level` means that no partition of `steps`
    contains more than one depth. `rankings` holds the rankings cached by `neighbors.cache_ranking`.
    """

    def __init__(
        self,
        steps: DataFrame,
        n_trees: int,
        max_depth: int,
        degrees: DataFrame | None = None,
        by_level: bool = False,
    ):
        self.steps = steps
        self.by_level = by_level
        self.degrees = degrees
        self.links = steps.filter("parent IS NOT NULL").selectExpr(
            "tree", "depth", "child", "parent"
        )
        self.n_trees = n_trees
        self.max_depth = max_depth
        self.rankings: dict[tuple, DataFrame] = {}
        self._paths: DataFrame | None = None

    @classmethod
    def from_links(cls, links: DataFrame) -> Forest:
        """Create a forest from a link table, inferring the tree count and maximum depth."""
        heights = links.groupBy("tree").agg(expr("max(depth) AS height"))
        n_trees, max_depth = heights.selectExpr(
            "count(1)", "greatest(max(height), 1)"
        ).first()
        return cls(links, n_trees, max_depth)

    @property
    def leaves(self) -> DataFrame:
        """The start vertices of the walks, in the column `node`."""
        return self.links.filter("depth = 1").selectExpr("child AS node").distinct()

    @property
    def is_traced(self) -> bool:
        """Whether `paths` is already materialized."""
        return self._paths is not None

    @property
    def is_large(self) -> bool:
        """Whether joining two levels would require a shuffle."""
        return files.total_size_exceeds(
            self.links.sparkSession, self.links.inputFiles(), DOUBLING_BYTES
        )

    def share_of_leaves(self, nodes: DataFrame) -> float:
        """Return the number of `nodes` as a fraction of the leaf count per tree."""
        starts = self._level(1) if self._paths is None else self._paths
        return nodes.count() * self.n_trees / max(starts.count(), 1)

    def traced(self) -> Forest:
        """Materialize the paths now so that subforests and concurrent jobs can reuse them."""
        if self._paths is None:
            self._paths = stage(
                self._trace().selectExpr("tree", "start AS leaf", "above AS path")
            )
        return self

    @property
    def paths(self) -> DataFrame:
        """`(tree, leaf, path)`: the vertices each leaf's walker visits at depths 1, 2, ..."""
        return self.traced()._paths

    def only(self, nodes: DataFrame) -> Forest:
        """Restrict the forest to the leaves in `nodes`, so that no paths are computed for the others."""
        starts = self.links.filter("depth = 1").join(
            nodes.selectExpr("node AS child"), "child", "left_semi"
        )
        if self._paths is None and self.is_large:
            return Forest(self._links_above(starts), self.n_trees, self.max_depth)
        subforest = Forest(
            self.links.filter("depth > 1").unionByName(starts),
            self.n_trees,
            self.max_depth,
        )
        if self._paths is not None:
            subforest._paths = filter_by_leaves(self._paths, nodes)
        return subforest

    def around(self, sources: DataFrame | None) -> Forest:
        """Restrict `paths` to the leaves that meet any of `sources`, unless all paths are already materialized.

        Traverses up from the sources to their roots, then back down. As long as the frontier is
        small, each level of links is scanned without a shuffle.
        """
        if sources is None or self._paths is not None:
            return self
        subforest = Forest(self.steps, self.n_trees, self.max_depth)
        subforest._paths = materialize_and_clean_up(
            lambda: self._paths_below(self._roots_above(sources))
        )
        return subforest

    def paths_through(self, nodes: DataFrame) -> DataFrame:
        """Return `(tree, depth, node, leaf, path)` for each leaf under each of the given distinct internal nodes."""
        ancestors = self.paths.selectExpr(
            "*", "posexplode(path) AS (below, node)"
        ).selectExpr("*", "below + 1 AS depth")
        return ancestors.join(nodes, TREE_NODE, "left_semi").select(
            *TREE_NODE, "leaf", "path"
        )

    def descend(self, nodes: DataFrame) -> DataFrame:
        """Return `(tree, depth, node, seen_depth, seen)` for every descendant of the given distinct nodes.

        Does not compute paths. As long as the frontier is small, each level of links is scanned without a shuffle.
        """
        roots = StagedTable(
            nodes.selectExpr(*TREE_NODE, "depth AS seen_depth", "node AS seen"),
            highest="max(depth)",
        )
        levels = [StagedTable(roots.rows.limit(0))]
        for depth in range(min(roots.measures["highest"] or 0, self.max_depth), 0, -1):
            links = self._level(depth).withColumnRenamed("parent", "seen")
            parents = (roots.lookup().filter(f"depth = {depth}"), levels[-1].lookup())
            children = DataFrame.union(
                *(links.join(parent_df, ["tree", "seen"]) for parent_df in parents)
            )
            levels.append(
                StagedTable(
                    children.selectExpr(
                        *TREE_NODE, "seen_depth - 1 AS seen_depth", "child AS seen"
                    )
                )
            )
        return reduce(DataFrame.union, (level.rows for level in levels))

    def _trace(self) -> DataFrame:
        """Compute leaf-to-root paths with `climb`, or top-down in packed batches if there are many leaves.

        Going top-down shuffles each link and its ancestor path once, and processes the largest level last.
        """
        n_paths = self._level(1).count()
        if n_paths <= skew.GROUP_LIMIT or any(
            dtype != "string" for _, dtype in self.links.dtypes[2:]
        ):
            return self.climb()
        n_tasks = skew.get_task_count(self.links, n_paths, PATHS_PER_TASK)
        parent_paths = None
        partition_exprs = [
            f"pmod(hash({column}, tree), {n_tasks}) AS {alias}"
            for column, alias in _ADDRESSED_ENDS
        ]
        for depth in range(self.max_depth, 0, -1):
            links = (
                self._level(depth)
                .selectExpr("*", *partition_exprs)
                .mapInArrow(parcels.pack, parcels.PARCELS)
            )
            combined = links.selectExpr("*", "1 AS turn")
            if parent_paths is not None:
                combined = combined.union(parent_paths.selectExpr("*", "0"))
            partitioned = combined.repartitionById(
                n_tasks, expr("int(address)")
            ).sortWithinPartitions("turn")
            parent_paths = partitioned.mapInArrow(
                lambda batches: parcels.pack(paths_from_below(batches)), parcels.PARCELS
            )
        schema = f"tree {self.links.dtypes[0][1]}, start string, above array<string>, address int"
        return partitioned.mapInArrow(paths_from_below, schema)

    def _level(self, depth: int) -> DataFrame:
        return self.links.filter(f"depth = {depth}").drop("depth")

    def _links_above(self, starts: DataFrame) -> DataFrame:
        """Return the given depth-1 links and their ancestor links. No level is shuffled while the frontier is small."""
        levels = [StagedTable(starts)]
        while levels[-1].count and len(levels) < self.max_depth:
            frontier = levels[-1].lookup().selectExpr("tree", "parent AS child")
            next_links = self.links.filter(f"depth = {len(levels) + 1}")
            levels.append(
                StagedTable(next_links.join(frontier, ["tree", "child"], "left_semi"))
            )
        return reduce(DataFrame.unionByName, (level.rows for level in levels))

    def _roots_above(self, sources: DataFrame) -> list[DataFrame]:
        """Return the roots `(tree, node)` reached from `sources`, as one DataFrame per depth starting at 1."""
        starts = StagedTable(sources.selectExpr("node AS child").distinct())
        current_links, roots = (
            StagedTable(self._level(1).join(starts.lookup(), "child", "left_semi")),
            [],
        )
        while current_links.count and len(roots) + 1 < self.max_depth:
            frontier = current_links.lookup().selectExpr("tree", "parent AS child")
            next_links = StagedTable(
                self._level(len(roots) + 2).join(
                    frontier, ["tree", "child"], "left_semi"
                )
            )
            non_roots = next_links.lookup().selectExpr("tree", "child AS parent")
            roots.append(
                current_links.rows.join(non_roots, ["tree", "parent"], "left_anti")
            )
            current_links = next_links
        return [
            links.selectExpr("tree", "parent AS node").distinct()
            for links in [*roots, current_links.rows]
        ]

    def _paths_below(self, roots: list[DataFrame]) -> DataFrame:
        paths = None
        for depth in range(len(roots), 0, -1):
            root_paths = roots[depth - 1].selectExpr(
                "*", "cast(array() AS array<string>) AS path"
            )
            nodes = (
                StagedTable(root_paths if paths is None else paths.union(root_paths))
                .lookup()
                .withColumnRenamed("node", "parent")
            )
            paths = self._level(depth).join(nodes, ["tree", "parent"])
            paths = paths.selectExpr(
                "tree", "child AS node", "array_prepend(path, parent) AS path"
            )
        return paths.withColumnRenamed("node", "leaf")

    def tree_numbers(self) -> list[int]:
        """Return the sorted ids of the `n_trees` trees."""
        return sorted(
            row.tree for row in self.links.select("tree").distinct().take(self.n_trees)
        )

    def with_trees(self, trees: list[int]) -> Forest:
        """Return a forest containing only the given trees."""
        tree_filter = col("tree").isin(trees)
        subforest = Forest(self.steps.filter(tree_filter), len(trees), self.max_depth)
        if self._paths is not None:
            subforest._paths = self._paths.filter(tree_filter)
        return subforest

    def with_leaves_renamed(self, names: DataFrame) -> Forest:
        """Return a forest with the leaves in `paths` renamed using `names(leaf, name)`. Links keep the old names."""
        renamed = Forest(self.steps, self.n_trees, self.max_depth)
        renamed._paths = stage(
            self.paths.join(names, "leaf").selectExpr("tree", "name AS leaf", "path")
        )
        return renamed

    def up_to_depth(self, max_depth: int) -> Forest:
        """Return a forest with the same walks truncated to `max_depth` steps."""
        subforest = Forest(
            self.steps.filter(f"depth <= {max_depth}"),
            self.n_trees,
            min(max_depth, self.max_depth),
        )
        if self._paths is not None:
            subforest._paths = self._paths.selectExpr(
                "tree", "leaf", f"slice(path, 1, {max_depth}) AS path"
            )
        return subforest

    def climb(self, from_every_link: bool = False) -> DataFrame:
        """Traverse links upward from the leaves, or from the child of every link.

        Returns `(tree, start, start_depth, above)`, where `above` lists the ancestors up to the root. A small
        forest is traversed level by level in a single stage of broadcast joins. If the joins require a shuffle,
        pointer doubling is used instead, so at depth 20 a row passes through 5 joins rather than 19.
        """
        return self._climb(
            range(1, self.max_depth + 1), from_every_link, doubling=self.is_large
        )

    def _climb(self, depths: range, from_every_link: bool, doubling: bool) -> DataFrame:
        """Run `climb` over `depths` by splitting the range and joining the lower paths to the upper paths."""
        if len(depths) == 1:
            columns = (
                "child AS start",
                f"{depths[0] - 1} AS start_depth",
                "array(parent) AS above",
            )
            return self._level(depths[0]).selectExpr("tree", *columns)
        split_index = len(depths) // 2 if doubling else -1
        lower = depths[:split_index]
        upper = depths[split_index:]
        suffixes = self._climb(upper, False, doubling).selectExpr(
            "tree AS of_tree", "start AS child", "above AS onward"
        )
        end_node = f"get(above, {lower[-1] - 1} - start_depth)"
        # Avoid null-key skew: paths that ended early use their start as the join key, but never match.
        join_condition = expr(
            f"tree = of_tree AND coalesce({end_node}, start) = child AND {end_node} IS NOT NULL"
        )
        paths = self._climb(lower, from_every_link, doubling).join(
            suffixes, join_condition, "left"
        )
        paths = paths.selectExpr(
            "tree", "start", "start_depth", "coalesce(above || onward, above) AS above"
        )
        return (
            paths.union(self._climb(upper, True, doubling))
            if from_every_link
            else paths
        )


def filter_by_leaves(df: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Return the rows whose `leaf` is in `nodes(node)`, or all rows if `nodes` is None."""
    return (
        df
        if nodes is None
        else df.join(nodes.selectExpr("node AS leaf"), "leaf", "left_semi")
    )


def merge_walkers(links: DataFrame) -> DataFrame:
    """Group links by destination into `(tree, depth, node, children, next_node)`.

    `next_node` is the merged walker's next vertex, or null for a root.
    """
    incoming = links.selectExpr(
        "tree", "depth", "parent AS node", "child", "string(NULL) AS next_node"
    )
    outgoing = links.filter("depth > 1").selectExpr(
        "tree", "depth - 1", "child", "NULL", "parent"
    )
    return (
        incoming.union(outgoing)
        .groupBy("node", "tree", "depth")
        .agg(
            expr("sort_array(collect_list(child)) AS children"),
            expr("max(next_node) AS next_node"),
        )
        .filter("size(children) > 0")
        .select(*TREE_NODE, "children", "next_node")
    )


def tree_nodes(links: DataFrame) -> DataFrame:
    """Return `(tree, depth, node, is_root)` for every node referenced by a link."""
    endpoints = links.selectExpr(
        "tree",
        "stack(2, depth - 1, child, false, depth, parent, true) AS (depth, node, is_top)",
    )
    return endpoints.groupBy(*TREE_NODE).agg(expr("bool_and(is_top) AS is_root"))


def forest_sizes(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return each tree's height and its counts of nodes (including leaves), leaves, roots and links.

    If `roots(tree, depth, node)` is given, links are only counted. Deriving roots shuffles both endpoints of each link.
    """
    if roots is None:
        nodes = tree_nodes(links)
    else:
        children = links.selectExpr("tree", "depth - 1 AS depth", "false AS is_root")
        nodes = children.union(roots.selectExpr("tree", "depth", "true"))
    return nodes.groupBy("tree").agg(
        expr("count(1) AS n_nodes"),
        expr("count_if(depth = 0) AS n_leaves"),
        expr("count_if(is_root) AS n_roots"),
        expr("count_if(NOT is_root) AS n_links"),
        expr("max(depth) AS height"),
    )


def ancestor_paths(forest: Forest, sources: DataFrame | None = None) -> DataFrame:
    """Return `(tree, leaf, depth, node, child, is_root)` for the ancestors of every leaf, or only of `sources`."""
    return (
        (forest if sources is None else forest.only(sources))
        .paths.selectExpr("*", "posexplode(path) AS (below, node)")
        .selectExpr(
            "tree",
            "leaf",
            "below + 1 AS depth",
            "node",
            "if(below = 0, leaf, get(path, below - 1)) AS child",
            "below + 1 = size(path) AS is_root",
        )
    )


def subtree_leaves(forest: Forest, roots: DataFrame | None = None) -> DataFrame:
    """Return the sorted `leaves` under every internal node, or under each `(tree, depth, node)` in `roots`.

    Only the requested subtrees are computed. In an indexed forest, each is a range scan over the stored leaves.
    """
    if roots is None:
        node_leaves = ancestor_paths(forest)
    elif forest.is_traced:
        node_leaves = forest.paths_through(roots.select(TREE_NODE).distinct())
    else:
        descendants = forest.descend(roots.select(TREE_NODE).distinct())
        node_leaves = descendants.filter("seen_depth = 0").withColumnRenamed(
            "seen", "leaf"
        )
    return (
        node_leaves.groupBy("node", "tree", "depth")
        .agg(expr("sort_array(collect_list(leaf)) AS leaves"))
        .selectExpr(*TREE_NODE, "leaves", "bigint(size(leaves)) AS n_leaves")
    )


def build_paths_to_root(forest: Forest) -> DataFrame:
    """Return `(tree, depth, node, line)` for every tree node, where `line` is the path from the node to its root."""
    roots = (
        tree_nodes(forest.links)
        .filter("is_root")
        .selectExpr(*TREE_NODE, "array(node) AS line")
    )
    non_roots = forest.climb(from_every_link=True)
    return roots.union(
        non_roots.selectExpr(
            "tree", "start_depth", "start", "concat(array(start), above)"
        )
    )


def visited_sets(forest: Forest) -> DataFrame:
    """Count each merged walker's visits `n` to each vertex `seen` in the subtree of `(tree, depth, node)`."""
    return (
        build_paths_to_root(forest)
        .selectExpr(
            "tree", "depth", "node AS seen", "posexplode(line) AS (above, node)"
        )
        .selectExpr("tree", "depth + above AS depth", "node", "seen")
        .filter("depth >= 1")
        .groupBy(*TREE_NODE, "seen")
        .agg(expr("count(1) AS n"))
    )


def compute_level_profile(forest: Forest) -> DataFrame:
    """Count walkers, roots, leaves and first meetings per tree and depth, along with the largest subtree size.

    Pair counts are derived from subtree sizes without enumerating the pairs, so this is cheap on any forest.
    """
    branches = (
        ancestor_paths(forest)
        .groupBy(*TREE_NODE, "is_root", "child")
        .agg(expr("count(1) AS n"))
    )
    nodes = branches.groupBy(*TREE_NODE, "is_root").agg(
        expr("sum(n) AS n"), expr("(sum(n) * sum(n) - sum(n * n)) DIV 2 AS n_new_pairs")
    )
    return nodes.groupBy("tree", "depth").agg(
        expr("count(1) AS n_walkers"),
        expr("count_if(is_root) AS n_roots"),
        expr("sum(n) AS n_leaves"),
        expr("max(n) AS widest"),
        expr("sum(n_new_pairs) AS n_new_pairs"),
    )
