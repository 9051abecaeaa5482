"""Generate candidates for an exact Jaccard join using prefix filtering (Xiao et al., 2008; Wang et al., 2012).

Sort all sets by one global element order. If two sets share `n` elements, the first `MIN_PREFIX_MATCHES` of those
precede the last `n - MIN_PREFIX_MATCHES` elements of either set. The threshold gives a lower bound on `n`, so only
these prefixes need to be joined. Sorting rare elements first keeps site-wide boilerplate out of the prefixes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.operators.skew import Pairing, salted_join_totals
from kinwalk.sources.scratch import stage

# Sets often share one rare element by chance, but seldom three.
MIN_PREFIX_MATCHES = 3


class PrefixJoin:
    """Find pairs of sets with different labels that may meet `threshold`, with no false negatives.

    `elements` has one `(doc_id, version, label, size, element)` row per set element and is read twice.
    Sets are keyed by `doc_id` and `version`. The join size, `n_rows`, is computed before any pairs are generated.
    """

    def __init__(self, elements: DataFrame, threshold: float):
        self._common, self._of_all = Fraction(str(threshold)).as_integer_ratio()
        prefixes = stage(self._with_majority(stage(self._prefixes(elements))))
        # Sets with an element's most frequent label are never paired with each other, however many there are.
        smaller = prefixes.filter(self._in_prefix("n_after", "2 * size")).selectExpr(
            "element",
            "of_majority AS lane",
            "doc_id AS a",
            "version AS version_a",
            "label AS label_a",
            "size AS size_a",
            "n_after AS n_after_a",
        )
        larger = prefixes.selectExpr(
            "*", "explode(if(of_majority, array(false), array(false, true))) AS lane"
        )
        self._pairing = Pairing(smaller, larger, ["element", "lane"], ("a", "doc_id"))
        self.n_rows = self._pairing.n_pairs

    def candidates(self) -> DataFrame:
        """Return `(a, version_a, size_a, b, version_b, size_b)`: the keys and sizes of the smaller and larger sets."""
        in_both_prefixes = self._in_prefix("least(n_after_a, n_after)", "size_a + size")
        return (
            self._pairing.rows()
            .filter(
                f"label_a <> label AND (size_a < size OR size_a = size AND a < doc_id) AND {in_both_prefixes}"
            )
            .groupBy("a", "version_a", "size_a", "doc_id", "version", "size")
            .agg(expr("count(1) AS n_matches"))
            .filter(
                f"n_matches >= {MIN_PREFIX_MATCHES} OR {self._enough('n_matches', 'size_a + size')}"
            )
            .selectExpr(
                "a",
                "version_a",
                "size_a",
                "doc_id AS b",
                "version AS version_b",
                "size AS size_b",
            )
        )

    def _enough(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate that checks whether `overlap` meets the Jaccard threshold, using exact arithmetic."""
        return f"({overlap}) * {self._common + self._of_all}BD >= ({total_size}) * {self._common}BD"

    def _in_prefix(self, n_after: str, total_size: str) -> str:
        return self._enough(f"{n_after} + {MIN_PREFIX_MATCHES}", total_size)

    def _prefixes(self, elements: DataFrame) -> DataFrame:
        """Return each set's prefix for matching sets of any size; `n_after` counts the elements that follow.

        Elements that occur under only one label sort first. They cannot match, so their rows are omitted.
        """
        counts = elements.groupBy("element").agg(
            expr("count(1) AS n_members"), expr("min(label) < max(label) AS shared")
        )
        shared_elements = salted_join_totals(
            elements, counts.filter("shared").drop("shared"), "element", "doc_id"
        )
        n_after_expr = "row_number() OVER (PARTITION BY doc_id, version ORDER BY n_members DESC, element) - 1 AS n_after"
        ranked = shared_elements.selectExpr(*elements.columns, n_after_expr)
        return ranked.filter(
            f"(n_after + {MIN_PREFIX_MATCHES}) * {self._of_all}BD >= size * {self._common}BD"
        )

    @staticmethod
    def _with_majority(prefixes: DataFrame) -> DataFrame:
        majority_labels = (
            prefixes.groupBy("element", "label")
            .agg(expr("count(1) AS n"))
            .groupBy("element")
            .agg(expr("max(struct(n, label)) AS majority"), expr("sum(n) AS n_members"))
        )
        multi_label_elements = salted_join_totals(
            prefixes,
            majority_labels.filter("majority.n < n_members"),
            "element",
            "doc_id",
        )
        return multi_label_elements.selectExpr(
            *prefixes.columns, "label = majority.label AS of_majority"
        )
