"""SQL expressions for paths: arrays whose element d - 1 is the vertex at depth d of a leaf's walk."""

from __future__ import annotations


def meeting_depth_sql(path_a: str, path_b: str, max_depth: int) -> str:
    """Build SQL for the first depth at which two paths meet, or null if they never do.

    The expression is unrolled by depth because it runs once per pair, and generated code is several
    times faster than a higher-order function.
    """
    cases = (
        f"WHEN get({path_a}, {i}) = get({path_b}, {i}) THEN {i + 1}"
        for i in range(max_depth)
    )
    return f"CASE {' '.join(cases)} END"


def common_prefix_length_sql(a: str, b: str, max_length: int) -> str:
    """Build SQL for the common prefix length of two arrays of equal length."""
    cases = (f"WHEN get({a}, {i}) <> get({b}, {i}) THEN {i}" for i in range(max_length))
    return f"CASE {' '.join(cases)} ELSE size({a}) END"
