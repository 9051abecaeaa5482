"""Tests for the built-in queries on the smallest dataset, validated against reference SQL or brute force.

Sketches and models are covered in `test_edge_log` and `test_models`.
"""

from __future__ import annotations

import unicodedata
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import import_module, util
from statistics import fmean

import pytest

from kinwalk import queries
from kinwalk.queries.sql_parts import EXPORT_CTES, EDGE_LOG_CTE
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, connect, collect_rows


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if util.find_spec(module_name)
        else None
    )


def fetch(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def check_spelling_variants(found, data_dir: str) -> None:
    def normalize_tag(tag: str) -> str:
        return unicodedata.normalize("NFKC", tag).lower().strip(" ")

    vocabulary = [
        tag
        for (tag,) in fetch(
            "SELECT tag FROM tag_vocabulary ORDER BY tag DESC", data_dir
        )
    ]
    canonical_tags = {normalize_tag(tag): tag for tag in vocabulary}
    tag_usage = fetch(
        f"WITH {EDGE_LOG_CTE} SELECT tag, count(*), count(DISTINCT album) FROM log GROUP BY tag",
        data_dir,
    )
    variants = [
        row
        for row in tag_usage
        if row[0] not in vocabulary and normalize_tag(row[0]) in canonical_tags
    ]
    assert_rows_equal(
        found,
        [
            (tag, canonical_tags[normalize_tag(tag)], *counts)
            for tag, *counts in variants
        ],
    )


def check_nearly_best_lists(found, data_dir: str) -> None:
    brute_force.assert_approx_top_k(
        collect_rows(found),
        brute_force.scores(fetch("FROM walk_links", data_dir)),
        10,
        0.05,
    )


def check_repaired_links(found, data_dir: str) -> None:
    steps = collect_rows(found)
    stored_links = set(fetch("FROM walk_links", data_dir))
    edges = fetch(f"WITH {EXPORT_CTES} FROM edges", data_dir)
    brute_force.assert_valid_walk(steps, edges, 10, 10)
    assert (
        set(brute_force.steps_to_links([step[:-1] for step in steps if not step[-1]]))
        <= stored_links
    )

    existing_albums = {child for _, depth, child, _ in stored_links if depth == 1}
    repaired_rate, rebuilt_rate = (
        fmean(
            step[4] not in existing_albums
            for step in walk
            if step[1] == 1 and step[2] in existing_albums
        )
        for walk in (steps, brute_force.walk(edges, 30, 1, seed=5))
    )
    assert repaired_rate == pytest.approx(
        rebuilt_rate, abs=0.04
    ), "old albums must reach new ones as often as in a new forest"


def check_lists_of_new_albums(found, data_dir: str) -> None:
    rows = collect_rows(found)
    new_albums_sql = f"WITH {EXPORT_CTES} SELECT album FROM sets EXCEPT SELECT child FROM walk_links WHERE depth = 1"
    assert {row[:1] for row in rows} == set(fetch(new_albums_sql, data_dir))
    assert all(
        dst is None or (src != dst and rank <= 10 and 0 < score <= 0.8)
        for src, rank, dst, score in rows
    )
    assert len({row[0] for row in rows if row[1] == 10}) > 0.7 * len(
        {row[0] for row in rows}
    )
    shared_tag_pairs = set(
        fetch(
            f"WITH {EXPORT_CTES} SELECT a.album, b.album FROM sets a JOIN sets b USING (tag)",
            data_dir,
        )
    )
    assert (
        fmean((src, dst) in shared_tag_pairs for src, rank, dst, _ in rows if rank == 1)
        > 0.6
    )


QUERIES = queries.get_query_registry()
CHECKS = {
    "approx_top_k_similar": check_nearly_best_lists,
    "tag_spelling_variants": check_spelling_variants,
    **{
        name: partial(assert_matches_sql, sql=get_reference_sql(query))
        for name, query in QUERIES.items()
        if get_reference_sql(query)
    },
}


@pytest.fixture(scope="module")
def running_checks(request, spark, data_dir):
    """Run the selected checks concurrently, since a single query on small tables leaves most cores idle."""

    def run_check(name: str) -> None:
        CHECKS[name](QUERIES[name](spark, data_dir), data_dir=data_dir)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running_checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(7) as pool:
        yield {name: pool.submit(run_check, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKS)
def test_query(running_checks, name):
    running_checks[name].result()
