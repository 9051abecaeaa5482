"""End-to-end tests for CLI jobs and for runs that are stopped and resumed."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from kinwalk.cli import main
from kinwalk.operators.forest import Forest
from kinwalk.operators.walk import WalkSettings
from kinwalk.sources.text import read_lines
from tests import brute_force
from tests.compare import collect_rows

EDGES = [(f"a{album}", f"t{tag}") for album, tag in brute_force.make_skewed_graph(6)]


@pytest.fixture
def export(tmp_path) -> str:
    lines = [f"{album},{tag}" for album, tag in EDGES] + [
        "untagged,-1",
        "also untagged,-1,",
    ]
    (tmp_path / "export.txt").write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path / "export.txt")


def read_sorted_lines(spark, directory: Path) -> list[str]:
    return sorted(line for (line,) in collect_rows(read_lines(spark, str(directory))))


def expected_id_lists(links, k: int, **scoring) -> list[list[str]]:
    lists = brute_force.top_k(brute_force.scores(links, **scoring), k)
    return [[src, *(dst for dst, _ in entries)] for src, entries in lists.items()]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_tag_job_writes_lists_and_a_matrix_for_each_setting(spark, export, tmp_path):
    command = [
        "similar-tags",
        "--input",
        export,
        "--output",
        str(tmp_path),
        "--trees",
        "3",
        "4",
        "--depth",
        "2",
        "3",
    ]
    main([*command, "--popular", "5"])
    reversed_edges = [edge[::-1] for edge in EDGES]
    popular = [
        tag
        for _, tag in sorted(
            (-n, tag) for tag, n in Counter(tag for _, tag in EDGES).items()
        )[:5]
    ]
    for n_trees, depth, seed in ((3, 2, 42), (4, 3, 43)):
        links = brute_force.steps_to_links(
            brute_force.walk(reversed_edges, n_trees, depth, seed)
        )
        lists = [f"List({', '.join(ids)})" for ids in expected_id_lists(links, 50)]
        assert read_sorted_lines(spark, tmp_path / f"tag_{depth}_{n_trees}") == sorted(
            lists
        )
        scores = brute_force.scores(links)
        matrix = [
            src + "".join(f",{dst},{float(scores[src][dst])}" for dst in popular)
            for src in popular
        ]
        assert read_sorted_lines(
            spark, tmp_path / f"sim_tag_{depth}_{n_trees}"
        ) == sorted(matrix)
    with pytest.raises(FileExistsError):
        main(command)


def test_cumulative_job_parses_leniently_and_logs_tree_sizes(
    spark, export, tmp_path, caplog
):
    main(
        [
            "cumulative-albums",
            "--input",
            export,
            "--output",
            str(tmp_path),
            "--trees",
            "2",
            "--depth",
            "3",
        ]
    )
    edges = [*EDGES, ("untagged", "-1"), ("also untagged", "-1"), ("also untagged", "")]
    links = brute_force.steps_to_links(
        brute_force.walk(edges, 2, 3, distinct_second_hop=True)
    )
    assert read_sorted_lines(spark, tmp_path / "album_3_2") == sorted(
        map(",".join, expected_id_lists(links, 10, cumulative=True))
    )
    nodes = {
        node
        for tree, d, child, parent in links
        if tree == 1
        for node in ((d - 1, child), (d, parent))
    }
    assert f"tree 1 has {len(nodes)} nodes" in caplog.text


def test_stored_forest_can_be_built_exported_and_queried(
    spark, export, tmp_path, capsys
):
    store_args = ["--store", str(tmp_path / "forest")]
    main(
        ["build-forest", "--input", export, *store_args, "--trees", "3", "--depth", "2"]
    )
    main(
        [
            "export-lists",
            *store_args,
            "--output",
            str(tmp_path / "lists"),
            "--k",
            "4",
            "--shards",
            "1",
        ]
    )
    expected = expected_id_lists(
        brute_force.steps_to_links(brute_force.walk(EDGES, 3, 2)), 4
    )
    assert read_sorted_lines(spark, tmp_path / "lists") == sorted(
        map(",".join, expected)
    )
    main(["neighbors", *store_args, "--k", "1", expected[0][0]])
    assert capsys.readouterr().out.startswith(
        f"{expected[0][0]}\t1\t{expected[0][1]}\t"
    )


def test_stored_forest_supports_parsing_walk_and_scoring_options(
    spark, export, tmp_path, capsys
):
    store_args = ["--store", str(tmp_path / "forest")]
    main(
        [
            "build-forest",
            "--input",
            export,
            *store_args,
            "--depth",
            "2",
            "--lenient",
            "--repeats",
            "first_hop",
        ]
    )
    Path(export).write_text("")
    main(
        [
            "export-lists",
            *store_args,
            "--output",
            str(tmp_path / "lists"),
            "--k",
            "3",
            "--shards",
            "1",
            "--meeting",
            "all",
        ]
    )
    main(
        [
            "export-matrix",
            *store_args,
            "--output",
            str(tmp_path / "matrix"),
            "--popular",
            "4",
        ]
    )
    main(["neighbors", *store_args, "--k", "3", "--meeting", "all", "a7"])

    edges = [*EDGES, ("untagged", "-1"), ("also untagged", "-1"), ("also untagged", "")]
    links = brute_force.steps_to_links(
        brute_force.walk(edges, 10, 2, distinct_second_hop=True)
    )
    lists = expected_id_lists(links, 3, cumulative=True)
    scores = brute_force.scores(links)
    popular = [
        album
        for _, album in sorted(
            (-n, album) for album, n in Counter(a for a, _ in edges).items()
        )[:4]
    ]
    matrix = [
        src + "".join(f",{dst},{float(scores[src][dst])}" for dst in popular)
        for src in popular
    ]
    assert read_sorted_lines(spark, tmp_path / "lists") == sorted(map(",".join, lists))
    assert read_sorted_lines(spark, tmp_path / "matrix") == sorted(matrix)
    assert capsys.readouterr().out.startswith("a7\t1\ta7\t")
