"""Find similar albums and similar tags in an export of lines `album,tag,tag,...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from kinwalk import queries
from kinwalk.functions.weights import EVERY_MEETING, FIRST_MEETING, Scoring
from kinwalk.operators.forest_index import IndexedForest
from kinwalk.operators.graph import SIDES, parse_edges
from kinwalk.operators.neighbors import neighbors_of
from kinwalk.operators.walk import WalkSettings
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP
from kinwalk.plans import resumable, similarity_job
from kinwalk.plans.catalog_store import Catalog, refresh_lists
from kinwalk.session import build_session
from kinwalk.sources.forest_store import INDEX, add_index, load_forest
from kinwalk.sources.releases import Releases
from kinwalk.sources.scratch import scratch_scope
from kinwalk.sources.text import LINE_STYLES, read_lines

log = logging.getLogger(__name__)

PRESET_JOBS = {
    "similar-albums": (
        similarity_job.SIMILAR_ALBUMS,
        "write each album's 50 most similar albums",
    ),
    "similar-tags": (
        similarity_job.SIMILAR_TAGS,
        "write each tag's 50 most similar tags and the popular matrix",
    ),
    "cumulative-albums": (
        similarity_job.CUMULATIVE_ALBUMS,
        "write top-10 album lists under the lenient rules",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_job and len(options.trees) != len(options.depth):
        parser.error("--trees and --depth need the same number of values")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kinwalk").setLevel(logging.INFO)
    with scratch_scope():
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinwalk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler, **path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        for option, help_text in path_options.items():
            sub.add_argument(f"--{option}", required=True, help=help_text)
        return sub

    export_help = "text file or folder of the export"
    store_help = "folder of the stored forest"
    lenient_help = "read every field as a tag, even an empty one or -1"
    for name, (job, summary) in PRESET_JOBS.items():
        sub = add_command(
            name,
            summary,
            _run_job,
            input=export_help,
            output="folder to hold the result folders",
        )
        sub.set_defaults(job=job)
        trees, depths = zip(*job.sizes)
        sub.add_argument(
            "--side", choices=SIDES, default=job.side, help="what to compare"
        )
        sub.add_argument(
            "--trees",
            type=int,
            nargs="+",
            default=trees,
            help="repetitions, one value per setting",
        )
        sub.add_argument(
            "--depth",
            type=int,
            nargs="+",
            default=depths,
            help="steps, one value per setting",
        )
        sub.add_argument("--seed", type=int, default=job.seed)
        sub.add_argument(
            "--k", type=int, default=job.k, help="neighbours per list; 0 for no lists"
        )
        sub.add_argument(
            "--popular",
            type=int,
            default=job.n_popular,
            help="size of the matrix; 0 for none",
        )
        _add_scoring_options(sub, job.scoring)
        sub.add_argument(
            "--repeats", choices=(BOTH_HOPS, FIRST_HOP), default=job.repeats
        )
        sub.add_argument("--style", choices=LINE_STYLES, default=job.style)

    summary = "walk a table of edges and release forest, lists and matrix as tables, or continue doing so"
    path_options = {
        "input": "Parquet table with the columns album and tag",
        "output": "folder to hold the tables",
    }
    sub = add_command("from-edges", summary, _run_on_edges, **path_options)
    sub.add_argument("--side", choices=SIDES, default="album")
    sub.add_argument("--k", type=int, default=50)
    sub.add_argument(
        "--arrays",
        action="store_true",
        help="one row per list instead of one per neighbour",
    )
    sub.add_argument(
        "--popular", type=int, default=0, help="size of the matrix; 0 for none"
    )
    sub.add_argument("--repeats", choices=(BOTH_HOPS, FIRST_HOP), default=BOTH_HOPS)
    _add_walk_options(sub)
    _add_scoring_options(sub)

    sub = add_command(
        "build-forest",
        "build and store a forest, or continue one",
        _run_build,
        input=export_help,
        store=store_help,
    )
    sub.add_argument("--side", choices=SIDES, default="album")
    sub.add_argument("--lenient", action="store_true", help=lenient_help)
    sub.add_argument("--repeats", choices=(BOTH_HOPS, FIRST_HOP), default=BOTH_HOPS)
    sub.add_argument(
        "--graph-index",
        help="folder that keeps the graph's index for restarts and further forests",
    )
    _add_walk_options(sub)

    summary = "bring a stored forest in line with a new export, redrawing only the walks that its changes affect"
    path_options = {
        "earlier": "the export that the forest was walked on",
        "output": "folder of the repaired forest",
    }
    sub = add_command(
        "repair-forest",
        summary,
        _run_repair,
        store=store_help,
        input=export_help,
        **path_options,
    )
    sub.add_argument("--lenient", action="store_true", help=lenient_help)

    add_command(
        "index-forest",
        "index a stored forest, so that lookups read only what they need",
        _index,
        store=store_help,
    )
    sub = add_command(
        "ancestors",
        "print the ancestors of some ids in an indexed forest",
        _print_ancestors,
        store=store_help,
    )
    sub.add_argument("ids", nargs="+")
    sub = add_command(
        "leaves",
        "print the leaves below a node of an indexed forest",
        _print_leaves,
        store=store_help,
    )
    for name, arg_type in (("tree", int), ("depth", int), ("node", str)):
        sub.add_argument(name, type=arg_type)

    summary = "write a stored forest's lists as text, or continue doing so"
    sub = add_command(
        "export-lists",
        summary,
        _export_lists,
        store=store_help,
        output="folder of the lists",
    )
    sub.add_argument("--k", type=int, default=50)
    sub.add_argument("--style", choices=LINE_STYLES, default="csv")
    sub.add_argument(
        "--shards", type=int, default=4, help="a stop costs at most one shard"
    )
    _add_scoring_options(sub)

    summary = "write the matrix of a stored forest's most popular vertices as text"
    sub = add_command(
        "export-matrix",
        summary,
        _export_matrix,
        store=store_help,
        output="folder of the matrix",
    )
    sub.add_argument("--popular", type=int, default=100, help="size of the matrix")
    _add_scoring_options(sub)

    sub = add_command(
        "neighbors",
        "print the neighbours of some ids in a stored forest",
        _run_lookup,
        store=store_help,
    )
    sub.add_argument("ids", nargs="+")
    sub.add_argument("--k", type=int, default=10)
    _add_scoring_options(sub)

    summary = "merge updates into the catalogue, walk it and publish new lists"
    path_options = {
        "catalog": "folder of the stored catalogue",
        "published": "folder of the published lists",
    }
    sub = add_command("refresh", summary, _run_refresh, **path_options)
    sub.add_argument(
        "--input",
        help=f"{export_help}; a catalogue takes in one, and refuses any other",
    )
    sub.add_argument(
        "--updates",
        nargs=2,
        action="append",
        default=[],
        metavar=("BATCH_NAME", "PARQUET"),
    )
    _add_walk_options(sub)

    sub = add_command(
        "query", "run a ready-made query", _run_query, data="folder of the tables"
    )
    sub.add_argument(
        "name", choices=sorted(queries.get_query_registry()), metavar="name"
    )
    sub.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser


def _add_walk_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=WalkSettings.n_trees)
    parser.add_argument("--depth", type=int, default=WalkSettings.max_depth)
    parser.add_argument("--seed", type=int, default=WalkSettings.seed)


def _add_scoring_options(
    parser: argparse.ArgumentParser, default: Scoring = Scoring()
) -> None:
    parser.add_argument("--decay", type=float, default=default.decay)
    help_text = (
        "score only the first meeting of two walkers, or all depths that they share"
    )
    parser.add_argument(
        "--meeting",
        choices=(FIRST_MEETING, EVERY_MEETING),
        default=default.meeting,
        help=help_text,
    )


def _get_walk_settings(options: argparse.Namespace) -> WalkSettings:
    return WalkSettings(options.trees, options.depth, options.seed)


def _get_scoring(options: argparse.Namespace) -> Scoring:
    return Scoring(options.decay, options.meeting)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = replace(
        options.job,
        side=options.side,
        sizes=tuple(zip(options.trees, options.depth)),
        seed=options.seed,
        k=options.k,
        n_popular=options.popular,
        scoring=_get_scoring(options),
        repeats=options.repeats,
        style=options.style,
    )
    similarity_job.run_on_export(spark, options.input, job, options.output)


def _run_on_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    edges = spark.read.parquet(options.input)
    settings = _get_walk_settings(options)
    scoring = _get_scoring(options)
    job_kwargs = {
        "as_arrays": options.arrays,
        "repeats": options.repeats,
        "n_popular": options.popular,
    }
    similarity_job.run_to_tables(
        edges, options.output, options.side, settings, options.k, scoring, **job_kwargs
    )


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    edges = parse_edges(read_lines(spark, options.input), options.lenient)
    settings = _get_walk_settings(options)
    resumable.build_stored_forest(
        edges,
        options.side,
        options.store,
        settings,
        options.repeats,
        index_path=options.graph_index,
    )


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    edge_dfs = (
        parse_edges(read_lines(spark, path), options.lenient)
        for path in (options.input, options.earlier)
    )
    resumable.repair_stored_forest(*edge_dfs, options.store, options.output)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    add_index(spark, options.store)


def _print_ancestors(spark: SparkSession, options: argparse.Namespace) -> None:
    ancestors_df = IndexedForest(spark, f"{options.store}/{INDEX}").ancestors(
        options.ids
    )
    for row in sorted(ancestors_df.collect()):
        print(*row, sep="\t")


def _print_leaves(spark: SparkSession, options: argparse.Namespace) -> None:
    leaves_df = IndexedForest(spark, f"{options.store}/{INDEX}").leaves_below(
        options.tree, options.depth, options.node
    )
    for row in leaves_df.orderBy("pos").toLocalIterator():
        print(row.leaf)


def _export_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    forest = load_forest(spark, options.store)
    resumable.export_lists(
        forest,
        options.output,
        options.k,
        options.style,
        options.shards,
        scoring=_get_scoring(options),
    )


def _export_matrix(spark: SparkSession, options: argparse.Namespace) -> None:
    resumable.export_matrix(
        spark, options.store, options.output, options.popular, _get_scoring(options)
    )


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    neighbors_df = neighbors_of(
        load_forest(spark, options.store), options.ids, options.k, _get_scoring(options)
    )
    for row in sorted(neighbors_df.dropna().take(len(options.ids) * options.k)):
        print(*row, sep="\t")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    catalog = Catalog(spark, options.catalog)
    if options.input and not catalog.load_export(read_lines(spark, options.input)):
        log.info("this export is already in the catalogue")
    for batch_name, path in options.updates:
        if not catalog.apply_updates(batch_name, spark.read.parquet(path)):
            log.info("the batch %s is already in the catalogue", batch_name)
    for folder in catalog.table.unused_folders():
        log.info("the catalogue no longer needs %s", folder)
    job = similarity_job.SimilarityJob(
        sizes=((options.trees, options.depth),), seed=options.seed
    )
    print(f"release {refresh_lists(catalog, Releases(spark, options.published), job)}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = queries.get_query_registry()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
