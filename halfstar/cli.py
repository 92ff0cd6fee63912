"""Star-rating analytics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from halfstar.operators.split import SEED
from halfstar.plans import ingest
from halfstar.plans.stages import publish
from halfstar.plans.workflow import Workflow
from halfstar.queries.registry import QUERIES
from halfstar.session import build_session
from halfstar.sources.lines import read_lines, read_numbered_lines

# Maps each stage name to the Workflow attribute that holds its output.
STAGE_OUTPUTS = {
    "prepare": "prepared",
    "explore": "explored",
    "fit": "fitted",
    "score": "scored",
    "evaluate": "evaluated",
    "factorize": "factorized",
}


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        settings={"spark.driver.memory": args.memory, **dict(args.conf)}
    )


def _run_stage(args: argparse.Namespace) -> None:
    workflow = Workflow(
        _create_session(args), args.archives, args.output, args.seed, args.format
    )
    if args.stage is None:
        workflow.run().show(vertical=True, truncate=False)
        return
    version = getattr(workflow, STAGE_OUTPUTS[args.stage])
    print(*(f"{version.path}/{table}" for table in sorted(version.schemas)), sep="\n")


def _load_text(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    ratings = read_lines(spark, args.ratings)
    movies = read_numbered_lines(spark, args.movies)
    loaded = publish(
        spark, args.output, partial(ingest.load_text_export, ratings, movies)
    )
    ingest.yearly_totals(loaded).orderBy("rating_year").show(1000)


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    if args.out_dir:
        if "out_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{args.name} stores no tables; use --save to keep its result"
            )
        query = partial(query, out_dir=args.out_dir)
    result = query(_create_session(args), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    print(
        "".join(f"{name:32}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument(
        "--memory", default="8g", help="Spark's heap, unless spark-submit set it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser("run", help="go from zipped exports to the holdout score")
    run.add_argument(
        "archives", help="a zip file or a folder of them, or a Parquet table of them"
    )
    run.add_argument(
        "output", help="where the stages are stored; finished ones are reused"
    )
    run.add_argument("--format", choices=["zip", "parquet"], default="zip")
    run.add_argument(
        "--stage",
        choices=STAGE_OUTPUTS,
        help="run only this stage and those that it needs",
    )
    run.add_argument("--seed", type=int, default=SEED)
    run.set_defaults(command=_run_stage)

    load = commands.add_parser(
        "load-text", help="load an unzipped export, stored by rating year"
    )
    load.add_argument("ratings", help="a file, folder or pattern with rating lines")
    load.add_argument("movies", help="a file, folder or pattern with catalog lines")
    load.add_argument("output")
    load.set_defaults(command=_load_text)

    query = commands.add_parser(
        "query", help="run one query over a folder of Parquet tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--out-dir", help="where a query that stores tables keeps them")
    query.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    args.command(args)
