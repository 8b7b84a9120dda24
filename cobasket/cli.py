"""Market-basket analysis on Spark: mine CSV exports, run a ready-made job or follow a feed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from cobasket.plans import catalog
from cobasket.plans.exports import mine_exports
from cobasket.session import session_builder
from cobasket.stores.pair_store import PairStore


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command. Unusable arguments end it with a message and exit code 2."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    if options.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("cobasket").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))


def mine(**options) -> None:
    """Find the sets of items that share many keys in key,item CSV files, and write a report."""
    itemsets = mine_exports(session_builder().getOrCreate(), **options)
    print(f"{itemsets.count()} frequent itemsets")


def ingest(exports: str, store: str) -> None:
    """Load new CSV files into a table of pairs, with unreadable lines in a quarantine."""
    n_files = PairStore(session_builder().getOrCreate(), store).load(exports)
    print(f"{n_files} new files")


def jobs() -> None:
    """List the ready-made jobs."""
    for command, found in (
        ("run", catalog.batch_jobs()),
        ("follow", catalog.streaming_jobs()),
    ):
        for name, job in found.items():
            print(f"{command} {name}\n    {catalog.get_job_description(job)}")


def run(job: str, data_dir: str, result: str | None, output: str | None) -> None:
    """Run a batch job on a folder of tables, and show or save its result."""
    function = catalog.batch_jobs()[job]
    if output is None and "output" in inspect.signature(function).parameters:
        raise ValueError(
            f"{job} keeps tables of its own; name a folder for them with --output"
        )
    rows = _run_job(function, data_dir, output=output)
    if result is None:
        rows.show(truncate=60)
    else:
        rows.write.parquet(result)


def follow(
    job: str, inbox: str, folder: str, interval: str | None, data_dir: str | None
) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    start = catalog.streaming_jobs()[job]
    following = _run_job(start, inbox, folder, interval=interval, data_dir=data_dir)
    following.query.awaitTermination()
    following.result().show(truncate=60)


def _run_job[Result](
    job: Callable[..., Result], *paths: str, **options: str | None
) -> Result:
    """Call a job with the options that were given, checking them before Spark is started."""
    given = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(job).bind("spark", *paths, **given)
    except TypeError as error:
        raise ValueError(f"{job.__name__}: {error}") from error
    return job(session_builder().getOrCreate(), *paths, **given)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cobasket", description=__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log the progress of mining"
    )
    commands = parser.add_subparsers(required=True)

    def options_of(command: Callable[..., None]) -> Callable[..., argparse.Action]:
        text = command.__doc__
        subparser = commands.add_parser(command.__name__, help=text, description=text)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add = options_of(mine)
    add("exports", help="a CSV file, or a folder of them")
    add("output", help="the report is written to OUTPUT/report")
    add("--support", type=int, required=True, help="baskets that a set needs")
    add("--transposed", action="store_true", help="key by the second field")
    add("--row-filter", type=int, help="mine only keys with more rows than this")
    add("--n-chunks", type=int, default=1, help="chunks of the first pass")
    add(
        "--no-header",
        dest="has_header",
        action="store_false",
        help="the first record is data",
    )

    add = options_of(ingest)
    add("exports", help="a CSV file, or a folder of them")
    add("store", help="the folder of the table")

    options_of(jobs)

    add = options_of(run)
    add(
        "job",
        choices=catalog.batch_jobs(),
        metavar="job",
        help="see the command 'jobs'",
    )
    add("data_dir", help="the folder with one NAME.parquet per table")
    add("--result", help="a new folder for the whole result, as Parquet")
    add(
        "--output", help="the folder for the job's own tables, required if it keeps any"
    )

    add = options_of(follow)
    add(
        "job",
        choices=catalog.streaming_jobs(),
        metavar="job",
        help="see the command 'jobs'",
    )
    add("inbox", help="the folder in which files arrive")
    add("folder", help="the folder for the job's tables and progress")
    add(
        "--interval",
        help="keep following, such as '1 hour'; by default catch up and stop",
    )
    add("--data-dir", help="the folder with watch_sets.parquet, for the alerts")
    return parser
