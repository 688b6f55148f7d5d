"""CLI for the corpus jobs: ``python -m stallbook.llm line_dedup --data-dir DIR --save NEW_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stallbook.llm import queries
from stallbook.runtime import scratch_scope
from stallbook.session import build_session

JOBS = (
    queries.toxicity,
    queries.quality_scores,
    queries.url_filter,
    queries.line_dedup,
    queries.substring_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.benchmark_decontamination,
    queries.sentencepiece_round_trip,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stallbook.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
            )
        subparser.add_argument(
            "--save",
            metavar="NEW_DIR",
            help="write the result as Parquet instead of showing it",
        )
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    save_dir = arguments.pop("save")
    with scratch_scope():
        result = job(build_session(), **arguments)
        if save_dir:
            result.write.parquet(save_dir)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()
