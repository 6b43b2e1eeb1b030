"""Command-line interface for the corpus jobs: ``python -m tallyhour.llm <job> --input <folder> --save <path>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyhour.llm import jobs
from tallyhour.session import build_session
from tallyhour.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhour.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        subparser = subparsers.add_parser(
            job_name, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="folder that holds the input tables",
        )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="PATH",
            help="new path for the result, as Parquet",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if parameter.default is None else type(parameter.default)
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    options = vars(parser.parse_args(argv))
    job_name, input_dir, save_path = (
        options.pop(key) for key in ("job", "input", "save")
    )
    with scratch_scope():
        getattr(jobs, job_name)(build_session(), input_dir, **options).write.parquet(
            save_path
        )


if __name__ == "__main__":
    main()
