"""Run a job from the command line: ``python -m fitmill JOB DATA_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fitmill import plans, streaming
from fitmill.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public ``(spark, data_dir, ...)`` functions defined in ``modules``, by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and leading_params == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def find_jobs() -> Jobs:
    """Discover the batch and streaming machine-learning jobs."""
    module_names = (
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return collect_jobs(*map(importlib.import_module, module_names))


def parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as a Python literal and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or find_jobs()
    summaries = (
        f"  {name}\n      {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )
    parser = argparse.ArgumentParser(
        prog="fitmill",
        description="Run a machine-learning job on Spark.",
        epilog="\n".join(["jobs:", *summaries]).replace("%(", "%%("),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "options", nargs="*", type=parse_option, help="job options as NAME=VALUE"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there, as Parquet"
    )
    args = parser.parse_intermixed_args(argv)
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see --help")
    job, options = jobs[args.job], dict(args.options)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} has no option {unknown[0]!r}; its options are {valid_options}"
        )

    result = job(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
