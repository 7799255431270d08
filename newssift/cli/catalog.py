"""Plan discovery, used by the CLI to list and run plans."""

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newssift import plans


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def plan_choice(parser: ArgumentParser) -> None:
    """Add the ``plan`` argument and a help epilog summarizing each plan."""
    summaries = {
        name: plan.__doc__.splitlines()[0].replace("``", "")
        for name, plan in available_plans().items()
    }
    parser.add_argument(
        "plan", choices=summaries, metavar="PLAN", help="one of the plans below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "plans:\n" + "\n".join(
        f"  {name:28} {summary}" for name, summary in summaries.items()
    )
