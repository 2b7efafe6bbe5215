"""Discover the available plans and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxmirror.plans import audits, drills, loads, reports, steps, streams

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (steps, loads, drills, streams, audits, reports)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(plan: Plan) -> str:
    return inspect.getdoc(plan).splitlines()[0]
