"""Registry of all jobs and reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerlake.plans import (
    customers,
    daily,
    finance,
    gold,
    history,
    ingest,
    lending,
    maintenance,
    monitors,
    quality,
    security,
    silver,
)

Plan = Callable[..., DataFrame]

_ETL_MODULES = (daily, ingest, silver, gold, maintenance, monitors)
_REPORT_MODULES = (quality, history, finance, lending, customers, security)


def _discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public `(spark, data_dir, ...) -> DataFrame` functions defined in `module`."""

    def is_plan(function: Plan) -> bool:
        signature = inspect.signature(function)
        leading_params = list(signature.parameters)[:2]
        return (
            leading_params == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and value.__module__ == module.__name__
        if not name.startswith("_") and is_plan(value)
    }


def get_doc_summary(obj: object) -> str:
    """Return the first line of a plan's or module's docstring."""
    return inspect.getdoc(obj).partition("\n")[0]


PLANS_BY_TOPIC = {
    get_doc_summary(module): _discover_plans(module)
    for module in (*_ETL_MODULES, *_REPORT_MODULES)
}
PLANS = {
    name: plan for plans in PLANS_BY_TOPIC.values() for name, plan in plans.items()
}
