"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmend.plans import (
    accounts,
    archive,
    cases,
    duplicates,
    files,
    identities,
    landing,
    learning,
    match_audits,
    opportunities,
    policies,
    rates,
    reconcile,
    refresh,
    staging,
    update,
)
from feedmend.streaming import alerts, deliveries, opportunity_tree, timelines

_MODULES = (
    *(landing, files, staging, reconcile, update, refresh, cases),
    *(match_audits, identities, policies, archive, duplicates, learning),
    *(accounts, opportunities, rates),
    *(deliveries, alerts, timelines, opportunity_tree),
)

# A job is any function in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
