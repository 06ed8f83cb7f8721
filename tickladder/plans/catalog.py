"""Registry of plans by name, used by the CLI."""

import inspect

from tickladder.plans import (
    anomalies,
    connectors,
    ingest,
    market,
    models,
    monitoring,
    statistics,
    streams,
)

PLANS = {
    name: plan
    for module in (
        ingest,
        statistics,
        streams,
        connectors,
        monitoring,
        anomalies,
        market,
        models,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
