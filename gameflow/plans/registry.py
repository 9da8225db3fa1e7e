"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gameflow.plans import (
    dumps,
    guilds,
    ingest,
    live,
    players,
    predictions,
    replays,
    requests,
    server_logs,
    shop,
    topic,
)

_MODULES = (
    *(ingest, topic, requests, replays, dumps, server_logs),
    *(shop, guilds, players, live, predictions),
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
