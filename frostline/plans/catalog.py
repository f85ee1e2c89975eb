"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from frostline.plans import jobs, messages, models, orders, sensors, stock, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (messages, sensors, orders, stock, models, jobs, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
