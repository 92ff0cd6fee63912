"""Registry of all public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.queries import exploration, fitting, ingestion, live, preparation, scoring

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingestion, preparation, exploration, fitting, scoring, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
