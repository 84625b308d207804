"""Registry of queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loomhouse.identity import queries as identity
from loomhouse.load import queries as load
from loomhouse.marketing import queries as marketing
from loomhouse.models import queries as models
from loomhouse.plans import queries as plans
from loomhouse.quality import queries as quality
from loomhouse.report import queries as report
from loomhouse.sales import queries as sales
from loomhouse.sources.tables import StreamingTableSource
from loomhouse.streaming import facts, orders
from loomhouse.streaming import queries as streaming
from loomhouse.streaming.job import StreamJob

# A query is a function that takes `spark` and `data_dir` first and has defaults for all other parameters.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        load,
        report,
        quality,
        sales,
        marketing,
        identity,
        models,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAMS: dict[str, Callable[[StreamingTableSource], StreamJob]] = {
    "staging": orders.staging_job,
    "listing_join": orders.listing_join_job,
    "customer_upsert": orders.customer_upsert_job,
    "order_states": orders.order_state_job,
    "monthly_measures": facts.monthly_measures_job,
    "load_monitor": facts.load_monitor_job,
    "category_demand": facts.category_demand_job,
    "milestones": facts.milestones_job,
}
