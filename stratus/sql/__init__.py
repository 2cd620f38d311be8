"""Result SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file computes the same result as the query of that name
over views named after the input tables; the test-suite runs both and
compares them.
"""

from __future__ import annotations

from importlib import resources


#: Queries that reach another query's result in another way.
SAME_RESULT = {
    "keyed_upsert": "stg_forecast",
    "table_replace": "stg_historical",
    "stream_silver_forecast": "stg_forecast",
    "stream_silver_air_quality": "stg_air_quality",
    "stream_silver_historical": "stg_historical",
}


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted([*files, *SAME_RESULT])


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{SAME_RESULT.get(name, name)}.sql").read_text()
