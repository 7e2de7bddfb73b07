"""The table-change walkthrough on a silver customers table.

create (version 0) → update one customer's state to 'SP' (1) → delete that
customer and every row with an empty city (2) → add a ``phone`` column (3) →
insert one row (4). Commit times are passed in, so the history is repeatable.
Inserts of the wrong arity or type are rejected and leave no version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators import snapshots
from martlake.sources.lake import Lake

OPERATIONS = ("create", "update", "delete", "add_column", "insert")


def default_times(start: _dt.datetime = _dt.datetime(2024, 1, 1)) -> list[_dt.datetime]:
    return [start + _dt.timedelta(hours=i) for i in range(len(OPERATIONS))]


@dataclass
class Walkthrough:
    lake: Lake
    layer: str
    name: str
    times: list[_dt.datetime]
    target: str | None = None
    rejected: list[str] = field(default_factory=list)

    def read(self, version: int | None = None) -> DataFrame:
        return self.lake.read(self.layer, self.name, version=version)


def run_walkthrough(lake: Lake, customers: DataFrame, insert_row: tuple, steps: int = 5,
                    target: str | None = None, times: list[_dt.datetime] | None = None,
                    bad_rows: tuple[tuple, ...] = (), layer: str = "silver",
                    name: str | None = None) -> Walkthrough:
    """Run the first ``steps`` changes on a new versioned copy of ``customers``.

    ``target`` defaults to the smallest customer_id (byte order) of version 0.
    ``bad_rows`` are inserts expected to be rejected; each must raise.
    """
    times = times or default_times()
    name = name or f"customers_versioned_{uuid.uuid4().hex[:8]}"
    w = Walkthrough(lake, layer, name, times)
    lake.write(customers, layer, name, operation="create", committed_at=times[0])
    if target is None:
        target = w.read(0).agg(F.min("customer_id")).first()[0]
    w.target = target
    if steps >= 2:
        snapshots.update_where(lake, layer, name, F.col("customer_id") == F.lit(target),
                               {"customer_state": "SP"}, committed_at=times[1])
    if steps >= 3:
        snapshots.delete_where(lake, layer, name,
                               (F.col("customer_id") == F.lit(target))
                               | (F.col("customer_city") == F.lit("")),
                               committed_at=times[2])
    if steps >= 4:
        snapshots.add_column(lake, layer, name, "phone", T.StringType(), committed_at=times[3])
    if steps >= 5:
        for bad in bad_rows:
            try:
                snapshots.insert_checked(lake, layer, name, [bad], committed_at=times[4])
            except (TypeError, ValueError) as exc:
                w.rejected.append(str(exc))
            else:
                raise AssertionError(f"insert of {bad!r} was accepted")
        snapshots.insert_checked(lake, layer, name, [insert_row], committed_at=times[4])
    return w
