"""Connected components of a link table that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import materialize

#: Tables of up to so many rows of two numbers (some 5 MB) are broadcast.
BROADCAST_ROWS = 200_000
#: Links that a task gathers before it reduces them.
HELD_LINKS = 1_000_000


def small(table: DataFrame) -> DataFrame:
    """A narrow stored table to join with: broadcast while it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the links ``a``-``b`` that reach a smaller one, in order, and the smallest each reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    reached = np.arange(len(ids))
    while True:
        low, high = np.minimum(reached[a], reached[b]), np.maximum(reached[a], reached[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(reached, high[open_], low[open_])
        while (further := reached[reached]).tobytes() != reached.tobytes():
            reached = further
    moved = np.flatnonzero(reached != np.arange(len(ids)))
    return ids[moved], ids[reached[moved]]


def _stars(links: DataFrame) -> DataFrame:
    """Each task's links (``id``, ``component``) as one link for each id, to the smallest it reaches there.

    ``home`` tells whether the id was on the larger side of a link, by which links are dealt to tasks.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, home, held = [], [], [], 0
        for batch in batches:
            a.append(batch.column(0).to_numpy())
            b.append(batch.column(1).to_numpy())
            home.append(a[-1])
            held += len(a[-1])
            if held >= HELD_LINKS:
                ids, reached = smallest_reached(np.concatenate(a), np.concatenate(b))
                a, b, home = [ids], [reached], [np.unique(np.concatenate(home))]
                # What is left may be more than that already: gather as much again.
                held = 0
        if a:
            ids, reached = smallest_reached(np.concatenate(a), np.concatenate(b))
            columns = [pa.array(ids), pa.array(reached), pa.array(np.isin(ids, np.concatenate(home)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "home"])

    return links.select("id", "component").mapInArrow(reduce, "id long, component long, home boolean")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Every task first reduces its own links to one for each id, so an id that very many others
    link to brings each task at most one row. Then two steps alternate until nothing changes: all
    links of an id meet and are reduced again, and every id goes on to where its component points.
    Ids that only link to themselves are left out; no links give no rows.
    """
    pairs = links.select(F.greatest("a", "b").cast("long").alias("id"), F.least("a", "b").cast("long").alias("component"))
    stars = _stars(pairs.where("id != component"))
    while True:
        stars = materialize(_stars(stars.repartition("id")))
        further = small(stars.select(F.col("id").alias("component"), F.col("component").alias("further")))
        jumped = stars.join(further, "component", "left")
        if jumped.where(F.col("further").isNotNull() | ~F.col("home")).isEmpty():
            return stars.drop("home")
        stars = jumped.select("id", F.coalesce("further", "component").alias("component"))
