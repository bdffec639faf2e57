"""Links between records, reduced to the few that connect the same records.

A crowded group has far more links than records. Each task replaces its links by one from every
record to the smallest that they connect it with, so what is saved grows with the records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Links that a task reduces at once.
LINKS_AT_ONCE = 200_000


def _ranks(nodes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct node first stands, in ascending order of nodes, and each node's place in that order."""
    fields = nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]
    place, first = np.zeros(len(nodes), np.int64), np.zeros(0, np.int64)
    for field in fields:
        rank = pc.rank(field, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first, place = np.unique(place * (len(nodes) + 1) + rank, return_index=True, return_inverse=True)
    return first, place


def _smallest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest of the numbers 0 to ``nodes`` that the links connect each number with."""
    label = np.arange(nodes)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stars(part: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.concat_arrays([batch.column(end) for end in ("a", "b") for batch in part])
        first, place = _ranks(nodes)
        half = len(nodes) // 2
        label = _smallest(place[:half], place[half:], len(first))
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(first[label])), nodes.take(pa.array(first))], names=["a", "b"])

    part, rows = [], 0
    for batch in batches:
        if part and rows + len(batch) > LINKS_AT_ONCE:
            yield stars(part)
            part, rows = [], 0
        if len(batch):
            part.append(batch)
            rows += len(batch)
    if part:
        yield stars(part)


def linked_to_smallest(links: DataFrame) -> DataFrame:
    """Each linked node ``b`` with the smallest node ``a`` that links of the same task connect it with, maybe itself.

    ``links`` has ``a`` and ``b``, never NULL: numbers, text or structs of these. Up to ``LINKS_AT_ONCE``
    links in one partition give each node once, with the smallest node of its connected component.
    """
    node = links.schema["a"].dataType
    return links.select("a", "b").mapInArrow(_reduced, StructType().add("a", node).add("b", node))
