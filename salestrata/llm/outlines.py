"""Merge near-duplicates into outlines, so that one comparison can rule out a whole group.

An outline is a table of shingles and their positions. Texts share an outline if their common
shingles have the same positions, as is the case when they differ only by word substitutions.
"""

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from salestrata.llm.support import arrays, jobs
from salestrata.llm.support.gathered import pack_matrices, unpack_matrices

OUTLINE_SCHEMA = "family bigint, outline array<bigint>"

_MAX_OUTLINES = 256
_MAX_SHINGLES = 1 << 15


def merge_outlines(batches: jobs.Batches) -> jobs.Batches:
    """Merge a partition's `OUTLINE_SCHEMA` rows, which must be sorted by family.

    A family that exceeds the size limits gets one empty outline, which prunes no candidates.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["family"].to_pylist(), unpack_matrices(batch["outline"], 2)
        )
    )
    for family, members in groupby(rows, itemgetter(0)):
        merged = _merge_into_outlines(table for _, table in members)
        yield pa.record_batch(
            {"family": [family] * len(merged), "outline": pack_matrices(merged)}
        )


def _merge_into_outlines(members: Iterable[np.ndarray]) -> list[np.ndarray]:
    outlines = []
    for member in map(_deduplicate_sorted_pairs, members):
        shingles, positions = member[:, arrays.is_run_start(member[0])]
        for index, outline in enumerate(outlines):
            existing = outline.take(
                outline[0].searchsorted(shingles), axis=1, mode="clip"
            )
            if not ((existing[0] == shingles) & (existing[1] != positions)).any():
                outlines[index] = updated = _deduplicate_sorted_pairs(
                    np.concatenate([outline, member], axis=1)
                )
                break
        else:
            outlines.append(updated := member)
        if (
            not member.size
            or len(outlines) > _MAX_OUTLINES
            or updated.shape[1] > _MAX_SHINGLES
        ):
            return [member[:, :0]]
    return outlines


def _deduplicate_sorted_pairs(table: np.ndarray) -> np.ndarray:
    table = table[:, np.lexsort(table[::-1])]
    return table[:, arrays.is_run_start(table[0]) | arrays.is_run_start(table[1])]
