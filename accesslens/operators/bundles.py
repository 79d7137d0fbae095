"""Sets of videos that many learners watch, as candidates for courses."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import VIDEO

SETS = pa.schema({"items": pa.list_(pa.int64()), "learners": pa.int64()})


def _shared(watched: np.ndarray, needed: int, rest: tuple = ()) -> Iterator[tuple[tuple, int]]:
    """Every set of columns that are all true in at least ``needed`` rows, with the number
    of these rows. A set is grown only within the rows that hold it."""
    rows = np.count_nonzero(watched, axis=0)
    for column in np.flatnonzero(rows >= needed):
        found = (*rest, column)
        yield found, rows[column]
        yield from _shared(watched[watched[:, column], :column], needed, found)


def _sets_of_video(needed: int):
    def sets(group: pa.Table) -> pa.Table:
        """The sets of one video with more common ones, from the learners who watched it."""
        own, others = group["video"][0].as_py(), group["others"].combine_chunks()
        video, column, learners = np.unique(pc.list_flatten(others), return_inverse=True, return_counts=True)
        common = np.flatnonzero(learners >= needed)
        watched = np.zeros((len(others), len(common)), bool)
        use = learners[column] >= needed
        watched[pc.list_parent_indices(others).to_numpy()[use], np.searchsorted(common, column[use])] = True
        found, parts = _shared(watched, needed), [SETS.empty_table()]
        while some := list(islice(found, 10_000)):
            items = [[own, *video[common[list(columns)]]] for columns, _ in some]
            parts.append(pa.table({"items": items, "learners": [n for _, n in some]}, schema=SETS))
        return pa.concat_tables(parts)

    return sets


def course_bundles(requests: DataFrame, percent: int = 1, at_least: int = 10) -> DataFrame:
    """Every set of two or more videos that at least ``percent`` of all learners, and at
    least ``at_least`` of them, have watched whole: ``videos`` (ids in order, joined by
    commas), ``size`` and ``learners``. A learner is an ``ip``.

    Sets are grown from frequent videos only, so their number depends on what learners
    share, not on the size of the catalogue. Each set is counted at its least common video,
    among the learners who watched that one: the most common videos have the most learners
    but the fewest videos to combine with."""
    learners = requests.select("ip").distinct().count()
    needed = max(at_least, -(-learners * percent // 100))
    watched = requests.where(F.col("cms_type") == VIDEO).groupBy("ip").agg(F.collect_set("cms_id").alias("videos")).select(
        "ip", F.explode("videos").alias("video"))
    frequent = watched.groupBy("video").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    # few, however many learners there are: at most 100 / percent times what one watches on average
    by_learner = watched.join(F.broadcast(frequent), "video").groupBy("ip").agg(
        F.sort_array(F.collect_list(F.struct("n", "video")))["video"].alias("videos"))
    more_common = by_learner.select("videos", F.posexplode("videos").alias("at", "video")).select(
        "video", F.expr("slice(videos, at + 2, size(videos))").alias("others")).where(F.size("others") > 0)
    sets = more_common.groupBy("video").applyInArrow(_sets_of_video(needed), "items array<long>, learners long")
    return sets.select(F.array_join(F.array_sort("items"), ",").alias("videos"), F.size("items").alias("size"), "learners")
