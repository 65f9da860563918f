"""Hard negatives for training embeddings: close vectors that carry another label.

Each anchor is paired with its closest rows of the same label, its positives. For each positive the job
finds the closest rows of other labels within a window below the positive's score: near enough to be
hard, but not nearer than the positive. Scores are inner products of components in whole steps, so they
are exact and ties are real ties.

Rows and anchors lie in blocks of bounded size, and every block of anchors meets every block of rows.
Within such a meeting a threshold join finds the pairs: the index of a block leaves out the leading
components of a vector for as long as their length alone can't reach any threshold; partial scores
are summed over the indexed components, and a vector is dropped once the lengths of what is left can't
lift it to the threshold. Thresholds start high and are lowered only for anchors whose windows
aren't full yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Steps of a component in one unit.
STEPS = 256
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in hundredths of its positive's score.
LEAST_PERCENT = 80

# Rows in a block, and components whose products are summed before vectors are dropped.
BLOCK_ROWS = 4_096
STRIDE = 16

PAIR = "anchor_id long, positive_id long, positive_score long"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of rows with an id, a label and finite components, in whole steps.

    Of rows that share an id, the one with the smallest label and components stays.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(double, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(double, lambda x: F.floor(x * STEPS).cast("double")).alias("vector"),
    )
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return rows
    first = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.join(repeated, "vec_id", "left_anti").unionByName(first.select("vec_id", "row.*"))


def reaching(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a row whose inner product is at least the anchor's ``least``.

    Returns positions of anchors, positions of rows and scores.
    """
    width = rows.shape[1]
    # Lengths of the first 0, 1, ... components.
    heads = [np.pad(np.sqrt(np.cumsum(m * m, axis=1)), ((0, 0), (1, 0))) for m in (anchors, rows)]
    reach = heads[0][:, -1].max(initial=0)
    # The product of a row's unindexed part with any anchor stays below every threshold.
    unindexed = np.maximum((heads[1] * reach < least.min(initial=np.inf)).sum(axis=1) - 1, 0)
    listed = np.flatnonzero((unindexed < width) | (least.min(initial=np.inf) <= 0))
    listed = listed[np.argsort(unindexed[listed], kind="stable")]
    skipped = unindexed[listed]
    indexed = np.where(np.arange(width) >= skipped[:, None], rows[listed], 0.0)
    partial = np.zeros((len(anchors), len(listed)))
    alive = np.ones(partial.shape, dtype=bool)
    for start in reversed(range(0, width, STRIDE)):
        span = slice(start, min(start + STRIDE, width))
        filled = np.searchsorted(skipped, span.stop)
        partial[:, :filled] += anchors[:, span] @ indexed[:filled, span].T
        left = np.maximum(skipped, start)
        rest = heads[0][:, left] * heads[1][listed, left]
        # The lengths are rounded, the scores are not.
        alive = partial + rest * (1 + 1e-9) + 1e-6 >= least[:, None]
        kept = alive.any(axis=0)
        if not kept.all():
            listed, skipped, indexed, partial, alive = listed[kept], skipped[kept], indexed[kept], partial[:, kept], alive[:, kept]
    a, r = np.nonzero(alive)
    r = listed[r]
    scores = np.einsum("ij,ij->i", anchors[a], rows[r])
    true = scores >= least[a]
    return a[true], r[true], scores[true]


def _closest(found: tuple[np.ndarray, ...], ids: np.ndarray, n_anchors: int) -> list[np.ndarray]:
    """For each anchor its found pairs, higher scores first and smaller ids first among equals."""
    a, r, scores = found
    order = np.lexsort((ids[r], -scores, a))
    return np.split(order, np.searchsorted(a[order], np.arange(1, n_anchors)))


def _same_label(anchors: dict, rows: dict, wanted: int) -> Iterator[tuple]:
    """``anchor, row, score``: for each anchor its ``wanted`` closest other rows of its label."""
    for label in np.unique(anchors["label"]):
        pending = np.flatnonzero(anchors["label"] == label)
        among = np.flatnonzero(rows["label"] == label)
        if not len(among):
            continue
        ids = rows["vec_id"][among]
        vectors = rows["vector"][among]
        longest = np.sqrt((vectors * vectors).sum(axis=1).max())
        share = 0.8
        while len(pending):
            share = share - 0.2 if share > 0 else -np.inf
            own = anchors["vector"][pending]
            least = np.sqrt((own * own).sum(axis=1)) * longest * share if share > -np.inf else np.full(len(pending), -np.inf)
            a, r, scores = reaching(own, vectors, least)
            other = anchors["vec_id"][pending][a] != ids[r]
            found = a[other], r[other], scores[other]
            unfilled = []
            for k, order in enumerate(_closest(found, ids, len(pending))):
                if len(order) < wanted and share > -np.inf:
                    unfilled.append(pending[k])
                    continue
                for at in order[:wanted]:
                    yield anchors["vec_id"][pending[k]], ids[found[1][at]], found[2][at]
            pending = np.array(unfilled, dtype=int)


def _other_labels(anchors: dict, rows: dict, wanted: int, least_percent: int) -> Iterator[tuple]:
    """``anchor, positive, its score, row, score``: the closest rows of other labels in each positive's window."""
    ids = rows["vec_id"]
    positives = anchors["positives"]
    # A window below a score that isn't positive is empty, except at zero itself.
    lowest = np.array([min((s for _, s in found if s >= 0), default=np.inf) for found in positives])
    pending = np.flatnonzero(lowest < np.inf)
    percent = 100
    while len(pending):
        percent = max(least_percent, percent - 5)
        least = np.ceil(lowest[pending] * percent / 100 - 1e-6)
        a, r, scores = reaching(anchors["vector"][pending], rows["vector"], least)
        other = anchors["label"][pending][a] != rows["label"][r]
        found = a[other], r[other], scores[other]
        unfilled = []
        for k, order in enumerate(_closest(found, ids, len(pending))):
            ordered = found[2][order]
            windows = []
            for positive, top in positives[pending[k]]:
                first = np.searchsorted(-ordered, -top)
                inside = order[first : first + wanted]
                windows.append((positive, top, inside[100 * found[2][inside] >= least_percent * top]))
            if percent > least_percent and any(len(w) < wanted for _, top, w in windows if top >= 0):
                unfilled.append(pending[k])
                continue
            for positive, top, inside in windows:
                for at in inside:
                    yield anchors["vec_id"][pending[k]], positive, top, ids[found[1][at]], found[2][at]
        pending = np.array(unfilled, dtype=int)


def _unpacked(members: pa.Array) -> dict:
    """Columns of one block; vectors shorter than the longest end in zeros."""
    columns = {field.name: members.field(field.name) for field in members.type}
    sizes = columns["vector"].value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = columns["vector"].flatten().to_numpy()
    block = {"vec_id": columns["vec_id"].to_numpy(), "label": columns["label"].to_numpy(), "vector": matrix}
    if "positives" in columns:
        block["positives"] = [[(p["positive_id"], p["positive_score"]) for p in found] for found in columns["positives"].to_pylist()]
    return block


def _blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``rows`` gathered into blocks of about ``BLOCK_ROWS``, and the number of blocks."""
    n = -(-max(rows.count(), 1) // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block")
    packed = rows.groupBy(block).agg(F.collect_list(F.struct(*rows.columns)).alias(name))
    return packed, n


def _meetings(rows: DataFrame, n_rows: int, anchors: DataFrame, search: Callable[[dict, dict], Iterator[tuple]],
              schema: str) -> DataFrame:
    """What ``search`` finds for each block of anchors in each block of rows.

    The blocks of rows are dealt to as many places as the session runs tasks, and each place gets
    all blocks of anchors.
    """
    places = min(n_rows, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    asked, _ = _blocks(anchors, "anchors")
    asked = asked.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"))
    met = rows.withColumn("place", F.col("block") % places).join(asked, "place").select("rows", "anchors")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block, wanted = (_unpacked(batch.column(c)[k].values) for c in ("rows", "anchors"))
                width = max(block["vector"].shape[1], wanted["vector"].shape[1])
                for side in (block, wanted):
                    side["vector"] = np.pad(side["vector"], ((0, 0), (0, width - side["vector"].shape[1])))
                found = list(zip(*search(wanted, block))) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, dtype="int64")) for c in found], names=names)

    return met.mapInArrow(run, schema)


def _ranked(found: DataFrame, keys: list[str], partner: str, score: str, n: int) -> DataFrame:
    """The ``n`` best partners of each key, with their rank."""
    best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(partner))
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are not read. ``is_anchor`` picks the
    anchors by ``vec_id``. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores, and each positive gets up to ``negatives`` rows of other labels that score at least
    ``least_percent`` hundredths of the positive's score and at most as much. Ties go to the smaller id.
    Rows without an id, a label or a vector, or with a component that is null or not finite, take no
    part. Missing components at the end of shorter vectors count as zero. A positive without such
    negatives has no row; an empty table gives none.
    """
    rows = stored(usable_rows(vectors), "vectors")
    anchors = rows.where(is_anchor)
    packed, n = _blocks(rows, "rows")
    packed = stored(packed, "vector_blocks")
    near = _meetings(packed, n, anchors, lambda a, r: _same_label(a, r, positives), PAIR)
    chosen = stored(_ranked(near, ["anchor_id"], "positive_id", "positive_score", positives), "positives")
    held = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = anchors.join(held, "vec_id")
    hard = _meetings(
        packed, n, asked, lambda a, r: _other_labels(a, r, negatives, least_percent),
        f"{PAIR}, negative_id long, negative_score long",
    )
    ranked = _ranked(hard, ["anchor_id", "positive_id", "positive_score"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
