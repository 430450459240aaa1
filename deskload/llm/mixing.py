"""Mix sources to target weights, selecting whole documents by pivotal sampling (dependent rounding).

A source with a sampling rate of 2.4 contributes every document twice, plus a third copy with probability 0.4.
Independent Bernoulli sampling would miss the target by about the square root of the source's size. Instead, pairs of
undecided documents randomly exchange probability mass until one is decided, preserving the expected word count and each
document's inclusion probability (Deville and Tillé, 1998). The other document moves up a binary tree, leaving one
undecided document per source at the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.literals import literal, quoted
from deskload.llm.groups import salted_join
from deskload.llm.rows import join_decision_column, deduplicate_by_key, save
from deskload.llm.words import WORD_PATTERN, mix64
from deskload.llm.workers import ship_package
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import work_folder

# Binary tree levels processed per shuffle, which limits a group to about 2 ** STAGE_LEVELS documents.
STAGE_LEVELS = 12
UNDECIDED_SCHEMA = (
    "origin STRING, depth BIGINT, doc_id BIGINT, leaf BIGINT, size BIGINT, mass DOUBLE"
)
# Non-null join key derived from the source name.
ORIGIN = "to_json(array(source)) AS origin"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``n_copies`` and
    ``source``. Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources by
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_copies`` times the source's size, and the
    excess is redistributed by weight. The words ``taken`` from a source are within half a document of its ``target``,
    because the last undecided document is rounded to the nearest whole copy.

    The result depends only on the rows and ``seed``, not on row order or partitioning. Null is treated as a regular
    source. A source without a positive, finite weight contributes nothing, multiple weights for one source are summed,
    and documents without words are never selected. Null ids are dropped and duplicate ids are deduplicated. Texts are
    read in full, other columns are ignored, and empty input returns no rows.
    """
    require_positive("max_copies", max_copies)
    if not 0 <= budget < float("inf"):
        raise InvalidParameters(
            f"budget must be a finite share of at least 0, got {budget!r}"
        )
    documents = deduplicate_by_key(documents, "doc_id", "text", "source")
    word_count = (
        f"CAST(coalesce(regexp_count(text, {WORD_PATTERN}), 0) AS BIGINT) AS size"
    )
    sizes = save(
        documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "source", ORIGIN, word_count
        ),
        "sizes",
    )
    targets = _compute_source_targets(sizes, weights, budget, max_copies)
    rates = with_columns(
        salted_join(sizes, targets, ["origin"], ["doc_id"]),
        rate="IF(size = 0, 0D, target / source_size)",
    )
    undecided = rates.filter("rate > floor(rate)").selectExpr(
        "origin",
        "ceil(log2(copies)) AS depth",
        "doc_id",
        f"xxhash64({seed}L, doc_id) AS leaf",
        "size",
        "(rate - floor(rate)) * size AS mass",
    )
    rounded = rates.join(
        with_columns(_select_extra_copies(undecided), extra="1"), "doc_id", "left"
    )
    plan = with_columns(
        rounded,
        n_copies="CAST(floor(rate) + coalesce(extra, 0) AS INT)",
        taken="n_copies * size",
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies", "source"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document as specified by ``plan_mix``, preserving all columns. Copies keep their ``doc_id``."""
    documents = deduplicate_by_key(documents, "doc_id")
    plan = plan_mix(documents, weights, budget, max_copies, seed).select(
        "doc_id", "n_copies"
    )
    joined, copies_col = join_decision_column(documents, save(plan, "mix"), "n_copies")
    replicated = with_columns(
        joined, **{copies_col: f"explode(array_repeat(true, {copies_col}))"}
    )
    return replicated.select(*map(quoted, documents.columns))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with null last."""
    sources = documents.selectExpr("source IS NULL AS unnamed", "source").distinct()
    sorted_sources = SortedTable.write(
        sources, ["unnamed", "source"], work_folder(documents.sparkSession, "sources")
    )
    weight_literals = ", ".join(literal(float(weight)) for weight in cycle)
    weight_index = f"CAST((sort_position - 1) % {len(cycle)} AS INT)"
    return sorted_sources.numbered().selectExpr(
        "source", f"array({weight_literals})[{weight_index}] AS weight"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, document count (``copies``) and target. Only aggregates reach the driver."""
    require_columns(weights, ["source", "weight"])
    valid_weights = weights.selectExpr(ORIGIN, "CAST(weight AS DOUBLE) AS weight")
    valid_weights = valid_weights.filter("0 < weight AND weight < double('inf')")
    totals = aggregate_by(sizes, ["origin"], source_size="sum(size)", copies="count(*)")
    weighted = totals.join(
        aggregate_by(valid_weights, ["origin"], weight="sum(weight)"), "origin", "left"
    )
    sources = save(
        with_columns(
            weighted, weight="coalesce(weight, 0)", most=f"{max_copies} * source_size"
        ),
        "sources",
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND most <= {literal(words_per_weight)} * weight"
        remaining_words = f"{literal(float(budget))} * sum(source_size) - sum(IF({is_capped}, most, 0))"
        next_estimate = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return with_columns(
                sources, target=f"least(most, {literal(words_per_weight)} * weight)"
            )
        words_per_weight = next_estimate


def _select_extra_copies(undecided: DataFrame) -> DataFrame:
    """Return the ids of the documents selected for one extra copy.

    Each source's tree is the binary trie of its document hashes (``leaf``). Each stage samples the subtrees below a
    ``depth``-bit prefix in parallel and passes one undecided document per subtree to the next stage, so the stage
    boundaries do not affect the result.
    """
    ship_package(undecided.sparkSession)
    selected_ids = []
    while True:
        nodes = with_columns(
            undecided,
            depth=f"greatest(depth - {STAGE_LEVELS}, 0)",
            node="IF(depth = 0, 0, shiftrightunsigned(leaf, CAST(64 - depth AS INT)))",
        )
        sampled = nodes.groupBy("origin", "node").applyInArrow(
            _sample_subtree, f"{UNDECIDED_SCHEMA}, decided BOOLEAN"
        )
        outcomes = save(sampled, "rounding")
        selected_ids.append(
            outcomes.filter("(decided OR depth = 0) AND 2 * mass >= size").select(
                "doc_id"
            )
        )
        undecided = outcomes.filter("NOT decided AND depth > 0").drop("decided")
        if undecided.isEmpty():
            return reduce(DataFrame.union, selected_ids)


def _sample_subtree(subtree: pa.Table) -> pa.Table:
    subtree = subtree.sort_by("leaf")
    leaves, sizes, masses = (
        subtree[name].to_numpy() for name in ("leaf", "size", "mass")
    )
    masses, undecided_index = pivotal_sample(leaves.view(np.uint64), sizes, masses)
    result = subtree.drop_columns(["mass", "node"])
    return result.append_column("mass", [masses]).append_column(
        "decided", [np.arange(len(masses)) != undecided_index]
    )


def pivotal_sample(
    leaves: np.ndarray, sizes: np.ndarray, masses: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pair siblings in the trie of sorted ``leaves`` until all masses but one are 0 or the full document size.

    A mass is an inclusion probability times a document size. Returns the updated masses, whose sum is unchanged, and
    the index of the remaining undecided document.
    """
    masses = masses.copy()
    undecided = np.arange(len(leaves))
    while len(undecided) > 1:
        xor_dist = leaves[undecided[:-1]] ^ leaves[undecided[1:]]
        siblings = np.flatnonzero(
            np.r_[True, xor_dist[1:] < xor_dist[:-1]]
            & np.r_[xor_dist[:-1] <= xor_dist[1:], True]
        )
        left = undecided[siblings]
        right = undecided[siblings + 1]
        pair_mass = masses[left] + masses[right]
        left_min = np.maximum(pair_mass - sizes[right], 0)
        left_max = np.minimum(pair_mass, sizes[left])
        uniform_draw = mix64(mix64(leaves[left]) + leaves[right]) / 2.0**64
        left_receives = uniform_draw * (left_max - left_min) < masses[left] - left_min
        receiver = np.where(left_receives, left, right)
        donor = np.where(left_receives, right, left)
        masses[receiver] = np.minimum(pair_mass, sizes[receiver])
        masses[donor] = pair_mass - masses[receiver]
        undecided[siblings] = np.where(pair_mass >= sizes[receiver], donor, receiver)
        undecided = np.delete(undecided, siblings + 1)
    return masses, int(undecided[0])
