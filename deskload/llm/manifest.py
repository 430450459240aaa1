"""A Merkle manifest of a corpus: one root hash covering all documents, and a short inclusion proof for each.

Each source has a tree whose leaves are its documents, ordered by ``doc_id``. Each group of sixteen consecutive nodes
(the last group may have as few as one) is hashed into a parent until a single node remains: the source's subroot. The
subroots, in bytewise order of source with null first, form a top-level tree in the same way. All digests are SHA-256 in
lower-case hex.

Leaf positions come from a bitmap rank and parent positions are derived from them, so documents are never sorted. Each
node collects its children into an array indexed by slot. Only digests are shuffled, at most sixteen per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.literals import literal
from deskload.llm.bitmap_rank import rank_ids
from deskload.llm.rows import deduplicate_by_key, save
from deskload.operators.joins import left_join_lookup
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import Folder, work_folder

FAN_OUT = 16
# Columns hashed into a leaf after ``doc_id``, in this order.
FIELDS = ("source", "lang", "n_chars", "text")
# Non-null key for a source's tree that preserves the sort order of the sources.
TREE = "coalesce(concat('+', source), '') AS tree"
LEAVES = "leaves"
SUBROOTS = "subroots"
ROOT = "root"


class Manifest:
    """A manifest stored in ``folder`` as Parquet tables: the leaves, subroots, root and each intermediate level."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    @classmethod
    def write(cls, documents: DataFrame, folder: str) -> Manifest:
        """Write the manifest of ``documents`` to a new ``folder``. The root is written last, as a completion marker.

        A leaf is the hash of ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, each encoded as ``-`` if null
        and as ``<byte length>:<value>`` otherwise. A null text therefore differs from an empty one, and null is treated
        as a separate source. Null ids are dropped and duplicate ids are deduplicated. Texts are read in full, other
        columns are ignored, and empty input produces a manifest without a root.
        """
        return cls(documents.sparkSession, folder)._build(_save_leaves(documents))

    def amend(
        self, documents: DataFrame, folder: str, removed: DataFrame | None = None
    ) -> Manifest:
        """Write an updated manifest to a new ``folder``, equivalent to ``write`` but without rereading old texts.

        ``documents`` are upserted by ``doc_id``. Ids in ``removed`` are deleted unless they are also upserted.
        """
        new_leaves = _save_leaves(documents)
        stale_ids = (
            _distinct_doc_ids(new_leaves)
            if removed is None
            else _distinct_doc_ids(new_leaves).union(_distinct_doc_ids(removed))
        )
        retained = (
            self._read(LEAVES)
            .select(*new_leaves.columns)
            .join(stale_ids.hint("merge"), "doc_id", "left_anti")
        )
        return Manifest(self._spark, folder)._build(
            save(retained.union(new_leaves), "leaves")
        )

    @property
    def root(self) -> str | None:
        """The root digest to publish with the corpus."""
        root_row = self._read(ROOT).first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``leaf``, ``subroot``, ``root`` and its inclusion ``proof``.

        A proof has one step per level from the leaf up, holding the sibling digests ``before`` and ``after`` the node.
        """
        return self._prove(self._read(LEAVES))

    def verify(
        self, documents: DataFrame, published_root: str | None = None
    ) -> DataFrame:
        """Verify some or all ``documents``, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        Each document's leaf is recomputed and hashed up through its stored proof, so a modification fails only that
        document. An id that is missing from the manifest or has an incomplete proof fails with a null ``folded_root``.
        A duplicate id produces one row, which fails if any of its versions does. Other edge cases follow ``write``.

        Anyone who can tamper with the documents may also be able to replace the manifest. Pass a ``published_root``
        obtained out of band to check proofs against that root instead of the stored one.
        """
        trusted_root = "root" if published_root is None else literal(published_root)
        input_digests = aggregate_by(
            _build_leaves(documents),
            ["doc_id"],
            lowest="min(digest)",
            highest="max(digest)",
        )
        joined = input_digests.join(self._read(LEAVES).hint("merge"), "doc_id", "left")
        joined = with_columns(joined, presented="IF(lowest = digest, highest, lowest)")
        joined = save(joined.drop("lowest", "highest"), "presented")
        checked = with_columns(
            self._prove(joined.filter("tree IS NOT NULL"), "presented"),
            folded_root="aggregate(proof, presented, (node, step) -> sha2(concat(step.before, node, step.after), 256))",
            verified=f"coalesce(folded_root = {trusted_root}, false)",
        )
        unmatched = joined.filter("tree IS NULL").selectExpr(
            "doc_id", "false AS verified"
        )
        return checked.drop("presented").unionByName(
            unmatched, allowMissingColumns=True
        )

    def missing(self, documents: DataFrame) -> DataFrame:
        """Return the manifest's ids that are absent from ``documents``, which ``verify`` misses. No text is read."""
        return (
            self._read(LEAVES)
            .select("doc_id")
            .join(_distinct_doc_ids(documents).hint("merge"), "doc_id", "left_anti")
        )

    def is_whole(self, published_root: str | None = None) -> bool:
        """Return whether the stored leaves reproduce the root. This detects a document deleted along with its leaf."""
        leaves = self._read(LEAVES).select("doc_id", "tree", "digest")
        if _distinct_doc_ids(leaves.dropna()).count() != leaves.count():
            return False
        rebuilt = Manifest(self._spark, work_folder(self._spark, "manifest"))._build(
            leaves
        )
        return rebuilt.root == (self.root if published_root is None else published_root)

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` that differs from ``previous``, with its ``change``: added, removed or altered.

        No text is read, and sources with an unchanged subroot are skipped. A document that moved to another source is
        reported as altered. Either manifest may be empty.
        """
        old, new = (
            manifest._read(SUBROOTS).selectExpr("subtree AS tree", "digest")
            for manifest in (previous, self)
        )
        unchanged = save(
            old.intersect(new).selectExpr("tree", "true AS unchanged"),
            "unchanged-sources",
        )
        num_unchanged = unchanged.count()

        def read_candidate_leaves(manifest: Manifest, alias: str) -> DataFrame:
            leaves = left_join_lookup(
                manifest._read(LEAVES).select("tree", "doc_id", "digest"),
                unchanged,
                "tree",
                num_unchanged,
            )
            return leaves.filter("unchanged IS NULL").selectExpr(
                "doc_id", f"digest AS {alias}"
            )

        joined = read_candidate_leaves(previous, "before").join(
            read_candidate_leaves(self, "after"), "doc_id", "full"
        )
        change_expr = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'altered' END"
        return joined.filter("NOT before <=> after").selectExpr(
            "doc_id", f"{change_expr} AS change"
        )

    def _build(self, leaves: DataFrame) -> Manifest:
        source_roots = self._reduce(rank_ids(leaves, "tree", "doc_id"), LEAVES)
        sorted_roots = SortedTable.write(
            source_roots, ["tree"], work_folder(self._spark, "subroots")
        )
        subroots = sorted_roots.numbered().selectExpr(
            "tree AS subtree",
            "'' AS tree",
            "sort_position - 1 AS position",
            f"{source_roots.count()}L AS width",
            "digest",
        )
        self._store(self._reduce(subroots, SUBROOTS), ROOT)
        return self

    def _reduce(self, nodes: DataFrame, name: str) -> DataFrame:
        """Write ``nodes`` and every level above them, and return the root digest of each tree.

        Each node carries the ``width`` of its level. A tree already reduced to one node passes its digest up unchanged,
        with empty ``slots``.
        """
        nodes = self._store(nodes, name)
        max_width = nodes.selectExpr("coalesce(max(width), 0)").first()[0]
        level = 0
        while FAN_OUT**level < max_width:
            level += 1
            keyed = with_columns(
                nodes,
                slot=f"CAST(position % {FAN_OUT} AS INT)",
                position=f"position DIV {FAN_OUT}",
            )
            digests_by_slot = "map_from_entries(collect_list(struct(slot, digest)))"
            parents = with_columns(
                aggregate_by(
                    keyed, ["tree", "position", "width"], children=digests_by_slot
                ),
                slots="IF(width = 1, array(), transform(sequence(0, size(children) - 1), slot -> children[slot]))",
                digest="IF(width = 1, children[0], sha2(concat_ws('', slots), 256))",
                width=f"(width + {FAN_OUT - 1}) DIV {FAN_OUT}",
            )
            nodes = self._store(parents.drop("children"), f"{name}-{level:02d}")
        return nodes.select("tree", "digest")

    def _prove(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        empty_proof = (
            "CAST(array() AS ARRAY<STRUCT<before STRING, after STRING>>) AS proof"
        )
        root = self._read(ROOT).selectExpr("tree", "digest AS root", empty_proof)
        subroots = _with_proofs(self._read(SUBROOTS), self._levels(SUBROOTS), root)
        subroots = subroots.selectExpr(
            "subtree AS tree", "digest AS subroot", "root", "proof"
        )
        leaf_proofs = _with_proofs(leaves, self._levels(LEAVES), subroots)
        return leaf_proofs.selectExpr(
            "doc_id", "digest AS leaf", "subroot", "root", "proof", *extra_cols
        )

    def _levels(self, name: str) -> list[DataFrame]:
        return [self._read(level) for level in self._folder.find(f"{name}-[0-9][0-9]")]

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder / name)

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self._folder / name)
        return self._spark.read.schema(df.schema).parquet(self._folder / name)


def _distinct_doc_ids(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id").distinct()


def _save_leaves(documents: DataFrame) -> DataFrame:
    return save(
        _build_leaves(deduplicate_by_key(documents, "doc_id", *FIELDS)), "leaves"
    )


def _build_leaves(documents: DataFrame) -> DataFrame:
    require_columns(documents, ["doc_id", *FIELDS])
    values = (f"CAST({name} AS STRING)" for name in ("doc_id", *FIELDS))
    encoded_fields = ", ".join(
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return documents.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        TREE,
        f"sha2(concat({encoded_fields}), 256) AS digest",
    )


def _with_proofs(
    nodes: DataFrame, levels: Sequence[DataFrame], roots: DataFrame
) -> DataFrame:
    """Join ``nodes`` to their tree's row in ``roots``, prepending the steps from node to root to its ``proof``.

    Proofs are built top-down, so the part shared by sixteen siblings is shuffled only once. A node with a missing
    ancestor is kept with a null proof.
    """
    if not levels:
        return nodes.join(roots.hint("merge"), "tree", "left")
    parents = _with_proofs(
        levels[0].select("tree", "position", "slots"), levels[1:], roots
    )
    parents = parents.withColumnsRenamed({"position": "parent", "slots": "siblings"})
    joined = with_columns(nodes, parent=f"position DIV {FAN_OUT}").join(
        parents.hint("merge"), ["tree", "parent"], "left"
    )
    slot = f"CAST(position % {FAN_OUT} AS INT)"
    before, after = (
        f"concat_ws('', slice(siblings, {span}))"
        for span in (f"1, {slot}", f"{slot} + 2, {FAN_OUT}")
    )
    proof_step = f"struct({before} AS before, {after} AS after)"
    node_proofs = with_columns(
        joined,
        proof=f"IF(size(siblings) = 0, proof, concat(array({proof_step}), proof))",
    )
    return node_proofs.drop("parent", "siblings")
