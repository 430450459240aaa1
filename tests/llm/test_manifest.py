"""Test bitmap ranks against sorting, and the manifest against reference Merkle trees built from sorted lists."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import reduce
from hashlib import sha256

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from deskload.frames import with_columns
from deskload.llm.bitmap_rank import rank_ids
from deskload.llm.manifest import Manifest
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    untidy,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, parent_proofs = reference_merkle_tree([digest(*group) for group in groups])
    positions = (
        (group, i, proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, i, proof in positions
    ]


def reference_manifest(rows):
    """Return each row's leaf hash, subroot, root and inclusion proof, keyed by document ID."""
    leaves_by_source = defaultdict(dict)
    for row in sorted(
        rows, key=lambda row: (row[3] is not None, (row[3] or "").encode(), row[0])
    ):
        leaves_by_source[row[3]][row[0]] = reference_leaf_hash(*row)
    subtrees = [
        reference_merkle_tree(list(leaves.values()))
        for leaves in leaves_by_source.values()
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return {
        doc_id: (leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_by_source.values(), subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(leaves.items(), proofs)
    }


def reference_root_from_proof(leaf, proof):
    return reduce(
        lambda node, siblings: digest(siblings[0], node, siblings[1]), proof, leaf
    )


@pytest.mark.parametrize(
    "extremes", [(), (-(2**63), 2**63 - 1, 2**40)], ids=["near", "far apart"]
)
def test_ranks_match_sorted_order_without_sort_in_plan(spark, extremes):
    rng = random.Random(7)
    groups = {
        "full": range(-70, 700),
        "sparse": [*rng.sample(range(-40_000, 40_000), 400), *extremes],
        "lone": [63],
    }
    rows = [(group, key) for group, keys in groups.items() for key in keys]
    ranked_df = rank_ids(
        create_local_dataframe(
            spark, rng.sample(rows, len(rows)), "kind STRING, id BIGINT"
        ),
        "kind",
        "id",
    )
    assert "Sort" not in get_executed_plan(ranked_df)
    expected = [
        (group, key, i, len(keys))
        for group, keys in groups.items()
        for i, key in enumerate(sorted(keys))
    ]
    assert sorted(ranked_df.collect()) == sorted(expected)


def test_proofs_match_reference_and_detect_tampering_across_tree_shapes(
    spark, tmp_path
):
    rng = random.Random(8)
    sizes = {
        None: 17,
        "": 1,
        "-": 16,
        "web": 600,
        "\uffff": 257,
        "🙂": 256,
    } | dict.fromkeys("Zabcdefghié", 2)
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (
            doc_id,
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice([None, "", "en"]),
            source,
            rng.choice([None, -1, 12]),
        )
        for doc_id, source in zip(
            rng.sample(range(-9_000, 9_000), len(sources)), sources
        )
    ]
    rows.append((9_000, generate_text("long", 60_000), "en", "web", 5))
    corpus_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    expected = reference_manifest(rows)
    Manifest.write(untidy(corpus_df), str(tmp_path))
    manifest = Manifest(spark, str(tmp_path))
    assert (
        collect_by_id(manifest.proofs(), "leaf", "subroot", "root", "proof") == expected
    )
    assert manifest.root == expected[9_000][2]

    tampered_df = with_columns(
        corpus_df.filter("doc_id % 2 = 0"), lang="IF(doc_id % 3 = 0, 'xx', lang)"
    )
    expected_roots = {
        row.doc_id: reference_root_from_proof(
            reference_leaf_hash(*row), expected[row.doc_id][3]
        )
        for row in tampered_df.collect()
    }
    result_df = manifest.verify(
        untidy(tampered_df.union(documents(spark, {9_001: "smuggled in"})))
    )
    assert collect_by_id(result_df, "folded_root", "verified") == {
        9_001: (None, False)
    } | {doc_id: (root, doc_id % 3 != 0) for doc_id, root in expected_roots.items()}


def test_single_leaf_is_root_and_write_rejects_overwrite(spark, tmp_path):
    corpus_df = documents(spark, {7: "né"})
    leaf = digest("1:7", "3:web", "2:en", "1:2", "3:né")
    assert Manifest.write(corpus_df, str(tmp_path)).verify(corpus_df).collect() == [
        (7, leaf, leaf, leaf, [], leaf, True)
    ]
    with pytest.raises(AnalysisException):
        Manifest.write(corpus_df, str(tmp_path))


def test_forged_manifest_fails_verification_against_published_root(spark, tmp_path):
    genuine_df, forged_df = (documents(spark, {7: text}) for text in ("né", "no"))
    published_root = digest("1:7", "3:web", "2:en", "1:2", "3:né")
    for name, corpus_df in {"genuine": genuine_df, "forged": forged_df}.items():
        result_df = Manifest.write(corpus_df, str(tmp_path / name)).verify(
            corpus_df, published_root
        )
        assert collect_by_id(result_df, "verified") == {7: name == "genuine"}


def test_detects_forged_duplicate_ids_and_missing_manifest_rows(spark, tmp_path):
    def copy_manifest_without_rows(table_name, drop_condition):
        """Return a corrupted copy of the manifest, with rows matching ``drop_condition`` removed from one table."""
        for table_dir in (tmp_path / "whole").iterdir():
            table = pq.read_table(
                table_dir,
                filters=~drop_condition if table_dir.name == table_name else None,
            )
            pq.write_to_dataset(table, tmp_path / table_name / table_dir.name)
        return Manifest(spark, str(tmp_path / table_name))

    corpus_df = documents(spark, [f"text {i}" for i in range(18)])
    manifest = Manifest.write(corpus_df, str(tmp_path / "whole"))
    forged_df = documents(spark, [f"{'az'[i % 2]} forged" for i in range(8)])
    result_df = copy_manifest_without_rows(
        "leaves-01", pc.field("position") == 1
    ).verify(corpus_df.union(forged_df), manifest.root)
    assert collect_by_id(result_df, "verified") == {i: 8 <= i < 16 for i in range(18)}
    assert manifest.is_whole()
    assert not copy_manifest_without_rows("leaves", pc.field("doc_id") > 15).is_whole(
        manifest.root
    )


def test_amended_manifest_matches_full_rebuild(spark, tmp_path):
    old_rows = {
        i: (i, f"text {i}", "en", ["web", None, "gone"][i % 3], 1) for i in range(12)
    }
    upserts = {
        0: (0, None, "en", "web", 1),
        1: (1, "text 1", "en", "moved", 1),
        -5: (-5, "", None, None, None),
    }
    removed_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in (0, 2, 2, 5, 8, 11, 99, None)], "doc_id BIGINT"
    )
    original = Manifest.write(
        create_local_dataframe(spark, list(old_rows.values()), DOCUMENTS_SCHEMA),
        str(tmp_path / "first"),
    )
    amended = original.amend(
        untidy(create_local_dataframe(spark, list(upserts.values()), DOCUMENTS_SCHEMA)),
        str(tmp_path / "second"),
        removed_df,
    )
    new_rows = {
        doc_id: row for doc_id, row in old_rows.items() if row[3] != "gone"
    } | upserts
    assert collect_by_id(
        amended.proofs(), "leaf", "subroot", "root", "proof"
    ) == reference_manifest(new_rows.values())


def test_reports_changes_between_releases_and_missing_documents(spark, tmp_path):
    old_rows = {
        i: (i, f"text {i}", "en", ["same", "web", None, "gone"][i % 4], 1)
        for i in range(40)
    }
    new_rows = {
        doc_id: row
        for doc_id, row in old_rows.items()
        if row[3] != "gone" and doc_id != 5
    } | {
        1: (1, None, "en", "web", 1),
        2: (2, "text 2", "en", "", 1),
        40: (40, "", None, "fresh", None),
    }
    releases = [
        create_local_dataframe(spark, list(rows.values()), DOCUMENTS_SCHEMA)
        for rows in (old_rows, new_rows, {})
    ]
    old_manifest, new_manifest, empty_manifest = (
        Manifest.write(df, str(tmp_path / str(i))) for i, df in enumerate(releases)
    )
    removed = dict.fromkeys(old_rows.keys() - new_rows.keys(), "removed")
    assert collect_by_id(
        new_manifest.changes_since(old_manifest), "change"
    ) == removed | {1: "altered", 2: "altered", 40: "added"}
    assert collect_by_id(
        old_manifest.changes_since(empty_manifest), "change"
    ) == dict.fromkeys(old_rows, "added")
    assert old_manifest.changes_since(old_manifest).isEmpty()
    assert sorted(
        row.doc_id for row in old_manifest.missing(untidy(releases[1])).collect()
    ) == sorted(removed)


def test_empty_table(spark, tmp_path):
    manifest = Manifest.write(documents(spark, []), str(tmp_path))
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert collect_by_id(manifest.verify(documents(spark, ["new"])), "verified") == {
        0: False
    }
