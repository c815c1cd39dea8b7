import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ordinal.llm.manifest import (
    Manifest,
    build_manifest,
    extend_manifest,
    leaf_digest,
    verify_proofs,
)
from ordinal.llm.postorder import TreeLayout
from tests.event_log import EventLog
from tests.llm.support import (
    make_documents_df,
    hex_digest,
    long_text,
    make_edge_case_rows,
    reference_manifest,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

SMALL_BLOCK_LAYOUT = TreeLayout(arity=2, block_levels=2)


def traverse_postorder(leaves, arity, level, index=0):
    """Recursively list the (level, index, digest) of each node in a subtree, in post-order."""
    if level == 0:
        return [(0, index, leaves[index])]
    children = [
        n
        for n in range(index * arity, (index + 1) * arity)
        if n * arity ** (level - 1) < len(leaves)
    ]
    subtrees = [
        traverse_postorder(leaves, arity, level - 1, child) for child in children
    ]
    return [
        *sum(subtrees, []),
        (level, index, hex_digest(*(subtree[-1][2] for subtree in subtrees))),
    ]


def collect_proof_rows(proofs):
    rows = (
        (row.doc_id, row.leaf, row.subroot, row.root, [*map(tuple, row.proof)])
        for row in proofs.collect()
    )
    return sorted(rows, key=repr)


def expected_proof_rows(docs, arity):
    return sorted(
        (
            (doc.doc_id, *rest)
            for doc, *rest in reference_manifest(docs.collect(), arity)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose shard sizes cover every tier and both sides of a block boundary. Shard keys sort by bytes."""
    sizes = {"": 1, "Z": 2, "a": 4, "b": 5, "～": 16, "\U0001f642": 37}
    rows = [
        (100 * k + n, f"Text {n}", lang, "web")
        for k, lang in enumerate(sizes)
        for n in range(sizes[lang])
    ]
    return make_documents_df(spark, rows + make_edge_case_rows())


@pytest.fixture(scope="module")
def manifest(docs):
    return build_manifest(
        with_clashing_columns(docs, "shard", "digest", "entry"),
        layout=SMALL_BLOCK_LAYOUT,
    )


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_positions_and_append_order_match_recursive_postorder(arity):
    layout = TreeLayout(arity)
    for n in [*range(1, 70), 511, 512, 513]:
        leaves = [hex_digest(str(k)) for k in range(n)]
        nodes = traverse_postorder(leaves, arity, layout.height(n))
        assert list(layout.append(leaves, 0, range(layout.height(n)))) == nodes
        levels, indices, _ = map(np.array, zip(*nodes))
        assert layout.position(n, levels, indices).tolist() == list(range(len(nodes)))


def test_proofs_match_reference_merkle_tree(docs, manifest):
    assert manifest.n_tiers == 3 and manifest.n_top_tiers == 2
    assert collect_proof_rows(manifest.proofs()) == expected_proof_rows(docs, 2)


def test_shard_log_is_contiguous_and_in_postorder(manifest):
    log = manifest.shard_log.where("n_leaves = 37").orderBy("position").collect()
    nodes = traverse_postorder([row.digest for row in log if row.level == 0], 2, 6)
    assert [(row.position, row.digest) for row in log] == [
        (n, node[2]) for n, node in enumerate(nodes)
    ]


def test_stored_manifest_verifies_selected_rows_and_rejects_tampered_rows(
    spark, docs, manifest, tmp_path
):
    manifest.write(str(tmp_path))
    proofs = Manifest.read(spark, str(tmp_path)).proofs("doc_id IN (0, 304, 520, 536)")
    # Deliberately corrupt two rows so that their proofs fail.
    tampered_df = docs.withColumn("text", expr("if(doc_id = 520, lower(text), text)"))
    tampered_df = tampered_df.withColumn("source", expr("if(doc_id = 0, NULL, source)"))
    result_df = verify_proofs(proofs.join(tampered_df, "doc_id"), leaf_digest()).select(
        "doc_id", "verified"
    )
    assert dict(result_df.collect()) == {0: False, 304: True, 520: False, 536: True}


def test_default_layout_matches_reference_on_full_table(spark, dataset, scalable_plans):
    docs = spark.read.parquet(f"{dataset}/documents.parquet").withColumn(
        "lang", expr("if(doc_id < 900, 'x', lang)")
    )
    assert collect_proof_rows(build_manifest(docs).proofs()) == expected_proof_rows(
        docs, 8
    )


def test_root_equals_leaf_for_single_long_document(spark):
    docs = (
        make_documents_df(spark, [(1, long_text())])
        .withColumn("root", lit("replaced"))
        .withColumn("a.b", lit(5))
    )
    (row,) = verify_proofs(
        build_manifest(docs, keep=["root", "a.b"]).proofs()
    ).collect()
    assert row.leaf == row.subroot == row.root == expected_proof_rows(docs, 8)[0][1]
    assert row.verified and row.proof == [] and row["a.b"] == 5


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(make_documents_df(spark, []))
    assert manifest.root is None and manifest.proofs().collect() == []


def assert_same_manifest(extended, rebuilt):
    assert (extended.root, extended.n_tiers) == (rebuilt.root, rebuilt.n_tiers)
    assert_rows_equal(extended.shard_log, rebuilt.shard_log.collect())


def test_extend_matches_full_rebuild_across_shard_sizes(
    spark, scalable_plans, tmp_path
):
    old_rows = make_edge_case_rows()[::2]
    new_rows = make_edge_case_rows()
    for n_old in (0, 1, 3, 4, 5, 16, 17, 20, 37):
        # Cases: no new rows, appended rows, and IDs that precede, interleave with or duplicate existing IDs.
        for case, ids in enumerate(
            [[], [100], range(100, 130), [-1], [n_old, 101], [2 * n_old - 2], [None]]
        ):
            old_rows += [
                (2 * n, f"Old {n}", f"{n_old} {case}", "web") for n in range(n_old)
            ]
            new_rows += [(n, f"New {n}", f"{n_old} {case}", "web") for n in ids]
    build_manifest(make_documents_df(spark, old_rows), layout=SMALL_BLOCK_LAYOUT).write(
        str(tmp_path)
    )
    extended = extend_manifest(
        Manifest.read(spark, str(tmp_path)), make_documents_df(spark, new_rows)
    )
    combined_df = make_documents_df(spark, old_rows + new_rows)
    assert_same_manifest(
        extended, build_manifest(combined_df, layout=SMALL_BLOCK_LAYOUT)
    )
    assert collect_proof_rows(extended.proofs()) == expected_proof_rows(combined_df, 2)


def test_extend_handles_empty_manifest_and_empty_batch(spark, docs, manifest):
    empty_df = make_documents_df(spark, [])
    extended = extend_manifest(
        build_manifest(empty_df, layout=SMALL_BLOCK_LAYOUT), docs
    )
    assert_same_manifest(extend_manifest(extended, empty_df), manifest)


def test_append_shuffles_only_right_edge_of_tree(spark):
    docs = spark.range(50_100).selectExpr("id AS doc_id", "'en' AS lang")
    base_manifest = build_manifest(docs.where("doc_id < 50000"), ["doc_id"])
    log = EventLog(spark)
    extended = extend_manifest(base_manifest, docs.where("doc_id >= 50000"), ["doc_id"])
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 2_000
    assert extended.root == build_manifest(docs, ["doc_id"]).root
