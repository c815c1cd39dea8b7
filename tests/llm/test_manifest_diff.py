from collections import Counter

import pytest

from ordinal.llm.manifest import Manifest, build_manifest
from ordinal.llm.manifest_diff import diff_manifests
from ordinal.llm.postorder import TreeLayout
from tests.event_log import EventLog
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal

SMALL_BLOCK_LAYOUT = TreeLayout(arity=2, block_levels=3)


def reference_diff(before, after):
    before, after = Counter(before.collect()), Counter(after.collect())
    removed, added = (
        Counter(row.doc_id for row in rows.elements())
        for rows in (before - after, after - before)
    )
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "altered",
    }
    return [
        (key, change_types[key in removed, key in added], removed[key], added[key])
        for key in removed | added
    ]


def test_all_change_types_match_reference_diff(spark, tmp_path, scalable_plans):
    sizes = {
        "same": 20,
        "edited": 30,
        "shifted": 30,
        "lone": 1,
        "pair": 2,
        "gone": 3,
        None: 9,
    }
    rows = {
        100 * k + n: (f"Text {n}", lang, "web")
        for k, lang in enumerate(sizes, 1)
        for n in range(sizes[lang])
    }
    before = make_documents_df(
        spark, [(key, *row) for key, row in rows.items()] + make_edge_case_rows() * 2
    )
    rows = {key: row for key, row in rows.items() if key != 303 and row[1] != "gone"}
    rows |= {
        217: ("Other", "edited", "web"),
        400: (None, "lone", "web"),
        501: ("Text 1", "new", "web"),
    }
    rows |= {
        705: ("Text 5", None, None),
        299: ("", "edited", "web"),
        None: ("Nameless", "pair", "web"),
    }
    after = make_documents_df(
        spark, [(key, *row) for key, row in rows.items()] + make_edge_case_rows()
    )

    build_manifest(before, layout=SMALL_BLOCK_LAYOUT).write(str(tmp_path))
    old_manifest = Manifest.read(spark, str(tmp_path))
    new_manifest = build_manifest(after, keep=["lang"], layout=SMALL_BLOCK_LAYOUT)
    assert_rows_equal(
        diff_manifests(old_manifest, new_manifest), reference_diff(before, after)
    )
    assert_rows_equal(diff_manifests(new_manifest, new_manifest), [])
    empty_df = make_documents_df(spark, [])
    assert_rows_equal(
        diff_manifests(
            build_manifest(empty_df, layout=SMALL_BLOCK_LAYOUT), new_manifest
        ),
        reference_diff(empty_df, after),
    )
    with pytest.raises(ValueError, match="different layouts"):
        diff_manifests(build_manifest(empty_df), new_manifest)


def test_single_edit_compares_leaves_of_only_one_block(spark):
    n_rows, layout = 20_000, TreeLayout()
    versions = (
        spark.range(n_rows).selectExpr(
            "id AS doc_id", "'en' AS lang", f"string(id = {edited_id}) AS text"
        )
        for edited_id in (-1, 7_777)
    )
    before, after = (build_manifest(docs, ["doc_id", "text"]) for docs in versions)
    log = EventLog(spark)
    assert_rows_equal(diff_manifests(before, after), [(7_777, "altered", 1, 1)])
    n_compared = 2 * (n_rows * layout.arity / layout.block_size + layout.block_size)
    assert (
        log.total("Shuffle Write Metrics", "Shuffle Records Written") < 1.1 * n_compared
    )
