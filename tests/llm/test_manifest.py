"""Data set manifests against a plain recursive construction."""

from hashlib import sha256

import numpy as np
import pytest

from vantage.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, received string"


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row, text):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)])


def _tree(leaves):
    """Root of the leaves, and for each leaf its places and siblings up to the root."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i // 16 * 16
            path.append((i - start, "".join(level[start:i] + level[i + 1 : start + 16])))
        level, at = [_hash(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [4, 2])
def test_proofs_against_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "b": 16, "a": 17, "é": 300, **{f"s{i}": 1 for i in range(20)}}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            text = None if i % 5 == 0 else "" if i % 3 == 0 else f"Text é {i}"
            # Every fourth received copy is made up to differ from its document.
            rows.append((i * 31 % 5003, text, None if i % 2 else "en", source, i, "clash", text and text.upper() if i % 4 == 0 else text))
    rows += [rows[-1], (None, "no id", None, "b", None, "", "no id")]
    got = manifest.check_received(spark.createDataFrame(rows, SCHEMA).repartition(3), received={"text": "received"},
                                 block_levels=levels).collect()

    expected, subroots = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted([r for r in rows if r[3] == source], key=lambda r: (r[0] is None, r[0] or 0))
        subroot, paths = _tree([_leaf(r, r[1]) for r in mine])
        expected.append((mine, subroot, paths))
        subroots.append(subroot)
    root, tops = _tree(subroots)
    plain = [(r[0], _leaf(r, r[1]), subroot, root, path + top, _leaf(r, r[1]) == _leaf(r, r[6]))
             for (mine, subroot, paths), top in zip(expected, tops, strict=True) for r, path in zip(mine, paths, strict=True)]
    order = lambda r: (r[0] is None, r[0] or 0, str(r[4]))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path], r.verified) for r in got]
    assert sorted(found, key=order) == sorted(plain, key=order)
    assert all((r.folded_root == root) == r.verified for r in got) and not all(r.verified for r in got)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "only", "en", "a", 4, "", "")], SCHEMA)
    row = manifest.check_received(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.path == [] and row.verified
    assert manifest.check_received(docs.limit(0)).count() == 0


def test_addresses_cut_the_tree_at_half_its_height():
    assert manifest.address(2, 1, np.arange(16)).tolist() == list(range(1, 17))
    assert manifest.address(4, 2, np.arange(3)).tolist() == [17, 34, 51]
    assert manifest.address(4, 3, np.array([0, 15, 16])).tolist() == [18, 33, 35]
    for levels in range(1, 5):
        every = np.concatenate([manifest.level_addresses(levels, depth) for depth in range(levels)])
        assert sorted(every) == list(range(manifest.full_size(levels)))
