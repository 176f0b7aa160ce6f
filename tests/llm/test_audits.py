"""Filter overlaps, manifests and formatted conversations against plain versions."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import documents, texts, words_of
from textcite.llm import chat_format, filter_audit, merkle_manifest


def plain_audit(rows: list[tuple[str, str, set[str]]], filters: str) -> set[tuple]:
    """``rows``: part, failed filters, marks.  Each order is applied to the rows one by one."""
    out, shapley = [], {}
    for part in {part for part, _, _ in rows}:
        own = [(fails, marks) for p, fails, marks in rows if p == part]
        for order in map("".join, permutations(filters)):
            left = own
            for step, f in enumerate(order, 1):
                gone = [marks for fails, marks in left if f in fails]
                left = [row for row in left if f not in row[0]]
                failing = [fails for fails, _ in own if f in fails]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                lost = [sum(mark in marks for marks in gone) for mark in ("good", "toxic")]
                out.append((part, order, step, len(left), len(gone), len(failing) - len(gone), failing.count(f), *lost))
    return {(*row, shapley[row[0], row[1][row[2] - 1]]) for row in out}


def found_audit(judged, filters: tuple[str, ...]) -> set[tuple]:
    names = "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    rows = filter_audit.audit_filters(judged, filters).select(*names).collect()
    found = set(map(tuple, rows))
    assert len(found) == len(rows)
    return found


def test_orders_match_filters_applied_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 5)
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), "".join(f for f in "ABCD" if rng.random() < 0.3), {m for m in ("good", "toxic") if rng.random() < 0.4}) for _ in range(700)]
    rows += [("clean", "", {"good"}), ("", "ABCD", set())]
    flags = [(part, *(f in fails for f in "ABCD"), "good" in marks, "toxic" in marks, 1) for part, fails, marks in rows]
    judged = spark.createDataFrame(flags, "part string, A boolean, B boolean, C boolean, D boolean, good boolean, toxic boolean, docs int")
    assert found_audit(judged, tuple("ABCD")) == plain_audit(rows, "ABCD")
    assert found_audit(judged.limit(0), tuple("ABCD")) == set()


def test_galloping_finds_every_place(monkeypatch):
    monkeypatch.setattr(filter_audit, "BLOCK", 4)
    rng = np.random.default_rng(1)
    for n, m in [(0, 5), (5, 0), (1, 1), (3, 200), (200, 3), (500, 400)]:
        ids, sought = (np.unique(rng.integers(0, 1000, size)) for size in (n, m))
        assert (filter_audit.gallop(ids, sought) == np.searchsorted(ids, sought)).all()


def test_text_filters_match_plain_rules(spark):
    values = [*texts(), "CAPITALS here", "word | word", "a " * 250, "a " * 250]
    docs = documents(spark, values).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
    docs = docs.union(docs.where("doc_id = 2")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (2, 0, 1), (None, 1, 1), (4, 1, None)], "doc_id long, quality int, toxic int")
    rows = []
    for i, text in [*enumerate(values), (2, values[2]), (None, values[3])]:
        words, whole = words_of(text), text or ""
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * sum("A" <= c <= "Z" for c in whole) > 3 * len(whole)) + "D" * any(c in "#$%&*|" for c in whole)
        fails += "E" * (i is not None and any((other or "") == whole for other in values[:i]))
        # the row without an id is a copy of row 3
        rows.append(("en" if (3 if i is None else i) % 3 else "", fails, {m for m, ids in (("good", (1, 4)), ("toxic", (1, 2))) if i in ids}))
    assert found_audit(filter_audit.judge_texts(docs, labels), filter_audit.FILTERS) == plain_audit(rows, "ABCDE")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree over ``nodes``, and the siblings on the way up from each."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for path, place in zip(paths, at):
            path += [node for k, node in enumerate(runs[place // 2]) if k != place % 2]
        nodes, at = [digest(*run) for run in runs], [place // 2 for place in at]
    return nodes[0], paths


def test_row_digests(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string").select(merkle_manifest.row_digest(*map(F.col, "abc"))).first()
    assert row[0] == digest("1:7-3:é:")


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "en": 1}, {"de": 37, None: 5, "é": 1, "en": 16, "z": 4}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(None if part == "de" and i < 2 else i // 2, part, digest(str(part), str(i)), i % 5 == 1) for part, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(i, part, leaf, digest("other") if wrong else leaf, 0) for i, part, leaf, wrong in rows], "doc_id long, part string, leaf string, offered string, tree int")
    by_part = [sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for _, own in groupby(sorted(rows, key=lambda r: (r[1] or "").encode()), key=lambda r: r[1])]
    trees = [plain_tree([leaf for _, _, leaf, _ in own]) for own in by_part]
    root, over = plain_tree([top for top, _ in trees])
    expected = {
        leaf: (i, top, root, digest(*path, *above), not wrong)
        for own, (top, paths), above in zip(by_part, trees, over)
        for (i, _, leaf, wrong), path in zip(own, paths)
    }
    found = merkle_manifest.prove_rows(table, levels=2).collect()
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected
    assert len(found) == len(rows)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_no_rows_give_an_empty_manifest(spark):
    rows = spark.createDataFrame([], "doc_id long, part string, leaf string, offered string")
    assert merkle_manifest.prove_rows(rows).count() == 0


def test_a_resumed_state_gives_the_tree_with_the_other_leaf():
    leaves = [digest(str(i)).encode() for i in range(13)]
    block = merkle_manifest.Block(leaves)
    for at in range(13):
        changed = [*leaves[:at], b"other", *leaves[at + 1 :]]
        assert block.fold(at, b"other") == merkle_manifest.Block(changed).nodes[-1][0]


def test_conversations_come_back_as_they_were(spark):
    rng = random.Random(6)
    pieces = [*chat_format.CONTROLS, "\\", "<", "[", "s>", "/INST]", "|im_end|>", "\n", " ", "é", "$0", "ok"]
    made_up = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    rows = [(i // 8, i % 8, rng.choice(["user", "assistant", "system", "<s>", None]), text, "x") for i, text in enumerate(made_up)]
    # odd rows: null texts, turns and ids, the same turn twice, one long text
    rows += [(90, 1, "user", None, ""), (90, None, "assistant", "first", ""), (91, 0, "user", "a", ""), (91, 0, "user", "a", ""), (None, 0, "assistant", "b " * 50_000, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    written = chat_format.format_conversations(table.repartition(5))
    segments = F.col("segments")
    text = chat_format.joined(segments).alias("text")
    found = written.select("conv_id", text, chat_format.learnt_text(segments).alias("learnt"))
    found = {r.conv_id: r for r in found.select("*", chat_format.read_turns(F.col("text")).alias("turns")).collect()}
    assert len(found) == len({row[0] for row in rows})
    for conv_id, row in found.items():
        own = sorted(((turn is not None, turn or 0, role or "", text or "") for i, turn, role, text, _ in rows if i == conv_id))
        turns = [(role, text) for _, _, role, text in own]
        assert [tuple(t) for t in row.turns] == turns
        assert row.learnt == "".join(text for role, text in turns if role == "assistant")
        merged = len(list(groupby(turns, key=lambda t: t[0])))
        assert (row.text.count(chat_format.START), row.text.count(chat_format.END)) == (merged, merged)
        assert row.text.count(chat_format.NEXT) == len(turns)
        assert not any(control in row.text for control in chat_format.CONTROLS[3:])
    assert chat_format.format_conversations(table.limit(0)).count() == 0
