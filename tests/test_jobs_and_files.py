"""Text folders, key/value files and the batch jobs, on folders written by the tests."""

from __future__ import annotations

import os

import pytest

from textcite.plans import jobs


def write_files(root: str, files: dict[str, bytes]) -> str:
    for rel, data in files.items():
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(data)
    return root


def part_lines(folder: str) -> list[list[str]]:
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    out = []
    for name in parts:
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            out.append([line for line in handle.read().split("\n") if line])
    return out


# made-up citation edges with a header, a repeated edge, a self-citation, a line
# without a tab and one with a third field
CITES = b"CITING\tCITED\n1\t10\n2\t10\n2\t10\n10\t10\n1\t9\n3\t9\n4\t09\n5\n7\t7\tx\n"


def test_citation_job_files(spark, scratch_dir):
    src = write_files(os.path.join(scratch_dir, "cites"), {"c/part-0": CITES, "c/_tmp": b"1\t99\n"})
    out = os.path.join(scratch_dir, "out")
    top = jobs.citation_job(spark, src, out, n=3)
    assert sorted(tuple(r) for r in top.collect()) == [("", 1), ("10", 4), ("9", 2)]
    counts = [line.split("\t") for lines in part_lines(out) for line in lines]
    assert [c[0] for c in counts] == sorted(c[0] for c in counts)
    assert dict((c[0], c[1]) for c in counts if len(c) == 2)["10"] == "4"
    # the id that holds a tab keeps it, and does not break the ranking
    assert ["7\tx", "1"] in [[c[0] + "\t" + c[1], c[2]] for c in counts if len(c) == 3]
    [top_lines] = part_lines(os.path.join(out, "topN"))
    assert top_lines == ["\t1", "9\t2", "10\t4"]
    with pytest.raises(Exception):
        jobs.citation_job(spark, src, out, n=3)


# what runs stopped at different points leave behind, made up here: nothing, hidden task
# output, some part files, part files and the staging folder of an interrupted resume
STOPPED = [
    {},
    {"_temporary/0/task_0/part-00000-stale": b"stale\t5\n"},
    {"_temporary/0/task_0/part-00001-stale": b"stale\t5\n", "part-00000-stale": b"stale\t5\n"},
    {"_attempt-1/part-00001-stale": b"stale\t5\n", "_attempt-1/_SUCCESS": b"", "part-00000-stale": b"stale\t5\n"},
]


@pytest.mark.parametrize("left", STOPPED)
def test_resume_ends_like_a_clean_run(spark, scratch_dir, left):
    src = write_files(os.path.join(scratch_dir, "cites"), {"part-0": CITES})
    clean = os.path.join(scratch_dir, "clean")
    jobs.citation_job(spark, src, clean, n=3)
    resumed = write_files(os.path.join(scratch_dir, "resumed"), left)
    top = jobs.citation_job(spark, src, resumed, n=3, resume=True)
    assert part_lines(os.path.join(resumed, "topN")) == part_lines(os.path.join(clean, "topN"))
    assert sorted(sum(part_lines(resumed), [])) == sorted(sum(part_lines(clean), []))
    assert os.path.exists(os.path.join(resumed, "_SUCCESS"))
    assert len(top.collect()) == 3
    kept = [name for _, _, names in os.walk(resumed) for name in names if name.endswith("stale")]
    assert len(kept) == sum(name.endswith("stale") for name in left)
    # a second resume finds both folders committed and writes nothing
    before = [sorted(os.listdir(folder)) for folder in (resumed, os.path.join(resumed, "topN"))]
    jobs.citation_job(spark, src, resumed, n=3, resume=True)
    assert [sorted(os.listdir(folder)) for folder in (resumed, os.path.join(resumed, "topN"))] == before


def test_resume_finishes_a_partial_top_list(spark, scratch_dir):
    src = write_files(os.path.join(scratch_dir, "cites"), {"part-0": CITES})
    out = os.path.join(scratch_dir, "out")
    jobs.citation_job(spark, src, out, n=3)
    half = os.path.join(scratch_dir, "half")
    counts = {name: open(os.path.join(out, name), "rb").read() for name in os.listdir(out) if name.startswith(("part-", "_SUCCESS"))}
    write_files(half, counts | {"topN/part-00000-stale": b"stale\t5\n"})
    jobs.citation_job(spark, src, half, n=3, resume=True)
    assert part_lines(os.path.join(half, "topN")) == part_lines(os.path.join(out, "topN"))
    assert part_lines(half) == part_lines(out)


def test_resume_refuses_a_folder_of_other_files(spark, scratch_dir):
    src = write_files(os.path.join(scratch_dir, "cites"), {"part-0": CITES})
    other = write_files(os.path.join(scratch_dir, "other"), {"notes.txt": b"keep"})
    with pytest.raises(RuntimeError, match="no job wrote"):
        jobs.citation_job(spark, src, other, n=3, resume=True)
    assert os.listdir(other) == ["notes.txt"]


def test_trigram_job(spark, scratch_dir):
    src = write_files(os.path.join(scratch_dir, "papers"), {"p": b"d1\tA b c. A b:c\nd2\ttoo short\nno tab\nd3\tx\ty z\n"})
    out = os.path.join(scratch_dir, "out")
    jobs.trigram_job(spark, src, out, n=2)
    assert sum(part_lines(out), []) == ["a b c\t2", "b c a\t1", "c a b\t1", "x y z\t1"]
    assert part_lines(os.path.join(out, "topN")) == [["b c a\t1", "a b c\t2"]]


def test_word_count_job_and_totals(spark, scratch_dir):
    src = write_files(os.path.join(scratch_dir, "corpus"), {"t.txt": b"The cat, the DOG.\ndon't (cat)|<dog>\n\n\"cat\"\ta:b\n"})
    out = os.path.join(scratch_dir, "out")
    assert jobs.word_count_job(spark, src, out) == {"total_words": 10}
    assert sum(part_lines(out), []) == [
        '"cat"\t1', "a:b\t1", "cat\t2", "dog\t1", "dog.\t1", "don\t1", "t\t1", "the\t2"
    ]
    empty = write_files(os.path.join(scratch_dir, "empty"), {"e.txt": b"\n \n"})
    totals = jobs.word_count_sharded_job(spark, empty, os.path.join(scratch_dir, "out2"), 2)
    assert totals == {"total_words": 0, "unique_words": 0}


def test_top_n_job(spark, scratch_dir):
    # made-up count files; the second one holds a deliberately malformed count
    good = write_files(os.path.join(scratch_dir, "good"), {"c": b"a\t5\nb\t4\nb\t4\nc\t+7\nd\t007\n"})
    out = os.path.join(scratch_dir, "out")
    jobs.top_n_job(spark, good, out, 2)
    assert part_lines(out) == [["c\t7", "b\t8"]]
    bad = write_files(os.path.join(scratch_dir, "bad"), {"c": b"a\t5\nb\t 4\n"})
    with pytest.raises(Exception, match="strict"):
        jobs.top_n_job(spark, bad, os.path.join(scratch_dir, "out-bad"), 2)
    assert not os.path.exists(os.path.join(scratch_dir, "out-bad"))
    with pytest.raises(ValueError):
        jobs.top_n_job(spark, good, os.path.join(scratch_dir, "out-zero"), 0)


def test_title_join_job(spark, scratch_dir):
    t = write_files(os.path.join(scratch_dir, "t"), {"t": b"Alpha\t1\nBeta\t2\nGamma\t4\nGamma\t4\nDelta\t6\nDelta2\t6\nEps\t7\n"})
    c = write_files(os.path.join(scratch_dir, "c"), {"c": b"1\t12\n3\t5\n5\t8\n5\t8\n6\t2\n7\tn/a\n"})
    out = os.path.join(scratch_dir, "out")
    jobs.title_join_job(spark, t, c, out)
    assert sorted(sum(part_lines(out), [])) == sorted(["Alpha[1]\t12", "Eps[7]\tn/a", "Gamma[4]\t", "\t8"])


def test_validate_counts_job_quarantines_bad_lines(spark, scratch_dir):
    # made-up count lines, several deliberately malformed
    src = write_files(os.path.join(scratch_dir, "counts"), {"c": b"a\t5\nb\t 4\nc\t+7\nd\t5.0\ne\tx\t3\nf\t007\n"})
    quarantine = os.path.join(scratch_dir, "quarantine")
    parsed = jobs.validate_counts_job(spark, src, quarantine)
    got = sorted((r.item, r.freq, r.valid) for r in parsed.collect())
    assert got == [("a", 5, True), ("b", None, False), ("c", 7, True), ("d", None, False), ("e", None, False), ("f", 7, True)]
    assert sorted(sum(part_lines(quarantine), [])) == ["b\t 4", "d\t5.0", "e\tx\t3"]


def test_clean_top_n_job_sets_bad_lines_aside(spark, scratch_dir):
    # made-up counts, two of them deliberately malformed
    src = write_files(os.path.join(scratch_dir, "in"), {"c": b"a\t5\nb\t4\nb\t4\nc\t1.5\nno count\n"})
    clean, bad, top = (os.path.join(scratch_dir, name) for name in ("clean", "bad", "top"))
    jobs.clean_top_n_job(spark, src, clean, bad, top, 1)
    assert sorted(sum(part_lines(clean), [])) == ["a\t5", "b\t4", "b\t4"]
    assert sorted(sum(part_lines(bad), [])) == ["c\t1.5", "no count"]
    assert sum(part_lines(top), []) == ["b\t8"]
    with pytest.raises(FileExistsError):
        jobs.clean_top_n_job(spark, src, os.path.join(scratch_dir, "new"), bad, os.path.join(scratch_dir, "top2"))
    assert not os.path.exists(os.path.join(scratch_dir, "new"))
