"""Repeated passages against a search over all runs of lines.  The texts are made up for the test."""

import random

from shoptrail.llm import line_dedup
from tests.llm.test_corpus import documents, prose


def plain_removal(texts):
    """Lines that lie in a run of 40 words or more which stands at an earlier place."""
    seen, gone = set(), {}
    for i, text in sorted(texts):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone[i] = set()
        for first in range(len(full)):
            run, words, found = (), 0, []
            for last in range(first, len(full)):
                run += (lines[full[last]].strip(),)
                words += len(run[-1].split())
                if words >= 40:
                    if run in seen:
                        gone[i] |= set(range(full[first], full[last] + 1))
                    found.append(run)
            seen.update(found)
    return gone


def test_exactly_the_repeated_runs_go(spark):
    rng = random.Random(12)
    pool = [prose(k, rng.choice([2, 7, 15, 22, 45])) for k in range(40)]
    texts = []
    for i in range(150):
        lines = [rng.choice(["", "  ", prose(1000 * i + k, rng.randint(1, 30))]) for k in range(rng.randint(0, 6))]
        for _ in range(rng.randint(0, 3)):
            start, at = rng.randint(0, 36), rng.randint(0, len(lines))
            lines[at:at] = pool[start:start + rng.randint(1, 5)]
        texts.append((i, "\n".join(lines)))
    want = plain_removal(texts)
    assert sum(map(len, want.values())) > 100
    got = {r.doc_id: r for r in line_dedup.remove_repeated_runs(documents(spark, texts)).collect()}
    for i, text in texts:
        assert got[i].n_removed == len(want[i]), i
        assert got[i].text == "\n".join(line for k, line in enumerate(text.split("\n")) if k not in want[i])


def test_blank_lines_are_no_passage(spark):
    texts = [(1, "a\n" + "\n" * 60 + "b"), (2, "c\n" + " \n" * 60 + "d")]
    assert {r.n_removed for r in line_dedup.remove_repeated_runs(documents(spark, texts)).collect()} == {0}
