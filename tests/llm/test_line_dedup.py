"""Deleted lines equal those that a plain scan for repeated runs finds."""

import random

from rarewatch.llm.line_dedup import dedup_lines


def brute(texts, run_lines, line_chars):
    """Texts without later copies, by remembering every run in document order."""
    seen, out = {}, []
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    gone = [set() for _ in texts]
    for size in range(1, run_lines + 1):
        for d, own in enumerate(lines):
            for at in range(len(own) - size + 1):
                run = tuple(own[at:at + size])
                if (size, run) in seen and (size == run_lines or sum(map(len, run)) >= line_chars):
                    gone[d].update(range(at, at + size))
                seen.setdefault((size, run), (d, at))
    for d, text in enumerate(texts):
        at, kept = -1, []
        for line in (text or "").split("\n"):
            at += bool(line.strip())
            if not line.strip() or at not in gone[d]:
                kept.append(line)
        out.append((None if text is None else "\n".join(kept), len(gone[d])))
    return out


def test_equals_plain_scan(documents, odd_texts):
    rng = random.Random(4)
    line = lambda: rng.choice(["a", "b", "c", "", "  ", "a long line that is a paragraph of its own"])
    texts = [*odd_texts, *("\n".join(line() for _ in range(rng.randrange(14))) for _ in range(60)), "a\n" * 50]
    rows = dedup_lines(documents(texts), run_lines=4, line_chars=20).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == dict(enumerate(brute(texts, 4, 20)))
    assert rows[0].score == "extra"


def test_short_lines_of_short_runs_go_together(documents):
    pair, three = "twenty-one characters\nand nineteen of them", "fifteen letters\nanother fifteen\nand ten too"
    rows = dedup_lines(documents([pair, three, f"new\n{pair}", f"{three}\nnew", "and ten too\nfifteen letters"])).collect()
    assert [r.text for r in sorted(rows)] == [pair, three, "new", "new", "and ten too\nfifteen letters"]


def test_repeated_and_null_ids(documents):
    copy = "one line that has enough characters to count\nand another line that has enough characters too"
    docs = documents([copy, copy, copy, "x", copy, f"of its own\n{copy}"], [1, 1, 2, None, None, 1])
    rows = sorted(((r.doc_id or 0, r.removed_lines, r.text) for r in dedup_lines(docs).collect()))
    assert rows == [(0, 0, "x"), (0, 2, ""), (1, 0, copy), (1, 2, ""), (1, 2, "of its own"), (2, 2, "")]
    assert dedup_lines(docs.limit(0)).count() == 0
