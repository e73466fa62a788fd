"""The filter audit against a run of every order of the filters, document by document."""

from itertools import permutations

import pytest

from recspark.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(250))
REPEATED = "one two three four five " * 60
ROWS = [  # id, text, lang, another column
    (1, LONG, "en", "x"), (2, LONG, "de", "x"), (2, LONG, "en", "x"), (3, "SHORT $", "en", "x"), (4, None, None, "x"),
    (5, "", "", "x"), (6, REPEATED, "en", "x"), (7, REPEATED + "#", "de", "x"), (None, LONG, "en", "x"),
    (None, "odd & rare", "en", "x"), (8, LONG.upper(), "en", "x"), (9, REPEATED, "en", "x")]
LABELS = [(1, 1, 0), (2, 1, None), (2, None, 1), (6, 0, 1), (9, 1, 1), (3, None, None), (99, 1, 1)]


def fails(row, rows):
    doc_id, text, _, _ = row
    text = text or ""
    words = text.split()
    place = (doc_id is None, doc_id or 0)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and (i is None, i or 0) < place for i, t, _, _ in rows)}


def brute_force(rows, labels):
    out = {}
    for part in {r[2] or "" for r in rows}:
        members = [(fails(r, rows), any(i == r[0] and q == 1 for i, q, _ in labels),
                    any(i == r[0] and t == 1 for i, _, t in labels)) for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if m[0][name]]
                left = [m for m in left if not m[0][name]]
                total[name] += len(removed)
                failing = [m for m in members if m[0][name]]
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed),
                    sum(sum(m[0].values()) == 1 for m in failing), sum(m[1] for m in removed), sum(m[2] for m in removed)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


@pytest.fixture
def tables(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, mask string")
    return docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_every_order_counts_like_a_run_of_the_filters(tables):
    found = filter_audit.audited(filter_audit.failures(*tables)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == brute_force(ROWS, LABELS)
    assert len(found) == 3 * 600


def test_counts_beyond_32_bits_keep_their_fields(spark):
    counts = spark.createDataFrame([("p", 1, 0, 0, 2**40), ("p", 3, 1, 1, 2**41), ("p", 0, 0, 0, 5)],
                                   "part string, mask int, good int, toxic int, n long")
    first, second = sorted(filter_audit.audited(counts, "AB").where("filter_order = 'AB'").collect(), key=lambda r: r.step)
    assert list(first)[3:] == [5, 3 * 2**40, 0, 2**40, 2**41, 2**41, 2**40 * 3 + 2**40]
    assert list(second)[3:] == [5, 0, 2**41, 0, 0, 0, 2**41]


def test_an_empty_table_has_an_empty_audit(tables):
    docs, labels = tables
    assert filter_audit.audited(filter_audit.failures(docs.limit(0), labels)).count() == 0
