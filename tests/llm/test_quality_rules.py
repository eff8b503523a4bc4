import re
from math import comb

import pytest

from telcoflow.llm.quality_rules import apply_rules, controlled_cutoffs, text_statistics
from tests.llm.corpus import documents, mixed_texts


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    spans = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for s in spans:
        seen[s] = seen.get(s, 0) + 1
    repeated = {i + k for i, s in enumerate(spans) if seen[s] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark):
    texts = mixed_texts() + ["a b c d e a b c d e a b c d e", "# $ | <a>\n# $ | <a>\nx"]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: tuple(r[c] for c in columns) for r in text_statistics(documents(spark, texts)).collect()}
    assert found == {i: plain_statistics(t) for i, t in enumerate(texts)}


def statistics(spark, rows):
    names = "n_words word_chars n_repeat_words n_lines n_dup_lines n_symbols n_upper n_bangs".split()
    return spark.createDataFrame([(i, s, 100, 1000, 0, 10, 0, n, 0, 0) for i, (s, n) in enumerate(rows)], "doc_id long, stratum string, " + ", ".join(f"{n} int" for n in names))


def test_cutoffs_are_the_strictest_that_the_exact_tail_allows(spark):
    """Made-up counts: 3000 good documents in 'a' of which 2 carry many symbols, and 50 in 'b'."""
    labelled = statistics(spark, [("a", 100 if i < 2 else 0) for i in range(3000)] + [("b", 0)] * 50)
    found = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(labelled, risk=0.02).collect()}

    def tail(k, n, p):
        return sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))

    assert tail(2, 3000, 0.004) <= 0.05 / 10 and tail(0, 50, 0.004) > 0.05 / 10
    assert found == {("a", r): 0.005 for r in ("symbols", "bangs", "upper", "repeats", "dup_lines")}
    strict = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(labelled, risk=0.01).collect()}
    assert tail(2, 3000, 0.002) > 0.005 >= tail(0, 3000, 0.002)
    assert strict[("a", "symbols")] == pytest.approx(0.1) and strict[("a", "bangs")] == 0.005


def test_small_strata_have_their_rules_tested_together(spark):
    """Made-up counts: 300 good documents a language, in 'b' two of them with many symbols."""
    labelled = statistics(spark, [(s, 110 if s == "b" and i < 2 else 0) for s in "abcd" for i in range(300)])
    found = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(labelled).collect()}
    assert 0.98**300 <= 0.05 / 4 < 0.98**300 + 300 * 0.02 * 0.98**299
    assert {found[s, r] for s in "acd" for r in ("symbols", "bangs", "upper", "repeats", "dup_lines")} == {0.005}
    assert {r: c for (s, r), c in found.items() if s == "b"} == {"symbols": 0.12, "bangs": 0.12}


def test_rules_apply_by_stratum(spark):
    rows = statistics(spark, [("a", 300), ("a", 100), ("b", 300)])
    cutoffs = spark.createDataFrame([("a", "symbols", 0.2)], "stratum string, rule string, cutoff double")
    assert {r.doc_id: r.failed_rules for r in apply_rules(rows, cutoffs).collect()} == {0: ["symbols"], 1: [], 2: []}


def test_no_labels_and_no_rows(spark):
    none = statistics(spark, [("a", 1)]).where("doc_id < 0")
    assert controlled_cutoffs(none).count() == 0
    assert text_statistics(documents(spark, ["x"]).where("doc_id < 0")).count() == 0
