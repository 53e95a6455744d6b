"""Quality counts against plain Python, and verdicts on hosts made up here."""

from __future__ import annotations

import re

import numpy as np

from tillroll.llm import host_quality

DOCS = "doc_id long, text string, source string, docs string, rule int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {w: windows.count(w) for w in set(windows)}
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "x y z\r\nx y z\n\n x y z\n", "é😀 # <b> | 100% é😀 # <b>", "x\x1cy\x85z  a"]
    texts += ["\n".join(" ".join(rng.choice(list("abcdefg"), rng.integers(0, 9))) for _ in range(12)) for _ in range(30)]
    texts += [" ".join(f"w{i % 4001}" for i in range(9000)), "long" * 100_000]
    rows = [(i, t, "h", "x", 1) for i, t in enumerate(texts)]
    found = host_quality.text_counts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(texts)
    for r in found:
        if r.doc_id != len(texts) - 2:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_text_lines, r.n_dup_lines, r.n_repeat_words) == counts_of(texts[r.doc_id]), texts[r.doc_id]
        else:
            assert (r.n_words, r.n_repeat_words) == (9000, 9000)


def test_bad_hosts_lose_all_documents_and_small_ones_are_not_judged_rashly(spark):
    good = " ".join(f"word{i}" for i in range(60))
    noisy = good + " #" * 20
    hosts = {"fine": [good] * 300, "noisy": [noisy] * 80 + [good] * 20, "one": [noisy], None: [noisy, good], **{f"s{i}": [good] * 10 for i in range(30)}}
    rows = [(i, text, host) for host, texts in hosts.items() for i, text in enumerate([*texts, "too short", None])]
    found = host_quality.judge_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)).collect()
    assert len(found) == len(rows)
    kept = {(r.source, r.n_symbols > 0): r.kept for r in found if r.n_words >= 50}
    assert kept == {("fine", False): True, ("noisy", True): False, ("noisy", False): False, ("one", True): True, (None, True): True, (None, False): True, **{(f"s{i}", False): True for i in range(30)}}
    assert all(r.base_failed and not r.kept for r in found if r.n_words < 50)
    assert {r.host_rule for r in found if r.source == "noisy"} == {"symbols"}


def test_rates_are_drawn_towards_all_hosts(spark):
    good, short = " ".join(f"word{i}" for i in range(60)), "short"
    rows = [(i, short if i % 10 < h else good, f"h{h}", "x", 1) for h in range(4) for i in range(100)] + [(1, short, "tiny", "x", 1)]
    rates = {r.source: r.rate for r in host_quality.host_rates(host_quality.text_counts(spark.createDataFrame(rows, DOCS))).where("rule = 'few words'").collect()}
    assert rates["h0"] > 0 and rates["h3"] < 0.35 and rates["h0"] < rates["h1"] < rates["h2"] < rates["h3"] < rates["tiny"] < 1
    assert host_quality.judge_documents(spark.createDataFrame([], DOCS)).isEmpty()
