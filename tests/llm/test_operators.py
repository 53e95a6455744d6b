"""Every operator against a brute-force version, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import bpe, lines, mixing, near_texts, near_vectors, quotes, top_k, toxicity, url_rules, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, bucket string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, short, empty, null and very long texts."""
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta", "gamma", "delta", "Épée", "zeta", "eta", "theta", "iota", "kappa"]
    base = [str(w) for w in rng.choice(words, 120)]
    texts = [" ".join(base)] * 3
    for k in range(12):
        edited = list(base)
        edited[7 * k % 120] = f"changed{k}"
        texts.append("\n".join([" ".join(edited[:60]), " ".join(edited[60:])]))
    texts += [" ".join(map(str, rng.choice(words, 90))) for _ in range(6)]
    texts += ["", "  \n\t ", "one two", "ONE two", "one two three", " ".join(f"w{i}" for i in range(30_000)), None]
    return [*enumerate(texts), (3, texts[3]), (None, texts[0])]


def documents(spark, texts=None):
    rows = [(i, t, "en", None if n % 5 == 4 else f"s{n % 5}", 0, "x") for n, (i, t) in enumerate(made_up_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, DOCS)


def components(ids, linked) -> dict:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_near_duplicates_match_all_pairs(spark):
    texts = {i: t for i, t in made_up_texts() if i is not None}
    sets = {}
    for i, t in texts.items():
        w = words_of(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, pairs)
    found = near_texts.near_duplicates(documents(spark)).collect()
    assert len(found) == len(made_up_texts())
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), expected[row.doc_id], expected[row.doc_id] == row.doc_id)
    left = near_texts.drop_near_duplicates(documents(spark)).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(i for i in expected if expected[i] == i)


def test_copies_of_one_text_meet_its_centre_only(spark, monkeypatch):
    """Edits of one text are often too far from each other, but not from it."""
    monkeypatch.setattr(near_texts, "BLOCK", 4)
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for _ in range(40):
        edited = list(base)
        for at in rng.choice(40, 5, replace=False):
            edited[5 * at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(edited))
    # The last two are near an edit, or near each other, and far from the text itself.
    chain = texts[0].split()
    chain[1::37] = ["y"] * len(chain[1::37])
    texts += [" ".join(base), " ".join(chain), " ".join(f"z{k}" for k in range(200)), " ".join(f"z{k}" for k in range(3, 203))]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) < len(texts) ** 2 / 4
    found = {r.doc_id: r.component_id for r in near_texts.near_duplicates(documents(spark, [*enumerate(texts)])).collect()}
    assert found == components(range(len(texts)), links)


def test_lines_match_a_count_of_holders(spark):
    shared = "This line is long enough to be counted as a repeat. "
    texts = [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\nshort\r\n") for i in range(6)]
    texts += [(10 + i, "A second long line that only four documents hold, exactly.") for i in range(4)] + [(20, None), (21, ""), (None, shared), (5, texts[5][1])]
    found = lines.drop_repeated_lines(documents(spark, texts)).collect()
    kept = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in found}
    assert len(found) == len(texts)
    for i in range(5):
        assert kept[i, f"own {i}\nshort\r\n"] == (4, 1)
    assert kept[5, texts[5][1]] == (4, 0)
    assert kept[10, texts[6][1]] == (1, 0) and kept[20, ""] == (1, 0) and kept[None, shared] == (1, 0)


@pytest.mark.parametrize("lot, most_bits", [(lines.LOT, lines.MAX_BITS), (3, 64)])
def test_lines_match_all_lines_of_all_texts(spark, monkeypatch, lot, most_bits):
    """Many repeats, also with filters so small that nearly every line is suspected."""
    monkeypatch.setattr(lines, "LOT", lot)
    if most_bits == 64:
        monkeypatch.setattr(lines, "_size", lambda entries: most_bits)
    rng = np.random.default_rng(11)
    pool = [f"{'Line' if k % 3 else 'LINE'} {k} " + "is made up for this test " * 2 for k in range(60)] + ["short", "", "É" * 40, "x" * 39]
    texts = [(i, "\n".join(" " * int(rng.integers(3)) + pool[int(rng.integers(len(pool)) ** 2 / len(pool))] for _ in range(rng.integers(1, 9)))) for i in range(150)]
    texts += [(200, "\n".join(pool) + "\n" + "w " * 200_000), (201, None), (202, pool[0].lower())]

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(lines.SPACE))

    holders = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        own = (text or "").split("\n")
        left = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert found[i] == ("\n".join(left), len(own), len(own) - len(left))


@pytest.mark.parametrize("passes", [1, 3])
def test_mix_comes_near_its_targets(spark, passes):
    texts = [(i, " ".join(["w"] * (1 + i % 17))) for i in range(400)] + [(7, "a b"), (None, "a"), (900, None), (901, "")]
    rows = mixing.mix_sources(documents(spark, texts), passes=passes).collect()
    again = mixing.mix_sources(documents(spark, texts).repartition(3), passes=passes).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again)) and len(rows) == len(texts)
    by = {}
    for r in rows:
        assert r.taken <= passes * r.size and (r.size == 0 or r.taken % r.size == 0)
        by.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert sum(t for t, *_ in by.values()) == pytest.approx(sum(r.size for r in rows))
    for target, size, taken in by.values():
        assert target <= passes * size and abs(taken - target) <= 17
    mixed = mixing.mixed_documents(documents(spark, texts), passes=passes)
    assert mixed.columns == documents(spark, texts).columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_targets_follow_the_weights(spark):
    # Made-up sources; the small one can't fill its share.
    sizes = {"A": 40, "b": 900, "ä": 700, None: 800}
    rows = [(i, " ".join(["w"] * 20), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n // 20))]
    docs = spark.createDataFrame([(i, t, "en", s, 0, "x") for i, t, s in rows], DOCS)
    weights, total, targets = dict(zip(sizes, (5, 2, 1, 5))), sum(sizes.values()), {}
    open_ = dict(weights)
    while True:
        left = total - sum(targets.values())
        shares = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s, share in shares.items() if share > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3 * sizes[s]
            del open_[s]
    targets |= shares
    assert targets["A"] == 120
    for r in mixing.mix_sources(docs).collect():
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 24))
    near = [b + rng.normal(size=24) * 0.02 for b in base[:4] for _ in range(9)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*base, *near, base[0], base[0] * 3])]
    return rows + [(100, None), (101, [0.0] * 24), (102, [None] * 24), (103, [float("nan")] * 24), (104, [1.0, 2.0]), (105, []), (None, rows[0][1])]


def test_vector_links_match_all_pairs(spark):
    rows = made_up_vectors()
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and i < 100}
    pairs = [(a, b) for a in usable for b in usable if a != b and usable[a] @ usable[b] >= 0.95]
    expected = components(usable, pairs)
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.vec_id in usable:
            assert (r.n_links, r.component_id) == (sum(a == r.vec_id for a, _ in pairs), expected[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)


def test_buckets_hold_close_vectors_and_few_others():
    rng = np.random.default_rng(6)
    one, side = rng.normal(size=(2, 300, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(1, keepdims=True) * one
    close = 0.95 * one + np.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    rows = pa.RecordBatch.from_pydict({"id": np.arange(600), "width": np.full(600, 64), "sketch": [v.tobytes() for v in [*one, *close]]})
    held = {}
    for batch in near_vectors._entries([rows]):
        for bucket, i in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault(bucket, set()).add(i)
    pairs = {(a, b) for ids in held.values() for a in ids for b in ids if a < b}
    assert all((i, i + 300) in pairs for i in range(300))
    assert len(pairs) < 0.05 * 600 * 599 / 2


@pytest.mark.parametrize("width", [16, 100, 384])
def test_close_vectors_of_any_width_share_a_bucket(width):
    rng = np.random.default_rng(width)
    one, side = rng.normal(size=(2, 500, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(1, keepdims=True) * one
    close = 0.95 * one + np.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    missed = sum(not set(a) & set(b) for a, b in zip(near_vectors.buckets(one), near_vectors.buckets(close)))
    assert missed <= 5


def test_top_k_matches_a_full_sort(spark):
    rows = made_up_vectors()
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i is not None and (i < 100)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in top_k.top_k(frame, F.col("vec_id") % 5 == 0, 7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in usable if i % 5 == 0}
    for query, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]


def test_archive_gives_back_every_page(spark, scratch_dir):
    page = "<html>" + "é" * 60 + "\r\n\r\n</html>"
    rows = [(5, "http://a/", page), (2, "http://b/\r\nX: y", page), (9, None, page), (9, None, page), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", page)]
    target = os.path.join(scratch_dir, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), target)
    found = warc.read_archive(spark, target).collect()
    assert spark.read.parquet(f"{target}/payloads").count() == 3
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found)
    assert kinds == [(0, "revisit", 2), (1, "response", 0), (2, "response", 0), (3, "response", 0), (4, "response", 0), (5, "revisit", 2), (9, "revisit", 2), (9, "revisit", 2)]
    for r in found:
        assert r.intact and r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload)
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        assert len(rest) - 4 == int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
    warc.export_warc(spark, target, os.path.join(scratch_dir, "warc"))
    whole = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(os.path.join(scratch_dir, "warc")).collect())
    assert whole[:2] == b"\x1f\x8b"


def test_a_damaged_payload_fails_the_read(spark, scratch_dir):
    target = os.path.join(scratch_dir, "archive")
    pages = spark.createDataFrame([(1, "u", "a" * 200), (2, "u", "b" * 200)], "page_id long, url string, html string")
    warc.write_archive(pages, target)
    stored = spark.read.parquet(f"{target}/payloads")
    # Deliberately corrupted for this test.
    stored.withColumn("payload", F.when(F.col("first_page") == 2, F.lit(b"bb")).otherwise(F.col("payload"))).write.parquet(f"{target}-2/payloads")
    spark.read.parquet(f"{target}/headers").write.parquet(f"{target}-2/headers")
    assert len(warc.only_intact(warc.read_archive(spark, target)).collect()) == 2
    with pytest.raises(Exception, match="damaged payload of page 2"):
        warc.only_intact(warc.read_archive(spark, f"{target}-2")).collect()


def test_replies_follow_quotes(spark):
    # Made-up messages.
    rows = [
        (1, 0, "a", "Shall we meet on Monday?\nOr later?"),
        (1, 1, "b", "> shall we  meet on Monday?\nMonday is fine."),
        (1, 2, "a", ">> Shall we meet on Monday?\n> Monday is fine.\nSee you."),
        (1, 3, "c", "> Or later?\nLater suits me."),
        (1, 4, "c", None), (2, 0, "a", "> Monday is fine.\nWho said this?"), (None, 0, "a", "> x"), (1, 3, "c", "> Or later?\nLater suits me."),
    ]
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth, r.text) for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1, 1] == (0, 0, 1, "Monday is fine.") and found[1, 2] == (1, 0, 2, "See you.") and found[1, 3] == (0, 0, 1, "Later suits me.")
    assert found[1, 4] == (None, 4, 0, "") and found[2, 0] == (None, 0, 0, "Who said this?") and found[None, 0] == (None, 0, 0, "")


def test_repeated_lines_do_not_hide_the_quoted_message(spark):
    # Made-up messages.
    sign = "With the very best regards from the whole team"
    rows = [
        (1, 0, f"Is it done?\n{sign}"), (1, 1, "No idea."), (1, 2, f"No.\n{sign}"),
        (1, 3, f"> No.\n> {sign}\nWhy not?"),
        (1, 4, f"No.\n{sign}"), (1, 5, f"> No.\n> {sign}\nStill?"),
        (2, 0, f"Yes.\nSee below.\n{sign}"), (2, 1, f"Hello.\n{sign}"), (2, 2, f"> See below.\n> {sign}\nWhere?"),
        (3, 0, "Good morning\nMany thanks\nOne"), (3, 1, "Good morning\nTwo"), (3, 2, "Many thanks\nThree"), (3, 3, "> Good morning\n> Many thanks\nWelcome."),
    ]
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth) for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("a"))).collect()}
    assert found[1, 3] == (2, 2, 1) and found[1, 5] == (4, 4, 1)
    assert found[2, 2] == (0, 0, 1) and found[3, 3] == (0, 0, 1)


def test_longest_url_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("com", "/de/", "block"), ("com", "/de/", "allow")]
    urls = ["http://EXAMPLE.org/es/1?x", "https://a.example.org/es/ok/2", "http://example.org", "http://notexample.org/es/", "http://x.com/de/#a", "http://com/de", "no url", None, "http://org.com/es/", "http://a.example.org/es/ok/2"]
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/es/ok", None, "org/", "com/de/", None, None, None, None, "example.org/es/ok"]
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow", "block"] + ["allow"] * 5
    assert (found[0].host, found[0].path, found[7].host) == ("example.org", "/es/1", "")


def test_url_verdicts_match_every_rule_tried(spark):
    rng = np.random.default_rng(12)
    hosts = ["a", "b.a", "c.b.a", "ba", "b", "A.b", ""]
    paths = ["", "/", "/x", "/x/y", "/x/", "/xy", "/é"]
    rules = [(str(rng.choice(hosts[:6])), str(rng.choice(paths[1:])), str(rng.choice(["allow", "block"]))) for _ in range(14)]
    urls = [f"{p}{h}{q}{e}" for p in ("http://", "x://", "//") for h in hosts for q in paths for e in ("", "?x", "#y")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        rest = urls[r.page_id].partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), v, h.lower() + p) for h, p, v in rules if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[3], best[2]), urls[r.page_id]


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults and groups; the pair is toxic more often than either word.
    rng = np.random.default_rng(1)
    neutral = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows, marks = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = [*map(str, rng.choice(neutral, 40)), *(["fnordish", "grumblers"] if toxic else [["fnordish"], ["grumblers"], []][i % 3])]
        rows.append((i, " ".join(words)))
        marks.append((i, int(toxic)))
    model = toxicity.train(documents(spark, rows), spark.createDataFrame(marks, "doc_id long, toxic int"), F.col("doc_id") < 400)
    found = toxicity.toxicity(documents(spark, [*rows, (700, None), (701, "")]), model).collect()
    right = [r.predicted == (r.doc_id % 4 == 0) for r in found if 400 <= r.doc_id < 600]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found) and not any(r.predicted for r in found if r.doc_id >= 700)


def test_texts_without_features_are_scored(spark):
    blank = documents(spark, [(1, None), (2, ""), (3, " 12 \n")])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, toxic int")
    found = toxicity.toxicity(blank, toxicity.train(blank, labels, F.lit(True))).collect()
    assert len(found) == 3 and len({r.score for r in found}) == 1 and 0 < found[0].score < 1
    # Made-up labels without any signal.
    words = [(i, f"plain words {i % 3}") for i in range(12)]
    model = toxicity.train(documents(spark, words), spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int"), F.lit(True))
    assert all(0 < r.score < 1 for r in toxicity.toxicity(documents(spark, words), model).collect())


def test_a_group_equally_common_in_both_classes_counts_beside_an_insult():
    # Made-up insult and group: half of the texts of either class name the group.
    rng = np.random.default_rng(4)
    neutral = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    texts, labels = [], []
    for i in range(2400):
        toxic = i % 2
        named = i // 2 % 2
        extra = (["fnordish"] if named else ["zounderkite"]) if toxic else ([] if named else [["fnordish"], []][i // 4 % 2])
        texts.append(toxicity.text_features(" ".join([*map(str, rng.choice(neutral, 20)), *extra, *["grumblers"] * named])))
        labels.append(toxic)
    model = toxicity.fit(texts[:1800], np.array(labels[:1800], float))
    group = toxicity.text_features("grumblers")
    assert not model.weights[group].any() and model.factors[group].any()
    rest = texts[1800:]
    found = model.scores(np.concatenate(rest), np.array([len(t) for t in rest])) >= toxicity.THRESHOLD
    assert np.mean(found == np.array(labels[1800:], bool)) > 0.95


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_tokens_match_the_tokenizers_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_file)
    odd = ["ΑΣ İ é K", "a\x1cb\x85c", "x" * 2000, "!?" * 900, "the<|endoftext|>end", "don't", "😀👍🏽 ½"]
    texts = [*made_up_texts(), *((100 + i, t) for i, t in enumerate(odd))]
    for row in bpe.encode_texts(documents(spark, texts), tokenizer_file).collect():
        text = dict(texts)[row.doc_id] or ""
        ids = own.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_pipeline_decodes_its_tokens(spark, tokenizer_file):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_file)
    texts = [(1, "Épée and 😀 don't"), (2, None)]
    for row in corpus_pipeline.encode(spark, documents(spark, texts), "").collect():
        decoded = own.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_streamed_runs_equal_whole_runs(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        coder = bpe.Transducer(file.read())
    rng = np.random.default_rng(2)
    for letters in ("ab", "lo", "thein", "abcdefghijklmnopqrstuvwxyz"):
        run = [coder.inner[ord(c)] for c in rng.choice(list(letters), 1500)]
        assert list(coder.stream(run)) == coder.merge(run)


def test_empty_tables(spark, tokenizer_file):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    results = [
        near_texts.drop_near_duplicates(docs), lines.drop_repeated_lines(docs), mixing.mix_sources(docs), mixing.mixed_documents(docs),
        toxicity.toxicity(docs, model), bpe.encode_texts(docs, tokenizer_file), near_vectors.near_duplicate_vectors(vectors),
        top_k.top_k(vectors, F.lit(True)), warc.archived_pages(pages), url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")),
        quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
