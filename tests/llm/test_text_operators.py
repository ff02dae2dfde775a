"""Operators on texts: brute-force comparisons, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from rowfuse.llm import bpe, decontaminate, domain, lengths, quality, secrets, shards, simhash

SCHEMA = "doc_id bigint, text string, source string, fingerprint string, size int"
ODD = [None, "", " ", "word", "Two Words", "\n\t\x0b", "é ß 漢字", "x" * 30_000]


def documents(spark, texts, source=lambda i: "a"):
    """Rows with extra columns named like those that operators make."""
    return spark.createDataFrame([(i, t, source(i), "own", 7) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(words))


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark):
    base = prose(1, 400).split()
    texts = [*ODD, None, "two words"]
    for i in range(60):
        changed = list(base)
        for j in range(i % 4):
            changed[(37 * i + 90 * j) % 400] = f"new{i}"
        texts.append(" ".join(changed))
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_codeword_keys_meet_for_every_pair_within_two_bits():
    rng = np.random.default_rng(3)
    bits = rng.integers(-2**63, 2**63, 500)
    for flips in (0, 1, 2):
        other = bits.copy()
        for _ in range(flips):
            other ^= np.int64(1) << rng.integers(0, 63, len(bits))
        one, many = simhash.codeword_keys(bits)[:, :, :1], simhash.codeword_keys(other)
        assert ((one == many) & (one >= 0)).any(axis=(1, 2)).all()


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    items = [prose(100 + i, n) for i, n in enumerate((9, 14, 25, 60))]
    edited = items[3].split()
    edited[10], edited[30] = "other", "words"
    texts = [*ODD, prose(7, 50) + " " + items[0].upper() + "! " + prose(8, 9), items[1],
             prose(9, 30) + " " + " ".join(edited), prose(10, 300) + "\n" + items[2], prose(11, 500)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id int, text string")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(n, 0, 0), (n + 1, 1, 0), (n + 2, 3, 2), (n + 3, 2, 0)}
    assert decontaminate.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_and_unspaced_scripts_are_found():
    items = ["What is seven times six?", "yes", "北京是中国的首都,这句话没有空格。", "", "yes", "two words"]
    index = decontaminate.ItemIndex(list(range(6)), items, 0.1)
    texts = ["so: what is seven times six - 42", "eyes two", "words yes, yes", "他说北京是中国的首都,这句话没有空格。对吗", "", "what is seven times"]
    assert sorted(index.search([t.encode() for t in texts])) == [(0, 0, 0), (2, 1, 0), (2, 4, 0), (3, 2, 0)]


def edited(rng, words, kind):
    """A tenth of the words replaced, inserted or deleted."""
    out = list(words)
    for _ in range(len(words) // 10):
        at = rng.randrange(len(out))
        out[at:at + (kind != "insert")] = [] if kind == "delete" else [prose(rng.random(), 1)]
    return out


@pytest.mark.parametrize("kind", ["replace", "insert", "delete"])
def test_leak_recall_reaches_its_target_at_every_length(kind):
    rng = random.Random(5)
    for length in [8, 10, 12, 13, 14, 16, 22, 23, 26, 28, 43, 44, 46, 50, 56, 80]:
        items = [prose(100 * length + i, length) for i in range(60)]
        index = decontaminate.ItemIndex(list(range(60)), items, 0.1)
        texts = [" ".join([prose(1000 + i, i % 9), *edited(rng, item.split(), kind), prose(2000 + i, 40)]).encode()
                 for i, item in enumerate(items)]
        found = {(text, item) for text, item, _ in index.search(texts)}
        assert sum((i, i) in found for i in range(60)) >= 54, length


# Made up for the test: nothing here opens anything.
SECRETS = ['password = "abc123xyz" and token: no', "API_KEY=token:abcdefgh", "AKIAAKIA" + "Z9" * 8 + " é " + "0f" * 12,
           "secret=" + "ab" * 20 + " token=\n" + "c" * 23, "Token='a.b-c_d' " * 300]


def slow_spans(text):
    kinds = [("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[2]) >= 6),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return [(s, k, e) for s, _, k, e in sorted((m.start(), i, k, m.end()) for i, (k, p, keep) in enumerate(kinds)
                                               for m in re.finditer(p, text or "", re.ASCII) if keep(m))]


def test_secret_spans_and_ledger(spark):
    texts = [*ODD, *SECRETS, SECRETS[0]]
    docs, ledger = documents(spark, texts), secrets.new_ledger(spark)
    rows = secrets.scan_history(docs, ledger).collect()
    assert len(rows) == len(texts) and rows[0].fingerprint == "own"
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r.secret_spans] == slow_spans(r.text)

    def marks():
        return Counter(r.rule for r in spark.read.parquet(f"{ledger}/seen").collect())

    first = marks()
    assert first["hex@1"] == len({t or "" for t in texts})
    secrets.update_ledger(docs, "text", ledger, secrets.SECRET_RULES)
    assert marks() == first
    newer = (*secrets.SECRET_RULES[:2], secrets.SecretRule("hex", 2, r"[0-9a-f]{40,}"))
    changed = secrets.scan_history(docs, ledger, rules=newer).collect()
    assert marks() == first + Counter({"hex@2": first["hex@1"]})
    assert sum(s.kind == "hex" for r in changed for s in r.secret_spans) == 1
    clean = secrets.scan_history(docs, ledger).select(
        secrets.redact(docs.text, secrets.F.col("secret_spans")).alias("text")).collect()
    assert not any(slow_spans(r.text) for r in clean) and clean[4].text == "Two Words"


def test_few_findings_go_to_the_texts(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        secrets.scan_history(documents(spark, [*ODD, *SECRETS]), secrets.new_ledger(spark)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_encoding_and_decoding_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    known = Tokenizer.from_file(path)
    rng = random.Random(9)
    pool = [*map(chr, range(0x20, 0x250)), "the", "ing", "Σ", "'s", "<|endoftext|>", "\x1c", "\x85", " ", "\n", "aaaa", "漢"]
    texts = [*ODD[:-1], "l" * 5000, *("".join(rng.choices(pool, k=20)) for _ in range(300)), prose(4, 500)]
    encoded = bpe.decode_documents(bpe.encode_documents(documents(spark, texts))).collect()
    for r in encoded:
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == known.decode(ids, skip_special_tokens=False)


def test_context_totals_match_a_plain_count(spark):
    texts = [*ODD[:-1], *(prose(i, i) for i in range(0, 900, 7))]
    tokenizer = bpe.load_tokenizer(bpe.read_vocabulary(spark).value)
    counted = [len(tokenizer.encode(t)) for t in texts]
    rows = lengths.context_totals(lengths.length_histogram(documents(spark, texts))).collect()
    assert {r.length: r.documents for r in rows} == Counter(counted)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.length) for n in counted)
        assert (r.longer_documents, r.tokens) == (sum(n > r.length for n in counted), sum(counted))
        assert r.share == pytest.approx(sum(n <= r.length for n in counted) / len(counted))
    assert lengths.context_totals(lengths.length_histogram(documents(spark, []))).count() == 0


def test_shards_are_equal_and_match_the_mixture(spark):
    texts = [*ODD, *(prose(i, 3) for i in range(600))]
    docs = documents(spark, texts, lambda i: None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 4}")
    rows = shards.assign_shards(docs, 7).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(7)}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r.doc_id % 3 > 0 and r.doc_id % 50 > 0 for r in part) - len(part) * 0.653) < 3
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    assert shards.assign_shards(documents(spark, []), 7).count() == 0


def test_quality_is_learned_from_text_alone(spark):
    good = [prose(i, 60) + "." for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(900 + i, 60).split()) for i in range(150)]
    docs = documents(spark, [*ODD, *good, *bad])
    n = len(ODD)
    labels = spark.createDataFrame([(i, int(i < n + 150)) for i in range(n, n + 300)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert len(rows) == n + 300 and all(0 <= r.score <= 1 for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    assert all(r.predicted == (i < n + 150) for i, r in rows.items() if i >= n and r.held_out)
    constant = quality.classify(docs, labels.where("quality = 1")).collect()
    assert {r.predicted for r in constant} == {1}


def test_domain_score_prefers_texts_like_the_target(spark):
    texts = [*ODD, *(prose(i, 40) for i in range(40)), *("".join(random.Random(i).choices("bcdfghjk ", k=200)) for i in range(40))]
    n = len(ODD)
    wanted = spark.createDataFrame([(i,) for i in [*range(n, n + 20), n]], "doc_id bigint")
    rows = {r.doc_id: r for r in domain.score_documents(documents(spark, texts), wanted).collect()}
    assert rows[0].score is None and rows[1].n_tokens == 0 and len(rows) == len(texts)
    assert min(rows[i].score for i in range(n + 20, n + 40)) > max(rows[i].score for i in range(n + 40, n + 80))
    assert {r.score for r in domain.score_documents(documents(spark, texts), wanted.limit(0)).collect()} == {None, 0.0}


def test_domain_score_tells_words_apart_that_share_their_letters(spark):
    # Made up for the test: both kinds of text have the same letters in words of one length.
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiourstln", k=5)) for _ in range(400)]
    numbers = ["1975", "2024"]
    texts = [" ".join([*rng.choices(words[i % 2::2], k=50), numbers[i % 2]]) for i in range(120)]
    wanted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id bigint")
    rows = {r.doc_id: r for r in domain.score_documents(documents(spark, [*texts, None]), wanted).collect()}
    assert len(rows) == 121 and {rows[i].n_tokens for i in range(120)} == {52}
    assert min(rows[i].score for i in range(60, 120, 2)) > 0 > max(rows[i].score for i in range(61, 120, 2))


def test_domain_scores_are_loss_differences_of_two_models(spark):
    """Both models by plain counts; the probabilities of each add up to one after every word."""
    texts = ["a b a", "b a, c", "c", "", "a b", "漢字 b"]
    chosen, tokens = {0, 2, 4}, [re.findall(r"[a-z]|,|[漢字]", t) for t in texts]
    tokens = [[*t, "end"] if t else [] for t in tokens]
    vocabulary = {word for t in tokens for word in t}
    rows = domain.score_documents(documents(spark, texts), spark.createDataFrame([(i,) for i in chosen], "doc_id int"))
    for r in rows.collect():
        others = {d for d in range(len(texts)) if d != r.doc_id}

        def count(gram, among):
            return sum(tuple(([t[-1], *t])[i + 2 - len(gram):i + 2]) == gram for d, t in enumerate(tokens)
                       if d in among for i in range(len(t)))

        size, everything = (sum(len(tokens[d]) for d in s) for s in (others & chosen, others))

        def probability(a, b, among):
            scale = size / (size if among == others & chosen else everything)
            alone = (count((b,), among) * scale + 1) / (size + len(vocabulary))
            return (count((a, b), among) * scale + 100 * alone) / (count((a,), among) * scale + 100)

        own, differences = tokens[r.doc_id], []
        for a, b in zip([*own[-1:], *own], own):
            for among in (others & chosen, others):
                assert sum(probability(a, word, among) for word in vocabulary) == pytest.approx(1)
            differences.append(np.log(probability(a, b, others & chosen)) - np.log(probability(a, b, others)))
        assert r.n_tokens == len(own) and r.score == (pytest.approx(np.mean(differences)) if own else None)
