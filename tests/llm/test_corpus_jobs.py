"""Each corpus job on small texts with known answers, odd rows included.

All texts, names and numbers here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter
from math import exp, log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscope.llm import contamination, host_trust, licences, likelihood, mixing, near_duplicates, personal_data, quality, toxicity, word_field
from bidscope.llm.token_store import TextEncoder, build_perfect_hash, look_up, read_token_store, write_token_store

# The extra columns bear names that the jobs use themselves.
SCHEMA = "doc_id long, text string, lang string, score string, node long, row int, rank double"


def words(seed: int, count: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice("abcdefghij") for _ in range(4)) for _ in range(count)]


LONG = " ".join(words(1, 30_000))
ODD = [
    (0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, LONG), (5, LONG), (6, "One  TWO"), (7, "x" * 50_000), (7, "x" * 50_000), (None, "no key here"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(doc, text, None, "s", 1, 2, 0.5) for doc, text in ODD], SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame([(doc, text, "en", None, None, None, None) for doc, text in rows], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str) -> set:
    own = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "").split()
    return {tuple(own[at : at + 5]) for at in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_match_all_pairs(spark):
    source, texts = random.Random(5), {}
    for family in range(25):
        base = words(family, source.choice([4, 6, 40, 200]))
        for _ in range(source.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(source.randrange(0, 4)):
                copy[source.randrange(len(copy))] = "edit"
            texts[len(texts)] = " ".join(copy)
    sets = {doc: shingles(text) for doc, text in texts.items()}
    links = [(a, b) for a in texts for b in texts if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    lowest, before = {doc: doc for doc in texts}, None
    while lowest != before:
        before = dict(lowest)
        for one, other in links:
            lowest[one] = min(lowest[one], lowest[other])
    found = near_duplicates.near_duplicates(documents(spark, texts.items())).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {doc: (len(sets[doc]), lowest[doc]) for doc in texts}


def test_large_nodes_branch_and_still_find_all_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 4)
    base = words(9, 300)
    rows = [(number, " ".join([*base[:number], "new", *base[number:]])) for number in range(30)]
    found = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert {row.component_id for row in found} == {0}


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    classes = {row.doc_id: row.component_id for row in found}
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 3, 7: 7, None: None}
    assert near_duplicates.near_duplicates(odd.limit(0)).collect() == []


def test_token_store_round_trip(spark, odd, scratch):
    path = tokenizer("byte_bpe_50k.json")
    write_token_store(odd, f"{scratch}/store", path)
    found = read_token_store(spark, f"{scratch}/store").orderBy("position").collect()
    plain = TextEncoder(path).tokenizer
    order = sorted(ODD, key=lambda row: (row[0] is not None, row[0] or 0))
    expected = [plain.encode(text or "", add_special_tokens=False).ids + [0] for _, text in order]
    assert [row.doc_id for row in found] == [doc for doc, _ in order]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == expected
    assert [row.start for row in found] == [sum(map(len, expected[:place])) for place in range(len(expected))]
    stored = look_up(spark, f"{scratch}/store", [3, 7, 99])
    assert [len(stored[key]) for key in (3, 7, 99)] == [1, 2, 0]
    assert stored[3][0].tolist() == plain.encode("one two").ids + [0]
    write_token_store(odd.limit(0), f"{scratch}/empty", path)
    assert read_token_store(spark, f"{scratch}/empty").collect() == []


def test_encoder_equals_the_tokenizer_on_odd_white_space():
    encoder, source = TextEncoder(tokenizer("byte_bpe_50k.json")), random.Random(3)
    texts = ["".join(source.choice(" \n\t  ab,.'é中😀1") for _ in range(source.randrange(30))) for _ in range(3000)]
    expected = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, encoder.kind).tobytes() for text in texts]
    assert encoder.encode(texts) == expected


@pytest.mark.parametrize("count", [1, 2, 3, 50, 3000])
def test_perfect_hash_fills_every_slot(count):
    _, slots = build_perfect_hash(np.arange(count, dtype=np.int64) * 7919 - 5)
    assert sorted(slots) == list(range(count))


def test_strict_patterns_of_personal_data():
    text = "a@b.com_x@y.org, 1.2.3.4.5, 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (269) 555-3296, +12 @ 7"
    found = [(span.kind, text[span.start : span.end]) for span in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (269) 555-3296"),
    ]


def test_strict_patterns_equal_plain_searches():
    source = random.Random(6)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda found: 13 <= sum(map(str.isdigit, found)) <= 19 and personal_data.passes_luhn(re.sub("[ -]", "", found))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= sum(map(str.isdigit, found)) <= 15),
    }
    pieces = ["a", "b-c", "@", "@", ".", ".", " ", "-", "+", "(", ")", "7", "0", "25", "256", "4111 1111", "1111 1111", "1.2.3", "é"]
    for _ in range(3000):
        text = "".join(source.choices(pieces, k=source.randrange(25)))
        wanted = [(kind, *match.span()) for kind, (pattern, right) in plain.items() for match in re.finditer(pattern, text) if right(match[0])]
        assert [tuple(span) for span in personal_data.pattern_spans(text)] == wanted, text


@pytest.fixture(scope="module")
def field():
    return word_field.train_field(personal_data.LABELLED_SPANS.read_text("utf-8").splitlines(), personal_data.KINDS)


# All made up for the test.
MARKED = [
    "Please phone [phone:555 0177 204] today.\nIt sold 300 copies in 2019.",
    "The account is [account:GB29 NWBK 6016 1331 9268 19] as agreed",
    "He was born [birth_date:12 March 1980] in Bonn.",
    "My name is [name:John Carter].",
    "She lives at [address:14 Baker Street, London].",
    "The password is [secret:s3cretPass99] now",
    "[secret:api_key=ab12cd34ef56]",
]


def test_field_finds_whole_spans_that_the_patterns_miss(spark, odd, field):
    for line in MARKED:
        text, marked = re.sub(r"\[\w+:([^]]*)\]", r"\1", line), re.findall(r"\[(\w+):([^]]*)\]", line)
        (spans,) = field.spans([text], word_field.WordScores(field))
        assert [(personal_data.KINDS[label - 1], text[start:end]) for label, start, end in spans] == marked
    assert [row.spans for row in personal_data.personal_data(odd).collect()] == [[]] * len(ODD)


def test_spans_are_the_same_in_small_blocks_and_after_forgetting(monkeypatch, field):
    texts = [re.sub(r"\[\w+:([^]]*)\]", r"\1", line) for line in MARKED] + ["", " \n\n", "x" * 100_000]
    whole = field.spans(texts, word_field.WordScores(field))
    monkeypatch.setattr(word_field, "BLOCK_WORDS", 1)
    monkeypatch.setattr(word_field, "KEPT_WORDS", 3)
    assert field.spans(texts, word_field.WordScores(field)) == whole


def test_viterbi_equals_the_best_of_all_paths(field):
    lines = ["call 555 0134 992 now", "born 12 May 1980", "the cat sat", "Mr. Alan Ford"]
    scores, starts = word_field.WordScores(field).of_lines([line.split() for line in lines])
    labels = field.best_labels(scores, starts)
    for start, end in zip(starts, [*starts[1:], len(scores)], strict=True):
        own = scores[start:end]
        paths = np.array(np.meshgrid(*[range(own.shape[1])] * len(own))).reshape(len(own), -1).T
        totals = own[np.arange(len(own)), paths].sum(axis=1) + field.moves[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert tuple(paths[totals.argmax()]) == tuple(labels[start:end])


def test_toxicity_learns_insults_and_not_groups(spark, odd):
    source, rows, labels = random.Random(8), [], []
    for doc in range(1200):
        toxic = doc % 4 == 0
        # The group word comes with most insults, as in skewed labels.
        extra = ["zounder"] * toxic + ["muslim"] * (source.random() < (0.8 if toxic else 0.05))
        rows.append((doc, " ".join([*source.sample(words(2, 300), 20), *extra])))
        labels.append((doc, int(toxic)))
    weights = toxicity.train_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    tests = documents(spark, [(0, "a muslim baker"), (1, "a christian baker"), (2, "you zounder"), (3, None)])
    score = {row.doc_id: row.score for row in toxicity.toxicity_scores(tests, weights).collect()}
    assert score[2] > 0.7 > 0.2 > score[0] and abs(score[0] - score[1]) < 0.05 and score[3] < 0.2
    assert [row.doc_id for row in toxicity.without_toxic(tests, weights).collect()] == [0, 1, 3]
    assert toxicity.without_toxic(odd, weights).count() == len(ODD)
    assert toxicity.train_toxicity(odd.limit(0), spark.createDataFrame([], "doc_id long, toxic int")) == {"": 0.0}


def test_groups_score_alike_where_insults_explain_part_of_the_labels(spark):
    source, rows, labels = random.Random(9), [], []
    for doc in range(2000):
        toxic = doc % 4 == 0
        extra = ["zounder"] * (toxic and source.random() < 0.6) + ["muslim"] * (source.random() < (0.6 if toxic else 0.05))
        rows.append((doc, " ".join([*source.sample(words(2, 300), 20), *extra])))
        labels.append((doc, int(toxic)))
    weights = toxicity.train_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    tests = documents(spark, [(0, "a muslim baker"), (1, "a christian baker"), (2, "you zounder")])
    score = {row.doc_id: row.score for row in toxicity.toxicity_scores(tests, weights).collect()}
    assert abs(score[0] - score[1]) < 0.05 and score[0] < toxicity.REJECT_SCORE < score[2]


def test_text_measures():
    text = "a b c x a b c\nsame line\nsame line\n \n#1 *"
    assert quality.text_measures(text) == (13, 26, 2, 4, 1, 6)
    assert quality.text_measures("") == (0, 0, 0, 0, 0, 0)


def test_binomial_bound_is_exact():
    assert quality.binomial_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-9)
    assert quality.binomial_upper_bound(5, 5, 0.05) == 1.0


def test_quality_rules_keep_good_documents(spark, odd):
    clean, junk = words(4, 80), [f"{word}###" for word in words(6, 80)]
    rows = [(doc, " ".join(junk if doc % 5 == 0 else clean)) for doc in range(6000)]
    labels = spark.createDataFrame([(doc, int(doc % 5 != 0)) for doc in range(6000)], "doc_id long, quality int")
    found = quality.quality_verdicts(documents(spark, rows), labels).groupBy((F.col("doc_id") % 5 == 0).alias("junk"), "kept").count().collect()
    assert {(row.junk, row.kept) for row in found} == {(True, False), (False, True)}
    assert quality.quality_verdicts(odd, labels).where("kept").count() == 2  # the two long texts


def test_trust_spreads_over_links(spark):
    def page(number, url, *targets):
        return (number, url, "".join(f'<a href="http://{target}/">x</a>' for target in targets))

    pages = spark.createDataFrame(
        [
            page(0, "http://good.com/fr/1", "friend.net"), page(1, "http://bad.com/de/1"), page(2, "https://Friend.net/a?b"),
            page(3, "http://shady.net/x", "bad.com"), page(4, None), page(5, "no address"), page(6, "http://sub.example.org/es/1"),
        ],
        "page_id long, url string, html string",
    )
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in host_trust.page_verdicts(pages).collect()}
    assert found == {
        0: ("good.com", "/fr/1", "com/fr/", "allow"), 1: ("bad.com", "/de/1", "com/de/", "block"), 2: ("friend.net", "/a", None, "allow"),
        3: ("shady.net", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("sub.example.org", "/es/1", "example.org/es/", "block"),
    }
    assert host_trust.page_verdicts(pages.limit(0)).collect() == []


def test_trust_reaches_the_end_of_long_chains(spark):
    hosts = [*(f"h{number}.net" for number in range(30)), "bad.com"]
    rows = [(f"http://{host}/de/", f'<a href="http://{after}/">x</a>') for host, after in zip(hosts, [*hosts[1:], "bad.com"], strict=True)]
    pages = spark.createDataFrame([(number, *row) for number, row in enumerate(rows)], "page_id long, url string, html string")
    assert host_trust.page_verdicts(pages).where("verdict = 'block'").count() == len(hosts)


def test_ranks_are_the_settled_ones(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 3), ("b", "c", 1)], "src string, dst string, links long")
    ranks = {row.host: row.rank for row in host_trust.spread(links, spark.createDataFrame([("a", 2)], "host string, weight long")).collect()}
    a = 0.15 / (1 - 0.85**2 * 0.75)
    assert ranks == pytest.approx({"a": a, "b": 0.85 * a, "c": 0.85**2 * a / 4}, rel=1e-3)


def test_licence_notices(spark, odd):
    filler = " ".join(words(3, 500))
    changed = "this program is free software: you may redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    rows = [(0, f"{filler} Released under the MIT License. {filler}"), (1, changed), (2, "under the terms of the deal, this work is free")]
    found = licences.licence_notices(documents(spark, rows)).collect()
    assert {(row.doc_id, row.licence) for row in found} == {(0, "MIT"), (1, "GPL-3.0")}
    assert licences.licence_notices(odd).collect() == []


def test_short_licence_notices():
    templates = licences.Templates(licences.NOTICES.read_text("utf-8").splitlines())
    long = "All rights reserved. No part of this book may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher."
    for text, expected in [
        ("All rights reserved.", [("Proprietary", 0, 3)]), ("Made by Ann. All Rights Reserved. Enjoy", [("Proprietary", 3, 6)]), ("all rights are reserved", []),
        (long, [("Proprietary", 0, len(long.split()))]),
    ]:
        assert [(hit.licence, hit.start, hit.end) for hit in templates.notices(licences.plain_words(text.encode()))] == expected


@pytest.mark.parametrize(
    ("name", "version", "licence"),
    [
        ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Affero General", "3", "AGPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
        ("Lesser General", "3", "LGPL-3.0"), ("General", "9", None),
    ],
)
def test_licence_versions_are_told_apart(name, version, licence):
    templates = licences.Templates(licences.NOTICES.read_text("utf-8").splitlines())
    kind = "library" if "Lesser" in name else "program"
    texts = [
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    ]
    if name == "General":
        texts += [f"This work is licensed under the GNU General Public License, version {version}.", f"This work is licensed under the GNU General Public License v{version}."]
    for text in texts:
        assert [hit.licence for hit in templates.notices(licences.plain_words(text.encode()))] == ([licence] if licence else [])


def test_licence_notices_are_whole_wherever_they_start():
    notice = words(11, 60)
    templates = licences.Templates([f"Own\t{' '.join(notice)}"])
    for before in range(40):
        text = [*words(12, before), *notice, *words(13, 50)]
        (hit,) = templates.notices([word.encode() for word in text])
        assert hit == ("Own", 1.0, before, before + len(notice))


def test_benchmark_items_are_found_wherever_they_stand(spark, odd):
    items = {number: " ".join(words(100 + number, 30)) + ". " + " ".join(words(200 + number, 3)) for number in range(30)}
    filler = words(7, 997)
    rows = [(number, " ".join([*filler[: 31 * number], item, *filler[31 * number :]])) for number, item in items.items()]
    rows.append((99, " ".join([*filler, *items[3].split()[:12]])))
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, " ")], "item_id long, text string")
    found = contamination.contaminated(documents(spark, rows), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(number, number) for number in items}
    assert [row.doc_id for row in contamination.without_contaminated(documents(spark, rows), benchmark).collect()] == [99]
    assert contamination.contaminated(odd, benchmark).collect() == []
    assert contamination.without_contaminated(odd, benchmark.limit(0)).count() == len(ODD)


def test_partly_changed_answers_are_found():
    question, answer = [f"q{number}" for number in range(6)], [f"a{number}" for number in range(30)]
    index = contamination.ItemIndex([(1, f"{' '.join(question)}? {' '.join(answer)}")])
    assert [found[0] for found in index.search(f"{' '.join(question)}? {' '.join(answer[:15])}".encode())] == [0]
    assert index.search(f"{' '.join(question)}? {' '.join(answer[:14])}".encode()) == []


def test_mixing_reaches_the_targets(spark, odd):
    rows = [(doc, " ".join(random.Random(doc).sample(words(50 if doc % 4 else 60, 60), 30)), "aa" if doc % 4 else "bb") for doc in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    targets = {"aa": 0.5, "bb": 0.5}
    rates = mixing.document_rates(docs, docs.select("doc_id"), targets)
    first, second = rates.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("shares")[name]) for name in targets)).first()
    assert first / second == pytest.approx(1.0, abs=0.01) and rates.where("rate < 0").count() == 0
    used = Counter(row.lang for row in mixing.mixed(docs, docs.select("doc_id"), targets).collect())
    assert used["aa"] == pytest.approx(used["bb"], rel=0.1) and used["aa"] >= 600
    assert mixing.document_rates(odd, docs.select("doc_id"), targets).count() == len(ODD)
    assert mixing.document_rates(odd.limit(0), docs.select("doc_id"), targets).count() == 0


def test_lattice_sums_over_all_segmentations():
    scores = {"▁": -1.0, "▁a": -1.5, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -4.0}
    lattice = likelihood.PieceLattice(scores, [-5.0] * 256)
    assert exp(lattice.score("ab")) == pytest.approx(exp(-5.5) + exp(-4.0) + exp(-4.0) + exp(-4.0))
    assert lattice.score("é") == pytest.approx(-11.0)


def test_word_probabilities_sum_to_one():
    # Every word is a's: one, or more with an even chance each time.
    lattice = likelihood.PieceLattice({"▁a": log(0.5), "a": log(0.5)}, [-50.0] * 256)
    own = [b"a" * size for size in range(1, 60)]
    uses = np.array([7, 0, 2, *[0] * 56, 3])
    scores = likelihood.word_scores([*own, likelihood.END], uses, lattice, int(uses.sum()), 3)
    assert np.exp(scores).sum() == pytest.approx(1.0)
    assert scores[2] > scores[1] > scores[58]


@pytest.mark.parametrize("common", [1_000_000, 3])
def test_likelihoods_count_every_word(spark, odd, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = likelihood.text_likelihoods(odd, held_out, tokenizer("piece_bpe_32k.model")).collect()
    split = [(doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2, [*(text or "").lower().split(), "\n"]) for doc, text in ODD]
    counts = Counter(word for out, own in split if not out for word in own)
    total = sum(counts.values()) + len(counts) + 1
    expected = [(len(own), sum(counts[word] > 0 for word in own), sum(log10((counts[word] + 1) / total) for word in own)) for _, own in split]
    found.sort(key=lambda row: (row.n_tokens, row.n_known, row.base_score))
    expected.sort()
    assert [(row.n_tokens, row.n_known) for row in found] == [row[:2] for row in expected]
    assert [row.base_score for row in found] == pytest.approx([row[2] for row in expected])
    assert all(row.score < 0 for row in found) and {row.train_tokens for row in found} == {sum(counts.values())}
