"""Exact copies, spelling variants and conversation repair against brute force.

All texts, words and chat turns here are made up for the tests.
"""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from bidscope.llm import exact_copies, spelling_variants
from bidscope.llm.conversation_repair import DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repaired_conversations

# The extra columns bear names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, digest string, page int, word string, n int"


def documents(spark, rows):
    return spark.createDataFrame([(doc, text, "d", 1, "w", 2) for doc, text in rows], DOCUMENTS)


def lowered(text):
    return "".join(letter.lower() if "A" <= letter <= "Z" else letter for letter in text or "")


@pytest.mark.parametrize("large_group", [1, 1000])
def test_copies_match_plain_grouping(spark, monkeypatch, large_group):
    monkeypatch.setattr(exact_copies, "LARGE_GROUP", large_group)
    source = random.Random(3)
    rows = [(doc, source.choice(["One text", "one TEXT", "Élan", "élan", "", None, " ", f"text {doc}", "x" * 200_000])) for doc in range(300)]
    rows += [(7, "again"), (7, "again"), (None, "again"), (None, "nobody"), (None, "Nobody")]
    source.shuffle(rows)
    groups = {}
    for doc, text in rows:
        groups.setdefault(lowered(text), []).append(doc)
    expected = []
    for text, docs in groups.items():
        keep = max((doc for doc in docs if doc is not None), default=None)
        expected += [(doc, keep, len(docs), doc == keep, hashlib.sha256(text.encode()).hexdigest()) for doc in docs]
    found = exact_copies.exact_copies(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_a_crowded_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MOST_SLOTS", 4)
    found = exact_copies.exact_copies(documents(spark, [(doc, str(doc // 2)) for doc in range(101)])).collect()
    assert {row.doc_id: (row.keep_id, row.group_size) for row in found} == {doc: (doc | 1 if doc < 100 else 100, 2 if doc < 100 else 1) for doc in range(101)}


def test_empty_tables(spark):
    empty = documents(spark, []).where("false")
    assert exact_copies.exact_copies(empty).collect() == []
    assert spelling_variants.spelling_variants(empty).collect() == []
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def one_edit(one, other):
    if len(one) < len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(left != right for left, right in zip(one, other, strict=True)) == 1
    return len(one) == len(other) + 1 and any(one[:at] + one[at + 1 :] == other for at in range(len(one)))


@pytest.mark.parametrize("node_words", [3, 50_000])
def test_variants_match_all_pairs(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling_variants, "NODE_WORDS", node_words)
    source = random.Random(8)
    counts = {}
    for stem in ("colourful", "ÿabcdefß", "aaaaaaaa", "nnnnnnnnn", "e" * 40, "q" * 3000):
        words = {stem}
        for _ in range(12):
            word = source.choice(sorted(words))
            at = source.randrange(len(word))
            words.add(word[:at] + source.choice(["", "e", "ß", word[at] + "a", "q"]) + word[at + 1 :])
        counts |= {word: source.choice([1, 2, 3, 30, 400]) for word in words}
    rows = [(None, " 1".join([word.replace("a", "A")] * count)) for word, count in counts.items()] + [(1, None), (2, ""), (3, "short ones")]
    known = {word: count for word, count in counts.items() if count > 1 and len(word) > 6}
    near = {word: [other for other in known if one_edit(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 10 * known[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), count, len(near[word]), known.get(form[word])) for word, count in known.items()}
    assert {tuple(row) for row in spelling_variants.spelling_variants(documents(spark, rows)).collect()} == expected


def cheapest_first(roles, found):
    """The first complete repair when all of them are tried in order of cost and edits."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(roles) and last in ("", "a"):
            return cost, edits
        new = follow[last][-1]
        heapq.heappush(heap, (cost + 3, edits + "I", at, new))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if found[at] in (SOUND, TRUNCATED):
                extra = 3 * (found[at] == TRUNCATED)
                heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, new))
                if roles[at] in follow[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles[at]))


def test_repairs_are_the_cheapest():
    source = random.Random(1)
    for _ in range(5000):
        roles = "".join(source.choice("suauaua x") for _ in range(source.randrange(10)))
        found = [source.choice([SOUND] * 5 + [DUPLICATE, TRUNCATED]) for _ in roles]
        assert cheapest_edits(roles, found) == cheapest_first(roles, found), (roles, found)


def test_long_conversations_need_few_branches():
    source = random.Random(2)
    roles = "".join(source.choice("ua") for _ in range(3000))
    assert cheapest_edits(roles, [SOUND] * 3000) == cheapest_first(roles, [SOUND] * 3000)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why?"),
        (2, None, "assistant", "cut off"), (2, 3, None, None), (None, 1, "user", " \t"), (4, 1, "user", "a." * 100_000), (4, 2, "tool", "42."),
    ]
    found = repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x")))
    result = {row.conv_id: row for row in found.collect()}
    first = result[1]
    assert (first.missing_turns, first.blank, first.duplicate, first.truncated, first.illegal_pairs) == (2, 0, 1, 0, 1)
    assert (first.cost, first.edits) == (7, "KKKDKI")
    written = "system:Be kind.\nuser:Hi!\nassistant:Hello.\nuser:Why?\nassistant:"
    assert "\n".join(f"{turn.role}:{turn.text}" for turn in first.repaired) == written
    assert first.repaired_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert (result[2].cost, result[2].edits, result[2].missing_turns, result[2].repaired) == (8, "DD", 0, [])
    assert (result[None].blank, result[None].cost) == (1, 4)
    assert (result[4].cost, result[4].edits) == (3, "KR")
