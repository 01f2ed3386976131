"""Line removal, conversation repair and ranked search against plain versions on made-up rows."""

import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.llm import conversations, cuckoo
from panelwright.llm.line_dedup import add_documents, remove_documents, without_repeated_lines
from panelwright.llm.ranked_search import best_documents
from test_text_operators import ODD_TEXTS, invented

SMALL_LETTERS = str.maketrans({i: i + 32 for i in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_lines(rows):
    keys = [[x.strip(" \t\n\x0b\x0c\r").translate(SMALL_LETTERS) for x in (text or "").split("\n")] for _, text in rows]
    holders = {}
    for (doc_id, _), own in zip(rows, keys):
        for key in own:
            if doc_id is not None and len(key) >= 10:
                holders.setdefault(key, set()).add(doc_id)
    out = []
    for (doc_id, text), own in zip(rows, keys):
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, own) if doc_id is None or len(k) < 10 or min(holders[k]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_lines_come_and_go_with_their_documents(spark):
    shared = [" A line of many documents", "a line of MANY documents\r", "ÄÖÜ äöü ßß", "too short", "", "漢字" * 5]
    draw, rows = random.Random(1), list(enumerate(ODD_TEXTS))
    for i in range(20, 220):
        rows.append((i, "\n".join(draw.choice([*shared, invented(i, 4), invented(draw.randrange(30), 5)]) for _ in range(6))))
    rows += [rows[30], (31, rows[40][1]), (None, rows[50][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, key int")

    def kept(which, index):
        return sorted((tuple(r) for r in without_repeated_lines(which, index).collect()), key=str)

    everything = add_documents(docs)
    assert kept(docs, everything) == plain_lines(rows)
    early, late = docs.where("doc_id < 100"), docs.where("doc_id >= 100")
    index = add_documents(late, add_documents(early))
    assert kept(docs, index) == plain_lines(rows)
    index = remove_documents(index, early.union(spark.createDataFrame([(999, None, 1)], early.schema)))
    assert kept(late, index) == plain_lines([r for r in rows if r[0] is not None and r[0] >= 100])
    # Taking the early documents out again leaves the filter that the late ones make alone.
    def marks(index):
        return [np.count_nonzero(np.frombuffer(r["filter"], np.uint16)) for r in index.filters.collect()]
    assert marks(index) == marks(add_documents(late))
    assert kept(docs, add_documents(early, index)) == plain_lines(rows)
    assert kept(docs.limit(0), add_documents(docs.limit(0))) == []


def test_filter_holds_what_was_put_in_even_when_it_is_overfull(spark):
    hashes = spark.range(400_000).select(F.xxhash64("id").alias("h"))
    cells = np.unique([r[0] for r in hashes.select(cuckoo.cell_of("h")).collect()])
    np.random.default_rng(2).shuffle(cells)
    table = cuckoo.empty()
    for start in range(0, 300_000, 20_000):
        table = cuckoo.insert(table, cells[start:start + 20_000])
        assert start > 160_000 or table.shape[1] == cuckoo.SLOTS
    assert cuckoo.contains(table, cells[:300_000]).all() and not cuckoo.contains(table, cells[300_000:]).any()
    cuckoo.remove(table, cells[100_000:])
    assert cuckoo.contains(table, cells[:100_000]).all() and np.count_nonzero(table) == 100_000


def plain_repair(turns):
    """The first of the cheapest edits, by trying all of them in order of cost and alphabet."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return edits
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        ways = [(3, "I", at, "u"), (3, "I", at, "a")]
        if at < len(turns):
            role, fault = turns[at]
            ways.append((4, "D", at + 1, ""))
            if fault not in (conversations.BLANK, conversations.DUPLICATE):
                extra = 3 * (fault == conversations.TRUNCATED)
                ways += [(extra, "K", at + 1, role), (extra + 3, "R", at + 1, "u"), (extra + 3, "R", at + 1, "a")]
        for more, edit, after, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + edit, after, roles + role))


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(3)
    for _ in range(1500):
        turns = [(draw.choice("suaxua"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 9))]
        kinds = [4 * (" sua".index(role) if role in "sua" else 0) + fault for role, fault in turns]
        assert conversations.cheapest_edits(kinds) == plain_repair(turns)


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "And"),
            (2, None, "system", "Be kind."), (2, 3, None, "Who?"), (2, 4, "assistant", None), (None, 1, "user", " ")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, place string")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in conversations.repair_report(turns).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 2, 10, "KIRD"), None: (0, 1, 0, 0, 0, 4, "D")}
    edited = conversations.repaired_turns(turns).where("conv_id = 1 and edit <> 'D'").orderBy("place")
    assert [(r["role"], r["text"]) for r in edited.collect()] == [("user", "Hi."), ("assistant", "Yes!")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


def plain_search(rows, items):
    docs = [(i, Counter(TERM.findall((t or "").translate(SMALL_LETTERS)))) for i, t in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    total, holding = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in items:
        wanted, scores = TERM.findall((text or "").translate(SMALL_LETTERS)), []
        for i, c, n in docs:
            m = 25 + 75 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket", [16, 2048])
def test_search_finds_the_best_of_all_documents(spark, monkeypatch, bucket):
    monkeypatch.setattr("panelwright.llm.ranked_search.BUCKET", bucket)
    texts = ODD_TEXTS + [invented(i % 250, 5 + i % 60, "abC") for i in range(600)]
    rows = [*enumerate(texts), (None, invented(7, 12, "abC"))]
    items = [(i, invented(i, 12, "abC")) for i in range(20)] + [(50, None), (51, "?!"), (52, "nowhere-found zzzz"), (53, "é ß")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, score int")
    wanted = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    assert sorted(tuple(r) for r in best_documents(docs, wanted).collect()) == plain_search(rows, items)
    assert best_documents(docs.limit(0), wanted).count() == best_documents(docs, wanted.limit(0)).count() == 0
