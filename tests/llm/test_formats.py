"""BPE, chat formatting, URL filters and decontamination.  All texts are made up."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagegrid.llm import bpe, chat, decontamination, urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def coders():
    with open(VOCABULARY, encoding="utf-8") as f:
        return Tokenizer.from_file(VOCABULARY), bpe.Vocabulary(f.read())


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(st.characters(exclude_categories=["Cn", "Cs"])), st.text("ab'st <|>endofx", max_size=60)))
def test_bpe_equals_the_library(coders, text):
    library, own = coders
    ids = own.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_odd_and_long_texts(spark, coders):
    texts = [None, "", "a<|endoftext|>B", "ab" * 100_000, "ΟΔΟΣ İ"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_texts(rows, VOCABULARY).collect():
        assert r.tokens == coders[0].encode(texts[r.id] or "", add_special_tokens=False).ids
    assert bpe.encode_texts(rows.limit(0), VOCABULARY).count() == 0


def test_chats_read_back_exactly(spark):
    template = chat.Template()
    marks = [*template.headers.values(), template.other, template.other_end, template.end, "\\", "\\0.", "\\e", "", "x\n"]
    rows = [(c, t, ("user", "assistant")[t % 2], a + b + a) for c, (a, b) in enumerate(
        (a, b) for a in marks for b in marks) for t in range(4)]
    rows += [(-1, None, None, None), (-1, 1, " ###: ", "t"), (-1, 1, " ###: ", "t"), (None, 0, "user", "lost"),
             (-2, 0, "tool ###:", "hello"), (-2, 1, "tool ###", ": hello")]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    chats = {r.conv_id: r for r in out.withColumn("turns", chat.read_turns(out["formatted"])).collect()}
    for c in range(len(marks) ** 2):
        assert [tuple(t) for t in chats[c].turns] == [r[2:] for r in rows if r[0] == c]
        assert chats[c].in_order and [s.loss for s in chats[c].segments] == [False] * 4 + [True] + [False] * 5 + [True, False]
    assert [tuple(t) for t in chats[-1].turns] == [(" ###: ", "t"), (" ###: ", "t"), ("", "")]
    assert [tuple(t) for t in chats[-2].turns] == [("tool ###:", "hello"), ("tool ###", ": hello")]
    assert not chats[-1].in_order and not chats[None].in_order


def test_urls_rules_and_reputation(spark):
    pages = spark.createDataFrame([
        (1, "http://a.Example.com/de/x?q"), (2, "https://x.bad.org/p"), (3, None), (4, "no scheme"),
        (5, "http://net"), (6, "http://b.net/en/"), (7, "http://new.bad.org/#f"), (8, "http://fine.org/a://b")],
        "page_id long, url string")
    labelled = spark.createDataFrame(
        [("x.bad.org", True)] * 60 + [("y.bad.org", True)] * 60 + [("fine.org", False)] * 200 + [("fine.org", None)],
        "host string, bad boolean")
    rules = [("block", "net/"), ("allow", "b.net/en/"), ("block", "example.com/de/")]
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, labelled, rules).collect()}
    assert got == {
        1: ("a.example.com", "/de/x", "example.com/de/", "block"), 2: ("x.bad.org", "/p", None, "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("net", "", None, "allow"),
        6: ("b.net", "/en/", "b.net/en/", "allow"), 7: ("new.bad.org", "/", None, "block"),
        8: ("fine.org", "/a://b", None, "allow")}
    assert urls.judge_urls(pages, labelled.limit(0), []).where("verdict = 'allow'").count() == 8


def test_urls_under_suffixes_of_several_labels(spark):
    hosts = {"a.co.uk": "a.co.uk co.uk", "x.y.co.uk": "y.co.uk co.uk", "co.uk": "co.uk co.uk", "w.example.com": "example.com com",
             "net": "net net", "": " ", "q.b.a.ck": "b.a.ck a.ck", "x.www.ck": "www.ck ck", "ck": "ck ck"}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    domain, suffix = urls.domain_and_suffix(rows["host"], ["co.uk", "*.ck", "!www.ck"])
    assert {r.host: f"{r.d} {r.s}" for r in rows.select("host", domain.alias("d"), suffix.alias("s")).collect()} == hosts

    labelled = spark.createDataFrame(
        [(f"{h}.spam.co.uk", True) for h in "abcd" for _ in range(60)]
        + [(f"www.fine{i}.co.uk", False) for i in range(40) for _ in range(60)] + [("thin.spam.co.uk", True)],
        "host string, bad boolean")
    pages = spark.createDataFrame(
        [(1, "http://thin.spam.co.uk/"), (2, "http://new.spam.co.uk/"), (3, "http://new.fine1.co.uk/"), (4, "http://other.co.uk/")],
        "page_id long, url string")
    got = {r.id: r.verdict for r in urls.judge_urls(pages, labelled, []).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}


QUESTION = "Every morning Anna buys 12 apples and 3 kg of flour, then Anna gives 5 apples to Tom. How many are left?"


@pytest.mark.parametrize("text,found", [
    (QUESTION, True),
    ("Intro words first. " + QUESTION.upper() + " More after it.", True),
    ("intro words first " + QUESTION.lower(), True), ("Intro " + QUESTION.title(), True),
    ("after these words " + QUESTION.replace(",", "").replace(".", "").replace("?", ""), True),
    (QUESTION.replace("Anna", "Bertha").replace("12", "90").replace("kg", "lb"), True),
    ("Every morning people buy bread. How many are left?", False), (None, False), ("", False),
])
def test_templates_find_changed_questions(spark, text, found):
    docs = spark.createDataFrame([(1, text, "x", 0)], "doc_id long, text string, id string, item_id int")
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id long, text string")
    assert [r.item_id for r in decontamination.leaked_items(docs, items).collect()] == ([7] if found else [])
    kept = decontamination.drop_leaked(docs, items)
    assert kept.columns == docs.columns and kept.count() == (0 if found else 1)


def test_lists_of_numbers_are_no_match(spark):
    item = "room 5 and 5 and 5 and 5 and 5 and 5 and 5"
    docs = spark.createDataFrame([(1, item.replace("5", "8")), (2, "room 1 and 2 and 3 and 4 and 5 and 6 and 7")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.id for r in decontamination.leaked_items(docs, items).collect()] == [1]
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0
