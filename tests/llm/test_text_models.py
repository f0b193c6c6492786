"""Language, quality, suffix tree and secrets.  Texts and keys are made up."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagegrid.llm import language, quality, secrets, suffix_tree, word_codes
from pagegrid.llm.rows import id_remainder


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_language_on_held_out_documents(documents):
    held_out = id_remainder("doc_id", 3) == 1
    model = language.fit(documents.where(~held_out))
    found = language.identify(documents.where(held_out), model).join(
        documents.selectExpr("doc_id as id", "lang as wanted"), "id").collect()
    assert sum(r.lang == r.wanted for r in found) >= 0.98 * len(found)


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "the " * 50_000), (None, "the")], "doc_id long, text string")
    unlearned = language.fit(rows.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang for r in language.identify(rows, unlearned).collect()} == {"und"}
    one = language.fit(rows.selectExpr("text", "'en' as lang"))
    assert {r.id: r.lang for r in language.identify(rows, one).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "en", None: "en"}
    assert language.keep_identified(rows, one).count() == 2
    assert language.identify(rows.limit(0), one).count() == 0


@pytest.mark.parametrize("n", [1, 2, 4, 6, 12])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes}) == n


def test_quality_on_held_out_labels(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").selectExpr("doc_id as id", "quality as label")
    rows = quality.measure(documents).join(labels, "id")
    held_out = id_remainder("id", 5) == 0
    model = quality.fit(rows.where(~held_out))
    found = quality.score(rows.where(held_out), model).collect()
    assert sum((r.score >= 0.3) == (r.label == 1) for r in found) >= 0.95 * len(found)


def test_quality_without_labels_and_of_odd_texts(spark):
    rows = quality.measure(spark.createDataFrame([(1, None), (2, ""), (None, "x" * 10**6)], "doc_id long, text string"))
    model = quality.fit(rows.selectExpr("stats", "cast(null as int) as label"))
    assert all(math.isclose(r.score, 0.5) for r in quality.score(rows, model).collect())
    assert quality.score(rows.limit(0), model).count() == 0


END = b"\n"


def words(text):
    """A text's words and its end."""
    return [*(text or "").encode().lower().split(), END]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aAbB\u00e9\u00c9\u00a0\x1c \t\n\x0b") | st.characters(exclude_categories=["Cs"]), max_size=12), max_size=8),
       st.integers(0, 3))
def test_equal_words_have_equal_codes(texts, skip):
    column = pa.array(texts, pa.string()).slice(skip)
    codes, starts = word_codes.Coder()(column)
    expected = [w for text in texts[skip:] for w in (END, *words(text))]
    assert len(codes) == len(expected)
    pairs = set(zip(expected, codes.tolist()))
    assert len(pairs) == len(set(expected)) == len({c for _, c in pairs})
    assert [expected[i] for i in starts] == [END] * len(column)
    assert sum(n for _, n in word_codes.slices(column)) == len(column)


def plain_tree(texts):
    """The suffix tree in plain Python: ``probability(context, word)`` and the
    number of contexts of each length."""
    runs = Counter()
    for text in texts:
        row = (END, *words(text))
        runs.update(row[i:i + n] for n in range(1, 5) for i in range(n == 1, len(row) - n + 1))
    known = {r: n for r, n in runs.items() if len(r) == 1}
    total, norm = sum(known.values()), sum(known.values()) + 0.5 * (len(known) + 1)
    states = {}

    def probability(context, word):
        if not context:
            return (runs[word,] + 0.5) / norm
        if context not in states:
            return probability(context[1:], word)
        listed, left = states[context]
        return listed[word] if word in listed else left * probability(context[1:], word)

    for length in (1, 2, 3):
        follow = {}
        for run, n in runs.items():
            if len(run) == length + 1 and n >= 2:
                follow.setdefault(run[:-1], {})[run[-1]] = n
        for context, counts in follow.items():
            low = {w: probability(context[1:], w) for w in counts}
            listed = {w: (n + 4 * low[w]) / (runs[context] + 4) for w, n in counts.items()}
            left = max(1 - sum(listed.values()), 1e-9) / max(1 - sum(low.values()), 1e-9)
            gain = sum(n * math.log2(listed[w] / low[w]) for w, n in counts.items())
            gain += (runs[context] - sum(counts.values())) * math.log2(left)
            if gain > 0.5 * math.log2(runs[context] + 1) * (len(counts) + 1):
                states[context] = listed, left
    return probability, Counter(map(len, states)), known, total


@pytest.mark.parametrize("head", [0, 20, 10**6])
def test_suffix_tree_counts_and_sums_to_one(spark, head):
    rng = random.Random(4)
    follow = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}
    texts = []
    for _ in range(300):
        text = [rng.choice("abcdefgh")]
        while len(text) < 30:
            text.append(rng.choice(follow[text[-1]]))
        texts.append(" ".join(text))
    texts[:20] = ["a c h b d a g e"] * 20
    train = texts[:200] + [None, "Rare\u00e9"]
    tree = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    probability, states, expected, total = plain_tree(train)
    assert states[1] and states[2] and states[3]
    assert (tree.total, tree.distinct) == (total, len(expected))

    docs = dict(enumerate(texts[200:] + [None, "", "new A", texts[0]]))
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.id: r for r in suffix_tree.score_texts(rows, tree, head=head).collect()}
    for i, text in docs.items():
        row_words = words(text)
        assert got[i].n_tokens == len(row_words) and got[i].n_known == sum((w,) in expected for w in row_words)
        assert math.isclose(got[i].base_score, sum(math.log10(probability((), w)) for w in row_words), rel_tol=1e-9)
        row = (END, *row_words)
        score = sum(math.log10(probability(row[max(k - 3, 0):k], row[k])) for k in range(1, len(row)))
        assert math.isclose(got[i].score, score, rel_tol=1e-9)
    assert sum(got[i].score for i in range(100)) > 0.7 * sum(got[i].base_score for i in range(100))

    # In any context all words together, with one for those never seen, have the probability 1.
    for context in ((b"a",), (b"b", b"c"), (b"c", b"h", b"b")):
        assert math.isclose(sum(probability(context, w) for w, in [*expected, (b"never seen",)]), 1, rel_tol=1e-6)


@pytest.mark.parametrize("most", [0, 10**9])
def test_packed_runs_find_their_weights(spark, most):
    """In one range of codes and in many, of which some have texts or weights only."""
    rng = random.Random(5)
    codes = [rng.randrange(-2**63, 2**63) for _ in range(300)]
    weights = {c: (i % 2, i / 8, -i / 4) for i, c in enumerate(codes[:200])}
    texts = {row: rng.choices(codes[100:], k=row) for row in range(40)}
    found = suffix_tree.rare_sums(
        spark.createDataFrame([(row, b"".join(c.to_bytes(8, "little", signed=True) for c in runs))
                               for row, runs in texts.items()], "row long, runs binary"),
        spark.createDataFrame([(c, *w) for c, w in weights.items()], "code long, known int, base double, more double"),
        most).groupBy("row").sum("known", "base", "more").collect()
    expected = {row: tuple(map(sum, zip(*[weights[c] for c in runs if c in weights]))) for row, runs in texts.items()}
    assert {r[0]: tuple(r)[1:] for r in found} == {row: sums for row, sums in expected.items() if sums}


def test_suffix_tree_keeps_a_phrase_in_a_large_corpus(spark):
    filler = spark.range(100).selectExpr(
        "array_join(transform(sequence(1, 10000), x -> hex(xxhash64(id, x))), ' ') as text")
    phrase = spark.createDataFrame([("violet harbour lantern",)] * 3, "text string")
    tree = suffix_tree.fit(filler.unionByName(phrase))
    row = suffix_tree.score_texts(phrase.limit(1).selectExpr("1 as doc_id", "text"), tree).first()
    assert row.score > 0.5 * row.base_score


def test_secrets_are_told_from_harmless_runs(spark):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))  # invented keys
    good = [(1, f'set token = "{key(40)}" now') for _ in range(60)]
    bad = [(0, f"commit {key(40)} by them") for _ in range(60)] + [(0, "see internationalization/localization/words") for _ in range(60)]
    rows = spark.createDataFrame(good + bad + [(2, None), (3, "")], "doc_id long, text string")
    found = secrets.candidates(rows, frozenset({"international", "local", "words"}))
    assert found.count() == 180
    forest = secrets.train(found.selectExpr("features", "id as label"))
    out = secrets.scan(found, forest)
    assert {r.id for r in out.select("id").collect()} == {1} and out.count() == 60
    assert secrets.scan(found.limit(0), forest).count() == 0


@pytest.mark.parametrize("text,value", [  # all values are made up
    ("API_KEY=0a1b2c3d4e5f60718293", "0a1b2c3d4e5f60718293"), ("run token=Zk3vQ9xB7w now", "Zk3vQ9xB7w"),
    ('{"password": "h7!kQ@2#"}', "h7!kQ@2#"), ("passwd='a$b&c*d!e@f#g$h&i*'", "a$b&c*d!e@f#g$h&i*"),
    ("?token=abcdef12345&page=2", "abcdef12345"), ("auth: api_key=Q1w2E3r4T5,", "Q1w2E3r4T5"),
    ("secret => 'QUJDREVGR0hJSktMTU5PUA=='", "QUJDREVGR0hJSktMTU5PUA=="),
    ("Authorization: Bearer abcdefgh12345678xyz", "abcdefgh12345678xyz"),
    ('data "QUJDREVGR0hJSktMTU5PUA==" end', "QUJDREVGR0hJSktMTU5PUA=="), ("see postgres://admin:Zk3vQ9xB7w@db.host/x", "Zk3vQ9xB7w"), ("colour: greenish", None), ("password: short", None),
])
def test_secret_candidates_are_the_values_alone(text, value):
    spans = secrets.candidate_spans(text)
    assert [text[a:b] for a, b in spans] == ([value] if value else [])
    if value and "=" in text[:spans[0][0]]:
        numbers = dict(zip(secrets.FEATURES, secrets.features(value, text[:spans[0][0]], "", frozenset())))
        assert numbers["assigned"] and numbers["named"]


def held_out_forms(rng):
    """Invented secrets and harmless values in forms that the findings do not hold."""
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    mixed = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    secret = [f"redis://cache:{pick(mixed + '!*', 12)}@10.0.0.7:6379", f"they used glpat-{pick(mixed, 20)} for it",
              f"mail xoxb-{pick(mixed, 24)} to us", f'{{"client_secret": "{pick(mixed, 32)}"}}', f"set PGPASSWORD={pick(mixed, 11)} first"]
    harmless = [f'integrity="sha384-{pick(mixed + "+/", 64)}"', f"image@sha256:{pick('0123456789abcdef', 64)} was built",
                "see documentation/getting-started/installation.html", f"etag {pick('0123456789abcdef', 32)} of the page"]
    return secret, harmless


def test_secrets_in_forms_left_out_of_training(spark, documents):
    from pagegrid.llm.findings import made_up_findings

    rng, rows = random.Random(6), []
    for _ in range(20):
        for label, forms in zip((1, 0), held_out_forms(rng)):
            rows += [(f"{label} {i}", f"word before {text} and after") for i, text in enumerate(forms)]
    dictionary = secrets.common_words(documents)
    forest = secrets.train(made_up_findings(documents, dictionary))
    found = secrets.scan(secrets.candidates(spark.createDataFrame(rows, "doc_id string, text string"), dictionary), forest)
    hits = Counter(r.id for r in found.select("id").collect())
    assert sum(n for form, n in hits.items() if form[0] == "1") >= 90, hits
    assert sum(n for form, n in hits.items() if form[0] == "0") <= 8, hits


def test_no_secrets_without_findings(spark):
    from pagegrid.llm.findings import made_up_findings

    none = spark.createDataFrame([], "doc_id long, text string")
    forest = secrets.train(made_up_findings(none, frozenset()))
    assert forest is None and secrets.scan(secrets.candidates(none, frozenset()), forest).isEmpty()
