"""Operators on single texts, against plain versions of what they promise."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookdiff.llm import bpe, language, main_text, passages, personal_data, toxicity

DOCS = "doc_id long, text string, lang string, n long, score string, spans int"
# Made up for the tests: nulls, empty and white-space texts, a repeated row and clashing column names.
ODD = [
    (1, None, "en", 1, "x", 1),
    (2, "", "en", 1, "x", 1),
    (3, " \n\t", None, 1, "x", 1),
    (4, "The cat sat, as cats do.", "en", 1, "x", 1),
    (4, "The cat sat, as cats do.", "en", 1, "x", 1),
    (None, "Der Hund schläft.", "de", None, None, None),
    (5, "12 34!", "en", 1, "x", 1),
    (6, "word " * 60_000 + "a" * 30_000, "en", 1, "x", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_tree_equals_encoding_the_whole_text():
    tree = bpe.ByteBpe(bpe.rank_file(), leaf=3)
    signs = ["a", "s", " ", "\n", "'", "'s", "1", "é", "日", "\t", "!", "ll", "\x1c", "\xa0", "𝒳", "́", ".", "。", "が", "한"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(40)))
        ids = tree.encode(text)
        assert ids.tolist() == tree._encoding.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_bpe_round_trip_of_odd_rows(odd, none):
    rows = odd.select("text", bpe.encode("text").alias("ids")).select("text", "ids", bpe.decode("ids").alias("back")).collect()
    assert len(rows) == len(ODD)
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)
    assert none.select(bpe.encode("text").alias("ids")).count() == 0


def plain_personal_data(text):
    """The four patterns as plain searches."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c not in " -"]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


@pytest.mark.parametrize("signs", ["a@.b-1 ", "0123456789 -.+()", "1.2+@a ", "é@.1+ a"])
def test_undisguised_personal_data_equals_plain_searches(signs):
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(45)))
        assert personal_data.find_plain(text) == plain_personal_data(text)


# Made up for the test: identifiers behind disguises.
@pytest.mark.parametrize(
    "text, kind, source",
    [
        ("write ann [at] mail [dot] example (dot) org now", "email", "ann [at] mail [dot] example (dot) org"),
        ("ann at mail dot example dot org", "email", "ann at mail dot example dot org"),
        ("aпn", None, None),
        ("at xо@mаil.org.", "email", "xо@mаil.org"),
        ("four zero four one eight nine four nine seven four six zero eight seven nine five", "card", None),
        ("４０４１８９４９７４６０８７９５ ok", "card", "４０４１８９４９７４６０８７９５"),
        ("ring plus one five five five two one two three four five six", "phone", "plus one five five five two one two three four five six"),
        ("one nine two dot one six eight dot one dot seven", "ip", None),
        ("look at example.org, not at noon dot", None, None),
    ],
)
def test_disguised_personal_data_is_found_at_its_source(text, kind, source):
    found = [(k, text[a:b]) for a, b, k in personal_data.find_disguised(text, [])]
    assert found == ([(kind, source or text)] if kind else [])


# Made up for the test: identifiers of which a part is undisguised and looks whole.
PARTLY_DISGUISED = [
    ("jоhn.smith@mail.example.com", "email", "hn.smith@mail.example.com"),
    ("john@mail.exаmple.com", "email", "john@mail.ex"),
    ("ann [dot] lee@mail.example.com", "email", "lee@mail.example.com"),
    ("+49 30 1234567 eight nine", "phone", "+49 30 1234567"),
]


def test_partly_disguised_personal_data_is_found_and_redacted_whole(spark):
    texts = spark.createDataFrame([(f"ask {whole}, please",) for whole, _, _ in PARTLY_DISGUISED], "text string")
    rows = texts.select("text", personal_data.find("text").alias("spans"), personal_data.redact("text").alias("clear")).collect()
    for row, (whole, kind, part) in zip(rows, PARTLY_DISGUISED):
        found = {(s["kind"], row["text"][s["start"] : s["end"]], s["disguised"]) for s in row["spans"]}
        assert found == {(kind, whole, True), (kind, part, False)}
        assert row["clear"] == f"ask <{kind}>, please"


def test_personal_data_of_odd_rows(odd, none):
    assert odd.where(F.size(personal_data.find("text")) > 0).count() == 0
    kept = odd.select("text", personal_data.redact("text").alias("clear")).collect()
    assert all(r["text"] == r["clear"] for r in kept)
    assert none.select(personal_data.find("text")).count() == 0


def test_long_runs_are_searched_in_linear_time():
    for text in ("1" * 200_000, "a" * 200_000, "a@" * 50_000, "one " * 50_000, "+1(" * 50_000, "one" + " " * 1_000_000 + "[", "[at] " + " " * 1_000_000 + "(dot)"):
        personal_data.find_disguised(text, personal_data.find_plain(text))
    for page in ("<" * 200_000, '<a "' * 50_000, "<div>" * 50_000 + "x", "<b>" * 50_000 + "<p>x" * 2000):
        main_text.extract_text(page)


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
<div class="cookie-notice">We use cookies, yes, really, all of them.</div>
%s
<aside>Side, by, side.</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", 'div class="content"'])
def test_only_the_article_is_extracted(tag):
    body = (
        f"<{tag}><h2>A title</h2><p>One,\n two &amp; three.<p>Second <b>bold <a href=x>link</a></b> text, &eacute;"
        '<ul><li>first<li>second</ul><form>Name <input></form><div class="ad">Buy, buy, buy.</div>'
        f'<div id="comments"><p>Nice, very nice, a very nice post.</div></{tag.split()[0]}>'
    )
    expected = "A title\n\nOne, two & three.\n\nSecond bold link text, é\n\nfirst\n\nsecond"
    assert main_text.extract_text(PAGE % body) == expected


LONG = "One long paragraph, with commas, that tells the story of this page. " * 6


@pytest.mark.parametrize("around", ["%s", "<main>%s</main>"])
def test_marked_teasers_do_not_replace_the_text(around):
    teasers = "<article><h3><a href=/b>Other</a></h3><p>Another story, in short.</p></article>" * 4
    body = around % f"<div><p>{LONG}</p><p>{LONG}</p></div><div>{teasers}</div>"
    assert main_text.extract_text(PAGE % body).startswith(f"{LONG.strip()}\n\n{LONG.strip()}")
    parts = "".join(f"<article><section><p>{i} {LONG}</p></section></article>" for i in range(4))
    assert main_text.extract_text(PAGE % (around % parts)).count(LONG.strip()) == 4


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_form_around_the_page_keeps_its_text(tag):
    search = "<div><label for=q>Search for</label><input id=q><select><option>All</select><button>Go</button></div>"
    text = f"<{tag}><p>{LONG}</p><p>Short end.</p></{tag}>"
    expected = f"{LONG.strip()}\n\nShort end."
    assert main_text.extract_text(f"<body><form id=form1>{PAGE % (search + text)}</form>") == expected
    assert main_text.extract_text(PAGE % f"<form>{search}{text}</form>") == expected
    halves = f"<form><p>{LONG}</p><p>Short end.</p></form>" * 2
    assert main_text.extract_text(PAGE % f"<{tag}>{halves}</{tag}>") == f"{expected}\n\n{expected}"


@pytest.mark.parametrize("section", ["<div>%s</div>", "<div><div>%s</div></div>"])
def test_short_sections_beside_the_text_are_kept(section):
    lead, end = "A short lead, in one line.", "A closing word."
    links = "<div><p><a href=/b>Another page</a></p><p><a href=/c>And one more</a></p></div>"
    parts = [f"<p>{lead}</p>", f"<p>{LONG}</p>" * 5, f"<ul><li>{end}</li></ul>"]
    body = f"<div>{''.join(section % part for part in parts)}{links}</div>"
    assert main_text.extract_text(PAGE % body) == "\n\n".join([lead, *[LONG.strip()] * 5, end])


def test_pages_without_markup_or_text():
    assert main_text.extract_text("") == main_text.extract_text("<nav>a</nav><script>b") == ""
    assert main_text.extract_text("a < b &lt; c") == html.unescape("a < b &lt; c")


def test_main_text_of_odd_rows(odd, none):
    texts = [r[0] for r in odd.orderBy("doc_id", "text").select(main_text.main_text("text")).collect()]
    assert texts[1:4] == ["", "", ""]
    assert none.select(main_text.main_text("text")).count() == 0


ITEMS = [(7, "The quick brown fox jumps over the lazy dog while nobody in the old town looks up."), (8, "short")]


def test_passages_are_found_up_to_the_edit_budget():
    index = passages.PassageIndex(ITEMS)
    item, rng, budget = ITEMS[0][1], random.Random(3), len(ITEMS[0][1]) // 10
    for _ in range(300):
        changed = list(item.upper() if rng.random() < 0.3 else item)
        for _ in range(rng.randint(0, budget)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        before = "".join(rng.choice("abc d\n") for _ in range(rng.randrange(200)))
        (found,) = index.search([before + "".join(changed) + " and so on"])[0]
        assert found[0] == 7 and abs(found[1] - len(before)) <= budget and found[3] <= budget


def test_parts_of_items_and_other_texts_are_no_passages():
    item = ITEMS[0][1]
    assert passages.PassageIndex(ITEMS).search([item[:60], item[30:], "", "shor", item[::-1]]) == [[]] * 5


def fewest_edits(item, text):
    """Of all parts of ``text``, how many edits the nearest one is from ``item``; by the full table."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(item, 1):
        above, row = row, [i]
        for j, found in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (wanted != found)))
    return min(row)


@pytest.mark.parametrize("max_edits", [0.1, 0.3])
def test_items_of_any_length_get_all_their_edits(max_edits):
    rng, hits = random.Random(8), 0
    for turn in range(1500):
        item = "".join(rng.choices("abcdefgh ", k=turn % 40 + 1))
        budget, changed = int(max_edits * len(item)), list(item)
        for _ in range(rng.randint(0, budget + 2)):
            at = rng.randrange(len(changed) + 1)
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
        text = "".join([*rng.choices("abcxyz", k=rng.randrange(30)), *changed, *rng.choices("xyz", k=rng.randrange(9))])
        (found,) = passages.PassageIndex([(1, item)], max_edits).search([text])
        assert bool(found) == (fewest_edits(item, text) <= budget)
        hits += bool(found)
    assert 500 < hits < 1450


def test_very_frequent_short_items_take_linear_time():
    (found,) = passages.PassageIndex([(1, "e")]).search(["e " * 100_000])
    assert len(found) == 100_000


def test_passages_of_odd_rows_and_large_benchmarks(spark, odd, none):
    docs = odd.union(spark.createDataFrame([(9, "x " + ITEMS[0][1], "en", 1, "x", 1)] * 2, DOCS))
    items = spark.createDataFrame([(None, "no id but text"), (1, None), (2, ""), *ITEMS, (3, "The cat sat, as cats do.")], "item_id long, text string")
    for chars in (passages.ITEM_CHARS, 30):
        found = passages.find_passages(docs, items, item_chars=chars).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in found] == [(4, 3, 0, 0)] * 2 + [(9, 7, 2, 0)] * 2
        kept = passages.without_passages(docs, items, item_chars=chars)
        assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert passages.find_passages(none, items).count() == 0
    assert passages.find_passages(docs, items.where("false")).count() == 0


def test_word_chances_sum_over_all_segmentations():
    pieces = ("▁", "▁a", "a", "b", "ab", "▁ab", "ba")
    chances = np.random.default_rng(4).random((len(pieces), 2))
    model = language.PieceModel(("x", "y"), pieces, chances / chances.sum(0))

    def total(word):
        if not word:
            return np.ones(2)
        known = sum(
            (model.chances[i] * total(word[len(p) :]) for i, p in enumerate(pieces) if word.startswith(p)), np.zeros(2)
        )
        return known + language.STRANGE * total(word[1:])

    words = ["a", "ab", "abba", "babab", "c", "acb"]
    expected = [np.log(total("▁" + w)) for w in words]
    assert np.allclose(language.Scorer(model).log_chances(words), expected)


def test_languages_of_odd_rows(odd, none):
    model = language.train(odd)
    assert model.languages == ("de", "en")
    found = [(r["text"], r["r"]["lang"]) for r in odd.select("text", language.identify("text", model).alias("r")).collect()]
    assert {lang for text, lang in found if not re.search("[a-z]", text or "")} == {"und"}
    assert ("Der Hund schläft.", "de") in found and ("The cat sat, as cats do.", "en") in found
    empty = language.train(none)
    assert odd.where(language.identify("text", empty).getField("lang") != "und").count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(docs.where("crc32(cast(doc_id as string)) % 5 != 0"))
    found = docs.where("crc32(cast(doc_id as string)) % 5 = 0").select("lang", language.identify("text", model).alias("r"))
    assert found.where("r.lang = lang").count() >= 0.97 * found.count()


def test_toxicity_learns_sentences_from_document_labels(spark, odd, none):
    # Made up for the test: two invented insults, one of them inflected.
    rng = random.Random(5)
    words = ["tree", "river", "stone", "cloud", "house", "paper", "light"]
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(words, k=6)) for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += rng.choice([" zonkhead", " blarg" + rng.choice(["er", "ist", "en"])])
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("doc_id", "text", toxicity.score("text", model).alias("r")).collect()
    assert all((r["r"]["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found)
    for r in found:
        for span in r["r"]["offending"]:
            assert re.search("zonkhead|blarg", r["text"][span["start"] : span["end"]])
    scores = [r[0] for r in odd.select(toxicity.score("text", model).getField("score")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    untaught = toxicity.train(none, labels)
    assert odd.where(toxicity.score("text", untaught).getField("score") >= 0.5).count() == 0


def test_plain_words_make_no_address_of_a_sentence():
    # Made-up addresses and times.
    for text in ("We open at 9 dot 30 sharp", "meet at noon dot 5 people came"):
        assert personal_data.find_disguised(text, personal_data.find_plain(text)) == []
    assert personal_data.find_disguised("ann at example dot com", [])[0][:2] == (0, 22)


@pytest.mark.parametrize("name", ["elementor-widget", "widget-area", "social-science", "comment-enabled post", "share-page"])
def test_a_misleading_name_around_the_article_keeps_it(name):
    page = f'<body><nav>Menu</nav><div class="{name}"><p>{LONG}</p><p>Short end.</p><div class="comments"><p>Nice, very nice.</p></div></div></body>'
    assert main_text.extract_text(page) == f"{LONG.strip()}\n\nShort end."


def test_parts_each_in_a_widget_of_their_own():
    parts = [f"{LONG}{i}" for i in range(6)]
    page = "".join(f'<div class="elementor-element elementor-widget"><p>{p}</p></div>' for p in parts)
    assert main_text.extract_text(f"<body><div>{page}</div></body>") == "\n\n".join(parts)


def test_a_quote_within_an_unquoted_value_is_no_string():
    page = f"<body><div><p>{LONG}</p><img alt=Don't src=a><p>It's {LONG}</p><p>{LONG}</p></div></body>"
    assert main_text.extract_text(page) == "\n\n".join([LONG.strip(), f"It's {LONG}".strip(), LONG.strip()])
    assert main_text.extract_text('<div><p title="a > b">Text.</p></div>') == "Text."


def test_an_open_drawing_ends_at_the_next_block():
    page = f"<body><div><p>{LONG}</p><svg><path d=x><text>Logo</text><p>{LONG}</p></div></body>"
    assert main_text.extract_text(page) == f"{LONG.strip()}\n\n{LONG.strip()}"


def test_all_rows_of_a_layout_are_read():
    row = '<div class="row"><div class="text"><p>%s</p></div><div class="side"><a href=x>Elsewhere</a></div></div>'
    page = f"<body><div>{row % (LONG + 'one')}{row % (LONG + 'two')}</div></body>"
    assert main_text.extract_text(page) == f"{LONG}one\n\n{LONG}two"


@pytest.mark.parametrize("seed", range(20))
def test_articles_among_other_blocks_are_found_whole(seed):
    """Pages put together from known blocks; those of the article must come out, and nothing else."""
    rng = random.Random(seed)
    words = "lorem ipsum dolor sit amet, consectetur elit, sed do eiusmod tempor".split()
    story = [" ".join(rng.choices(words, k=rng.randint(8, 120))) + "." for _ in range(rng.randint(2, 12))]
    other = [
        "<nav><ul><li><a href=/>Home</a></ul></nav>", '<div class="sidebar"><p>About us, and more.</p></div>', "<footer>Imprint</footer>",
        '<div id="cookie-notice">We use cookies.</div>', "<aside><p>Read this, too.</p></aside>", "<script>var p = '<p>no</p>'</script>",
        '<div class="comments"><p>First!</p><p>Great, thanks.</p></div>', "<form><label>Mail</label><input></form>",
    ]
    body = [f"<{rng.choice(['p', 'p', 'h2', 'blockquote'])}>{text}" for text in story]
    tag = rng.choice(["article", "main", "div", 'div class="post"'])
    before, after = (rng.sample(other, rng.randint(0, 5)) for _ in range(2))
    closed = [f"{b}</{re.match('<([a-z0-9]+)', b)[1]}>" for b in body]
    page = f"<html><body>{''.join(before)}<{tag}>{''.join(closed)}</{tag.split()[0]}>{''.join(after)}</body></html>"
    assert main_text.extract_text(page) == "\n\n".join(story)
