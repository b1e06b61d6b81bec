import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citelens.llm import quality_rules as Q

GOOD = "Every sentence of this made-up line has words and ends with a full stop."


OTHER = "Another one says something else, so that nothing here is repeated!"


def repeated_by_counting(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(5)})


def fields(text):
    return dict(zip([f.name for f in Q.REPORT], Q.judge(text)))


def test_counts_match_plain_counting(corpus):
    for text in corpus:
        report, words = fields(text), (text or "").encode().split()
        assert report["n_words"] == len(words)
        assert report["word_chars"] == sum(len(w.decode()) for w in words)
        assert report["n_repeat_words"] == repeated_by_counting(words)


def test_white_space_is_ascii_only():
    assert fields("a\u00a0b\u2003c\x1fd e\x0bf")["n_words"] == 3


def test_symbols_and_repeated_lines():
    report = fields("a # b | c <d>\n\n  \na # b | c <d>\nx\n")
    assert (report["n_symbols"], report["n_dup_lines"], report["n_lines"]) == (8, 1, 3)


@pytest.mark.parametrize("line", [
    "Home | About | Contact us.", "no full stop here", "Please accept cookies to go on.",
    "we### are### here***."])
def test_lines_that_are_no_running_text_go(line):
    report = fields(f"{GOOD}\n{line}\n{OTHER}")
    assert report["clean_text"] == f"{GOOD}\n{OTHER}"
    assert report["kept"] and report["n_removed_lines"] == 1


@pytest.mark.parametrize("line", [
    "They design in wood.", "She keeps a blog in French.", "Look it up in the catalog in the hall.",
    "Visitors who want to borrow a book have to log in at the desk, where the staff will help them."])
def test_prose_may_hold_words_of_boilerplate(line):
    assert fields(f"{GOOD} {line}")["kept"]
    assert fields(f"{GOOD}\n{line}\n{OTHER}")["n_removed_lines"] == 0


@pytest.mark.parametrize("line", ["Sign in.", "© 2020 Example. All rights reserved.",
                                  "Privacy policy - Terms of use - Log in to your account."])
def test_lines_of_boilerplate_go(line):
    assert fields(f"{GOOD}\n{line}\n{OTHER}")["clean_text"] == f"{GOOD}\n{OTHER}"


@pytest.mark.parametrize("width", [36, 50, 72])
def test_wrapped_prose_stays_whole(width):
    paragraphs = [textwrap.fill(f"{a} {b}", width) for a, b in ((GOOD, OTHER), (
        "The second paragraph is wrapped as well", "and its only sentence ends in the last line."))]
    text = "\n\n".join(paragraphs)
    assert fields(text)["kept"] and fields(text)["clean_text"] == text


@pytest.mark.parametrize("text", [
    "this text of one line has more than ten words but no mark at its end",
    "यह वाक्य केवल इस परीक्षण के लिए लिखा गया है।\nइसमें कोई और बात नहीं कही गई है।",
    "یہ جملہ صرف اس جانچ کے لیے لکھا گیا ہے۔\nاس میں کوئی اور بات نہیں ہے۔",
    "He says that this made-up order has the number\nthat follows here and was paid by card 4928"])
def test_sentences_without_a_latin_mark_stay(text):
    assert fields(text)["kept"] and fields(text)["clean_text"] == text


@pytest.mark.parametrize("menu", [
    "Home\nProducts\nAbout us\nContact", "Home Products Services About Blog Careers Press Legal Imprint Help",
    "red red shoes shoes blue blue shoes shoes green green shoes shoes",
    "home\nabout\nshop\nterms\nhelp\njobs\nnews\npress\nmaps\nsearch\nmore"])
def test_menus_go(menu):
    assert fields(f"{GOOD} {OTHER}\n\n{menu}\n\n{OTHER}")["clean_text"] == f"{GOOD} {OTHER}\n\n\n{OTHER}"


def test_documents_that_lose_too_much_are_rejected():
    table = "\n".join(f"cell{i} | cell | cell | cell" for i in range(9))
    assert not fields(f"{GOOD}\n{table}")["kept"]
    assert not fields(None)["kept"] and not fields("Too short.")["kept"]
    assert fields("So " + "very " * 30 + "tiring.")["base_failed"]


def test_columns_pass_through_also_with_clashing_names(spark):
    rows = spark.createDataFrame([(1, GOOD, "own", 5), (1, GOOD, "own", 5), (2, None, None, None)],
                                 "doc_id long, text string, report string, n_chars long")
    kept = Q.keep_clean(rows)
    assert kept.columns == rows.columns
    assert [tuple(r) for r in kept.collect()] == [(1, GOOD, "own", len(GOOD))] * 2
    assert Q.clean_documents(rows).select(F.sum(F.col("report.n_words"))).first()[0] == 28
    assert Q.keep_clean(rows.limit(0)).collect() == []
