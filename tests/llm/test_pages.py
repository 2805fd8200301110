"""Page parsing, held-out accuracy of the labeller, and whole pages written for the test."""

import numpy as np
import pytest

from tidewise.llm.pages import block_vectors, blocks, extract_main_text, main_texts, trained_labeller, training_pages


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_blocks_decode_and_join_inline_markup():
    page = "<p>a<b>b</b> &amp; c&eacute;<br>d\n\t e<!-- <p>x --><script>var t='</p>';</script><li>f<li title='>'>g</ul><p>1 < 2"
    assert [b.text for b in blocks(page)] == ["ab & cé", "d e", "f", "g", "1 < 2"]
    assert blocks("") == [] and [b.text for b in blocks("plain &lt;b&gt;")] == ["plain <b>"]
    assert blocks("<script>never closed <p>x") == [] and blocks("<!-- open <p>x") == []


def test_head_without_an_end_tag():
    start = "<html><head><meta charset=utf-8><title>T</title><link rel=x><style>p{}</style>"
    for page in ("<body><p>a", "<BODY class=x><p>a</body>", "<p>a", "<img src=x>a", "\n a", "</head><body><p>a"):
        assert [b.text for b in blocks(start + page)] == ["a"]
    assert blocks(start + "<noscript><img src=x></noscript>\n<script>a</script>") == []


def test_labeller_on_unseen_pages(labeller):
    made = training_pages(150, seed=99)
    found = labeller.probabilities([block_vectors(b) for b, _ in made])
    assert np.mean(np.concatenate([(p >= 0.5) == (y == 1) for p, (_, y) in zip(found, made)])) > 0.97


ARTICLE = "".join(f"<p>Sentence {k} of a made-up article about the history of tides and harbours.</p>" for k in range(6))
PAGE = f"""<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav>
<div class="ad">Buy this now.</div><article><h1>Tides &amp; harbours</h1>{ARTICLE}</article>
<form><label>Your name</label><button>Send</button></form><footer>&copy; somebody</footer></body></html>"""


SENTENCES = ("The harbour wall was finished in 1871 after eleven years of work.", "Tides there rise by more than six metres, which made building slow.",
             "Local people paid a third of the cost themselves.", "In the winter of 1902 a storm broke the outer arm.",
             "Today the wall is a listed building and open to walkers.")


@pytest.mark.parametrize("name", ["story", "text", "page-body", "col-md-8", "c1", "wrapper", ""])
def test_article_in_a_container_whose_name_says_nothing(labeller, name):
    """Made-up pages: the article stays and what surrounds it goes, though only the words tell them apart."""
    article = f"<div class='{name}'><h1>The old harbour</h1>" + "".join(f"<p>{s}</p>" for s in SENTENCES) + "</div>"
    before = "<div><a href=/>Home</a> | <a href=/n>News</a></div><div>We use cookies to give you the best experience. Accept</div>"
    after = "<div><h3>3 comments</h3><div>Anna<p>Lovely piece, thank you!</p></div></div><div>Copyright 2021 Harbour Trust. All rights reserved.</div>"
    want = " ".join(("The old harbour", *SENTENCES))
    assert main_texts([article, before + article + after], labeller) == [want, want]


def test_late_words_count():
    one, other = (block_vectors(blocks("<p>" + "tide " * 5000 + last)) for last in ("harbour", "cookies"))
    assert (one != other).any()


def test_whole_pages(spark, labeller):
    want = "Tides & harbours " + " ".join(b.text for b in blocks(ARTICLE))
    assert main_texts([PAGE, "", PAGE], labeller) == [want, "", want]
    assert main_texts([PAGE.replace("</head>", "")], labeller) == [want]
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", want, len(want))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
