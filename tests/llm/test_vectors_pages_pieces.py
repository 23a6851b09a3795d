"""Vector, page and tokenizer operators on small rows built here."""

import os

import numpy as np
import sentencepiece

from tessera.llm import nearest
from tessera.llm.embedding_dedup import near_duplicate_vectors
from tessera.llm.main_text import common_lines, main_text, page_lines
from tessera.llm.nearest import top_inner_products
from tessera.llm.pieces import PieceCodec, encoded_pieces

VECTORS = "vec_id long, embedding array<float>, node string, n string"


def _vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + rng.standard_normal(16) * 0.06 * (i % 5)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(500 + i, rows[7][1]) for i in range(10)]
    odd = [(600, None), (650, []), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] * 16), (None, rows[3][1])]
    frame = spark.createDataFrame([(*r, "a", "b") for r in rows + odd], VECTORS)
    return rows, odd, frame


def test_near_duplicates_match_brute_force(spark):
    rows, odd, frame = _vectors(spark)
    got = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    points = np.array([v for _, v in rows], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    close = points @ points.T >= 0.95
    links = close.sum(axis=1) - 1
    assert sum(got[i].n_links for i, _ in rows) >= 0.98 * links.sum() > 0
    assert all(got[i].n_links <= n for (i, _), n in zip(rows, links))
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.array([label[near].min() for near in close])
    assert np.mean([got[i].component_id == rows[k][0] for (i, _), k in zip(rows, label)]) > 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd if i is not None)


def test_top_matches_equal_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 100)
    monkeypatch.setattr(nearest, "PAGE", 8)
    rows, _, frame = _vectors(spark)
    whole = np.floor(256 * np.array([v for _, v in rows], float)).astype(int)
    want = set()
    for (own, _), query in zip(rows, whole):
        if own % 50 == 0:
            best = sorted((-int(s), i) for (i, _), s in zip(rows, whole @ query) if i != own)[:5]
            want |= {(own, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_inner_products(frame).collect()} == want


def test_main_text(spark):
    # Made-up pages.
    shared = "<p>Welcome to our shop</p><div>All rights</div>"
    rows = [(1, "http://a.x/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p class=ad>Buy<p>one\n two<br>three</article><footer>F</footer>"),
            (2, "http://b.x/1", f"{shared}<p>First story of the day</p><p>with more text than the frame of the page has</p>"),
            (3, "http://b.x/2", f"{shared}<p>Second story of the day</p><p>also with more text than the frame of the page</p>"),
            (4, None, None), (5, "http://a.x/9", ""), (6, "bad url", "<script>var a='</p>'</script>plain <b>te</b>xt")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "A & B\none two three" and got[4] == got[5] == "" and got[6] == "plain text"
    assert got[2] == "First story of the day\nwith more text than the frame of the page has"
    assert got[3] == "Second story of the day\nalso with more text than the frame of the page"
    assert common_lines(list("xabcay"), list("abzca")) == {1, 2, 3, 4}


def test_main_text_of_ordinary_html():
    # Made-up pages with omitted end tags, telling class names and teasers.
    lines = lambda html: page_lines(html)[0]
    assert lines("<html><head><title>T</title><meta a=b><body><p>Story") == ["Story"]
    assert lines("<head><script>x</script><p>Story</p>") == ["Story"]
    assert lines("<div class='content has-sidebar'><p>Story</p></div>") == lines("<div id='no-ads'><p>Story</p></div>") == ["Story"]
    assert lines("<div class='page sidebar'><nav>N</nav><main><p>Story</p></main></div>") == ["Story"]
    assert lines("<div class=site-nav>Menu</div><p>Story</p><div id=comments><p>Nice!</p></div>") == ["Story"]
    assert lines("<main><p>The whole long story</p><article>Teaser</article></main>") == ["The whole long story"]


def test_site_text_goes_whatever_the_partitions(spark):
    # Made-up site: pages share a frame, and each comes in several copies.
    rng, frame = np.random.default_rng(7), "<p>Welcome to our shop</p>{}<div>All rights are reserved by us</div>"
    story = lambda: " ".join(f"w{n}" for n in rng.integers(0, 999, 30))
    own = [story() for _ in range(40)]
    rows = [(i, f"http://h.x/{i % 40:02}/{i // 40}", frame.format(f"<p>{own[i % 40]}</p>")) for i in range(160)]
    rows += [(900, "http://alone.x/", frame.format("<p>Only page</p>")), (900, "http://alone.x/", frame.format("<p>Only page</p>"))]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, lines string")
    for parts in (1, 8, 40):
        got = main_text(pages.repartition(parts)).collect()
        assert len(got) == 162 and all(r.text == own[r.page_id % 40] for r in got if r.page_id < 900)
        assert all(r.text == "Welcome to our shop\nOnly page\nAll rights are reserved by us" for r in got if r.page_id == 900)
    assert main_text(pages.limit(0)).count() == 0


def test_marked_articles_are_compared_with_neighbours(spark):
    # Made-up site: every page marks the same advice as an article; the story stands beside it.
    story = lambda word: " ".join(f"{word}{n}" for n in range(40))
    box = "<article><p>Ten tips for your garden</p></article>"
    rows = [(i, f"http://h.x/{i}", f"{box}<p>All our news</p><p>{story(word)}</p>") for i, word in enumerate("abc")]
    rows += [(i, f"http://g.x/{i}", f"<article><p>From our reporter</p><p>{story(word)}</p></article><p>{word}</p>")
             for i, word in enumerate("abc", 10)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: story(word) for i, word in enumerate("abc")} | {
        i: f"From our reporter\n{story(word)}" for i, word in enumerate("abc", 10)}


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    rng = np.random.default_rng(5)
    letters = list("abetinorsh  ▁.,\n日éüß0123")
    texts = ["", " ", "  a  b ", "日本語 🙂", " " * 40 + "x", "a" * 3000, "<s> </s>", "\t\n\x00"]
    texts += ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert codec.encode(text) == np.array(ids, "<u4").tobytes() and codec.decode(ids) == library.decode(ids)
    codec.forget()  # nothing that texts brought in stays with the worker process
    assert not codec.edges and not any(f.cache_info().currsize for f in (codec.unit, codec.part, codec.fits))
    assert codec.encode("a b") == np.array(library.encode("a b", add_bos=True, add_eos=True), "<u4").tobytes()
    frame = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encoded_pieces(frame, path).collect()}
    assert got[1].decoded == "a b" and got[2].n_tokens == 2 and got[2].decoded == ""
