"""Learned rules, classifiers, page texts and chat formatting on small inputs."""

import numpy as np
import pandas as pd

from matchcast.llm import chat, decision_list, quality, toxicity
from matchcast.llm.main_text import add_main_text, main_text
from matchcast.llm.text_stats import COUNTS


def test_rules_find_planted_thresholds(spark):
    random = np.random.default_rng(1)
    rows = {"a": random.random(3000), "b": random.random(3000)}
    bad = (rows["a"] > 0.8) | ((rows["b"] < 0.3) & (rows["a"] < 0.4))
    rules = decision_list.learn_rules(rows, bad)
    frame = spark.createDataFrame(pd.DataFrame(rows | {"bad": bad})).withColumn("kept", decision_list.keeps(rules))
    assert frame.where("kept = bad").count() < 60
    assert spark.range(2).select(decision_list.keeps([])).distinct().count() == 1


def test_quality_on_unseen_rows(spark):
    random = np.random.default_rng(2)
    counts = pd.DataFrame({c: np.full(2000, 75) for c in COUNTS})
    counts["n_symbols"] = random.integers(0, 200, 2000)
    counts["label"] = (counts["n_symbols"] < 80).astype(int)
    model = quality.fit_quality(spark.createDataFrame(counts[:1500]))
    unseen = counts[1500:]
    right = (model.score(unseen[COUNTS].to_numpy()) >= 0.5) == unseen["label"].to_numpy(bool)
    assert right.mean() > 0.95
    assert quality.fit_quality(spark.createDataFrame(counts).limit(0)).score(np.zeros((1, len(COUNTS))))[0] == 0.5


def test_isotonic():
    assert quality.isotonic(np.array([1.0, 3, 2, 4]), np.ones(4)).tolist() == [1, 2.5, 2.5, 4]


def test_toxic_words_are_tagged(spark):
    random = np.random.default_rng(3)
    toxic = (random.random(600) < 0.3).astype(int)
    texts = [" ".join([f"w{random.integers(500)}" for _ in range(30)] + ["nasty"] * t + ["end."]) for t in toxic]
    model = toxicity.fit_toxicity(texts, toxic)
    docs = spark.createDataFrame([(1, "Ünder w1 Nasty w2"), (2, "w3 w4 w5"), (3, None), (4, "")], "doc_id long, text string")
    found, name = toxicity.add_toxicity(docs, model)
    rows = {r["doc_id"]: r[name] for r in found.collect()}
    assert rows[1]["score"] > 0.9 and (rows[1]["starts"], rows[1]["ends"]) == ([9], [14])
    assert all(rows[i]["score"] < 0.1 and rows[i]["starts"] == [] for i in (2, 3, 4))


def test_marginals_match_enumeration():
    random = np.random.default_rng(4)
    model = toxicity.ToxicModel(random.normal(size=toxicity.WEIGHTS + 1), random.normal(size=(2, 2)), np.zeros(1), np.zeros(1))
    features = random.integers(0, 1000, (5, 7))
    chance, _ = model.marginals(features, np.array([True, False, False, True, False]))
    force, total, one = model.weights[features].sum(1), 0.0, np.zeros(3)
    for states in np.ndindex(2, 2, 2):
        weight = np.exp(sum(force[i] for i in range(3) if states[i]) + model.moves[states[0], states[1]] + model.moves[states[1], states[2]])
        total += weight
        one += weight * np.array(states)
    assert np.allclose(chance[:3], one / total)


def test_main_text(spark):
    story = "".join(f"<p>Paragraph {i} of a story that goes on &amp; on, with many words in it.</p>" for i in range(5))
    page = (f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            f"<article><h1>Title</h1>{story}<div class='ad'>Buy</div><p>End.</p></article><section id=comments><p>First!</p></section>"
            "<script>var a='<p>no</p>'</script><footer>&copy; Us</footer></body></html>")
    lines = main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-1] == "End." and len(lines) == 7 and "on & on" in lines[1]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "plain words"), (4, "<p>open <b>tags"), (5, "<nav>menu</nav>")], "page_id long, html string")
    assert [r["text"] for r in add_main_text(odd).orderBy("page_id").collect()] == ["", "", "plain words", "open tags", ""]


def paragraphs(*sizes):
    return "".join(f"<p>{str(size).ljust(size, 'x')}</p>" for size in sizes)


def test_main_text_keeps_short_blocks_beside_a_long_one():
    quote = f"<blockquote>{paragraphs(2000)}</blockquote>"
    story = f"<h1>A title of some words</h1>{paragraphs(80)}{quote}{paragraphs(90, 100, 91)}"
    sections = f"<section>{paragraphs(70)}</section><section>{paragraphs(3000)}<section>{paragraphs(60)}</section></section>"
    cells = f"<table><tr><td>{paragraphs(50)}</td><td>{paragraphs(2500)}</td></tr></table>"
    for body, blocks in ((story, 6), (sections, 3), (cells, 2), (paragraphs(900, 30, 31, 32, 33, 800), 6)):
        for page in (f"<article>{body}</article>", f"<main><div>{body}</div></main>", f"<div>{body}</div>"):
            assert len(main_text(f"<body><div>Elsewhere</div>{page}<div>Imprint</div></body>").split("\n")) == blocks
        assert len(main_text(f"<body><nav>Menu</nav>{body}</body>").split("\n")) == blocks


def test_main_text_keeps_elements_whose_names_only_contain_a_listed_word():
    story = (f"<h2 id='search'>Search</h2>{paragraphs(300)}<h2><span id='menu'>Menu</span></h2>"
             f"<section id='related-work'>{paragraphs(200)}</section><p class='ad'>Buy</p><div class='share-buttons'>Share</div>")
    article = f"<article>{story}</article>"
    for page in (f"<div class='content has-sidebar'>{article}</div>", f"<div class=no-sidebar>{article}</div>",
                 f"<form><div class='sidebar'>{article}<div class='sidebar'>Aside</div></div></form>", f"<main>{story}</main>",
                 f"<div class='with-footer'>{story}</div>"):
        lines = main_text(f"<body><div class='site-footer'>Us</div>{page}</body>").split("\n")
        assert [line[:6].strip("x") for line in lines] == ["Search", "300", "Menu", "200"]
    assert main_text("<p class='ad'>Buy<p>All that <b>follows") == "Buy\nAll that follows"


def test_chat_round_trip(spark):
    # Invented turns; some texts imitate the template's own marks.
    turns = [(1, 1, "user", "a<|turn|>b\\"), (1, 2, "user", "<\\|<\\\\||<"), (1, 3, "assistant", "<|end|>"), (1, 3, "assistant", "x<"),
             (2, None, None, None)]
    made = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r[0]: r[1:] for r in made.select("conv_id", chat.read_turns(chat.F.col("formatted")),
                                              chat.read_loss(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()}
    assert [tuple(t) for t in read[1][0]] == [t[2:] for t in turns[:4]] and read[1][1] == "<|end|>x<"
    assert [tuple(t) for t in read[2][0]] == [("", "")] and read[2][1] == ""
