"""Near duplicates, benchmark leaks, quality, toxicity and page text on small made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest

from terraloom.llm import (components, decontaminate, line_quality, near_duplicates, page_text,
                           quality_rules, toxicity, wrappers)
from terraloom.llm.crf import LineCrf
from terraloom.llm.gru import WindowGru
from terraloom.llm.lines import describe

random.seed(5)
SYLLABLES = "ba ko ri ten mu sa lor vi qua pel dro ni".split()


def prose(words):
    made = ["".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(made[k:k + 12]).capitalize() + "." for k in range(0, words, 12))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("few", [0, components.FEW])
def test_components_of_chains_stars_and_loops(spark, few):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = components.connected_components(
        spark.createDataFrame(links, "a long, b long"), few)
    assert dict(map(tuple, found.collect())) == {
        **{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}}


def test_near_duplicates_match_comparing_all_pairs(spark, empty):
    texts = [None, "", " ", "one two", "one  two", "one three"]
    for _ in range(12):
        text = prose(120).split()
        texts.append(" ".join(text))
        for _ in range(random.randint(0, 6)):
            changed = text[:]
            for _ in range(random.randint(0, 6)):
                changed[random.randrange(len(changed))] = "changed"
            texts.append("  ".join(changed))
    random.shuffle(texts)
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").split() for t in texts)]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "one two", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, band int")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {**dict(enumerate(classes)), None: None}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *classes}
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_near_duplicates_among_many_texts_just_below_the_limit(spark):
    """Made-up texts from one template share 0.78 of their shingles, those of a pair 0.81."""
    shared, texts = [f"form{k}" for k in range(267)], []
    for i in range(400):
        own = [f"own{i}x{k}" for k in range(37)]
        if i >= 360:
            own[:5] = texts[i - 360].split()[267:272]
        texts.append(" ".join(shared + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.duplicate_classes(docs).collect()
    assert dict(map(tuple, found)) == {i: i - 360 * (i >= 360) for i in range(400)}


def test_near_duplicates_that_repeat_a_line_unequally_often(spark):
    """Made-up pairs with equal sets of shingles: one text holds a line 300 times, the other twice."""
    texts = []
    for i in range(30):
        line, rest = " ".join(f"l{i}x{k}" for k in range(8)), " ".join(f"r{i}x{k}" for k in range(60))
        texts += [" ".join([line] * times + [rest]) for times in (300, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    assert found == {i: i - i % 2 for i in range(60)}


def test_links_of_large_classes_match_comparing_all_members(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    base = prose(80).split()
    rows = []
    for k in range(30):
        words = list(base)
        for at in random.sample(range(80), k % 4):
            words[at] = f"new{k}"
        rows.append((k, 0 if k < 20 else k, " ".join(words)))
    sets = {k: set(near_duplicates.shingles([text])[1].tolist()) for k, _, text in rows}
    alike = {(a, b) for a in sets for b in sets
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    pairs = [(0, k) for k in range(20, 30)]
    found = near_duplicates.links_of_classes(
        spark.createDataFrame(pairs, "of_a long, of_b long"),
        spark.createDataFrame(rows, "doc_id long, class long, text string"), 0.8).collect()
    assert {(r.a, r.b) for r in found} <= alike
    assert {r.b for r in found} == {b for _, b in pairs if any((a, b) in alike for a in range(20))}


def test_rows_with_one_id_join_the_classes_of_their_texts(spark):
    texts = [f"t{k} " * 3 + "and some more words" for k in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[1]), (4, texts[2]), (4, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    assert found == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (4, 4)]


def test_leaks_with_other_numbers_and_names(spark, empty):
    question = ("A train leaves Paris at 10 km per hour and John Smith walks 10 km to the station "
                "before the train arrives there.")
    same = question.replace("10", "35").replace("Paris", "Rome").replace("John Smith", "Anna")
    mixed = question.replace("10 km per", "35 km per").replace("walks 10", "walks 77")
    rows = [(1, prose(50) + " " + question + " " + prose(20)), (2, "Well. " + same), (3, prose(300)),
            (4, None), (5, ""), (6, mixed), (None, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (10, "Too short."), (11, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9), (6, 9), (None, 9)}
    assert found[2, 9] > found[6, 9]  # the two distances of the question became two numbers
    assert {r.doc_id for r in decontaminate.keep_unleaked(docs, items).collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(empty, items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def leaked(items, texts):
    found = decontaminate.Benchmark(list(range(len(items))), items).leaks(texts, 0.5)
    return set(zip(found["text"], found["item"]))


def test_leaks_of_questions_whose_sentences_begin_with_names():
    question = ("Alice is 7 years older than Beth. Beth is 3 years older than Carol. Carol is 12. "
                "How old is Alice?")
    other = question
    for old, new in (("Alice", "Zoe"), ("Beth", "Yann"), ("Carol", "Xenia"), ("7", "4"), ("12", "30")):
        other = other.replace(old, new)
    assert leaked([question], [other, "It rained. " + other, prose(200), ""]) == {(0, 0), (1, 0)}


def test_leaks_of_items_with_few_plain_words():
    items = ["What is 37 * 14?", "Solve 3x + 5 = 20 for x.", "水的沸点是多少？", "Who is John Smith?", "?"]
    texts = [f"Some words before. {item} And after." for item in items[:4]]
    texts += ["What is 38 * 14?", "请问水的沸点是多少呢", "Who is John Doe?", ""]
    assert leaked(items, texts) == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 2)}


def test_field_agrees_with_all_paths():
    rng = np.random.default_rng(1)
    field = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, bounds = rng.normal(size=(9, 3)), np.array([0, 4, 5, 9])
    share, best = field.marginals(features, bounds), field.best_path(features, bounds)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        n, scores = end - begin, {}
        for path in np.ndindex(*[2] * n):
            scores[path] = (features[begin:end] @ field.weights) @ np.array(path) + sum(
                field.moves[a, b] for a, b in zip(path, path[1:]))
        weights = np.exp(list(scores.values()))
        paths = np.array(list(scores))
        assert np.allclose(share[begin:end], weights @ paths / weights.sum())
        assert tuple(best[begin:end].astype(int)) == max(scores, key=scores.get)


def test_counts_of_lines_and_repeats():
    text = "a b c d e f\nx #1\n\na b c d e f\nx #1"
    lines = describe([text, "", "a b c d e"])
    assert lines.n_words.tolist() == [16, 0, 5]
    assert lines.word_chars.tolist() == [18, 0, 5]
    assert lines.n_symbols.tolist() == [2, 0, 0]
    assert lines.n_dup_lines.tolist() == [2, 0, 0]
    assert lines.n_repeat_words.tolist() == [16, 0, 0]
    assert np.diff(lines.line_bounds).tolist() == [5, 1, 1]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, a third of it with symbols after each word, and some with made-up insults."""
    rows = []
    for i in range(600):
        text, bad, toxic = prose(random.randint(12, 200)), i % 3 == 0, i % 4 == 1
        if toxic:
            words = text.split(" ")
            for _ in range(3):
                words.insert(random.randrange(len(words)), "grobnak" + random.choice(SYLLABLES))
            text = " ".join(words)
        if bad:
            text = text.replace(" ", "$$$ ")
        rows.append((i, text, int(not bad), int(toxic)))
    docs = pd.DataFrame(rows, columns=["doc_id", "text", "quality", "toxic"])
    return (spark.createDataFrame(docs[["doc_id", "text"]]).cache(),
            spark.createDataFrame(docs.drop(columns="text")).cache())


def right_share(scores, labels, label):
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 50
    return (held["predicted"] == held[label]).mean()


def test_line_quality_on_held_out_documents(labelled, spark, empty):
    docs, labels = labelled
    model = line_quality.fit_line_quality(docs, labels)
    assert right_share(line_quality.score_documents(docs, model), labels, "quality") > 0.97
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in line_quality.score_documents(odd, model).collect())
    assert line_quality.score_documents(empty, model).count() == 0
    unlabelled = line_quality.fit_line_quality(docs, labels.limit(0))
    assert line_quality.score_documents(docs, unlabelled).count() == 600


def test_quality_rules_keep_prose(labelled, spark, empty):
    docs, labels = labelled
    model = quality_rules.fit_line_marks(docs, labels)
    rows = quality_rules.judge_documents(docs, model).join(labels, "doc_id").toPandas()
    long_enough = rows[~rows["base_failed"]]
    assert (long_enough["kept"] == (long_enough["quality"] == 1)).mean() > 0.97
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2)], "doc_id long, text string, kept int")
    assert quality_rules.keep_good(odd, model).count() == 0
    assert quality_rules.judge_documents(empty, model).count() == 0


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    network = WindowGru(3, 4)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, real, labels = rng.normal(size=(6, 5, 3)), np.ones((6, 5), bool), np.array([0, 1, 1, 0, 1.0])
    real[4:, 2] = False

    def loss():
        odds = network._run(x, real)[0]
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    slopes = network.slopes(x, real, labels)
    for name, values in network.p.items():
        at = tuple(s - 1 for s in values.shape)
        values[at] += 1e-3
        above = loss()
        values[at] -= 2e-3
        assert np.isclose((above - loss()) / 2e-3, slopes[name][at], atol=1e-4)
        values[at] += 1e-3


def test_toxicity_on_held_out_documents(labelled, spark, empty):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    assert right_share(toxicity.score_toxicity(docs, model), labels, "toxic") > 0.95
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2)], "doc_id long, text string, score int")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.keep_civil(odd, model).columns == odd.columns
    assert toxicity.score_toxicity(empty, model).count() == 0


def page(title, extra="", paragraphs=3):
    body = "".join(f"<p>{title} part {k} &amp; more" for k in range(paragraphs))
    return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body>"
            f"<div class=top>Shop</div><div class='col'><h2>{title}</h2>{body}</div>{extra}"
            "<div class='sidebar'>Links</div><form>Search</form><div>Copyright</div></body></html>")


def test_page_text_with_and_without_article_elements(spark):
    article = ("<body><nav>Menu</nav><article><h1>T</h1><p><b>Bo</b>ld<br>x &lt; y<div class=comments>"
               "Nice!</div><!-- no --></article><footer>F</footer>")
    rows = [(k, f"http://a.example/{k}", page(t, n, p)) for k, (t, n, p) in enumerate(
        [("one", "", 3), ("two", "<div>Extra</div>", 5), ("three", "", 1)])]
    rows += [(10, "https://B.example/x", article), (11, None, None), (12, "http://b.example", ""),
             (12, "http://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_text.extract_text(pages).collect()
    assert len(found) == 7 and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == "one one part 0 & more one part 1 & more one part 2 & more"
    assert texts[2] == "three three part 0 & more"
    assert texts[10] == "T Bold x < y"
    assert texts[11] == texts[12] == ""
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("names", ["post category-social", "post no-sidebar", "has-comments", "social"])
def test_page_text_whatever_the_names_of_the_main_element(names):
    article = f"<body class='{names}'><article class='{names}'><p>Text</p><p class=social>Share</p></article>"
    plain = f"<html class='{names}'><body class='{names}'><p>Text</p><div class='big ad'>Buy</div>"
    for html in (article, plain):
        assert wrappers.extract(html, wrappers.main_part(wrappers.infer([html]))) == "Text"


@pytest.mark.parametrize("html, text", [
    ("<article><p class=ad>Buy<p>Real text one<p>Two</article>", "Real text one Two"),
    ("<article><b><p>One</b> and</p> more</article>Menu", "One and more"),
    ("<article><p>One</p><div class='site-footer'>x</div><ul class='comment-list'><li>y<li>z</ul>"
     "<div id=cookie-notice>x</div>Two</article>", "One Two"),
    ("<article class='post no-sidebar'><ul><li class=promo>x<li>One<ul><li>in</ul><li>Two</ul></article>",
     "One in Two"),
    ("<article><table><tr><td>One<td class=ads>x<tr><td>Two</table></article>", "One Two"),
])
def test_page_text_of_made_up_markup_without_end_tags(html, text):
    assert wrappers.extract(html, "article") == text
