"""Main text of made-up pages, and benchmark questions hidden in documents."""

import tracemalloc

from playledger.llm import decontamination, html_text

ARTICLE = """<html><head><title>t</title></head><body class="with-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1>
<p>One <b>two</b><br>three &eacute;<p>Four</p><form>Mail <input></form><div class="comments">First!</div>
<script>var t="</p>";</script></article><footer>&copy; all</footer>"""


def test_article_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, "http://a.example/1", ARTICLE), (2, None, None), (3, "x", ""), (3, "x", "")],
                                  "page_id long, url string, html string")
    out = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    assert out[1].text == "Head & line\nOne two three é\nFour" and out[1].n_chars == len(out[1].text)
    assert out[2].text == "" and out[3].text == ""
    assert html_text.extract_main_text(pages).count() == 4
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_template_of_a_host_is_cut_without_any_marks(spark):
    page = "<body><div>Welcome to our site</div><div>Story number {0} tells of {0}</div><div>Call us</div></body>"
    rows = [(i, f"http://b.example/{i}", page.format(i)) for i in range(30)]
    rows.append((99, "http://alone.example/", page.format(99)))
    out = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[4] == "Story number 4 tells of 4"
    assert out[99].startswith("Welcome")


def test_questions_are_found_with_other_parameters(spark):
    item = ("A train leaves the old station with Peter and travels 40 km north, then Peter walks 3 km back "
            "to the village where 40 people wait for him.")
    other = item.replace("Peter", "Maria").replace("40", "75").replace("3 km", "9 miles")
    broken = item.replace("with Peter", "with Maria").replace("then Peter", "then Oscar").replace("40 people", "8 people")
    filler = "some words that stand before and after the question in every document here "
    docs = spark.createDataFrame([(1, filler + item + filler), (2, filler + other), (3, filler * 9), (4, None), (5, ""),
                                  (6, filler + broken)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "Too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1].n_changed == 0 and found[2].n_changed >= 3
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_matches(docs.where("false"), benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.where("false")).count() == 0


def matches(spark, items, docs):
    """(doc, item) numbers of the items found in each text, with their matches."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs, items).collect()}


def test_one_consistent_occurrence_is_enough(spark):
    item = "Ann has 3 red apples in the big box. Later Bob has 5 red apples in the big box."
    variant = item.replace("3", "8").replace("5", "3").replace("Bob", "Eve")
    found = matches(spark, [item], [item, f"{item} {variant}", f"{variant} Or so. {item}", "Nothing of it. " * 9])
    assert set(found) == {(0, 0), (1, 0), (2, 0)}
    assert all(r.n_changed == 0 and r.coverage == 1 for r in found.values())


def test_a_word_put_in_does_not_split_an_occurrence(spark):
    item = ("every morning the old baker carries 12 loaves of dark bread up to the castle and "
            "every evening the young cook sends 30 empty baskets back down to the mill")
    variant = item.replace("12", "7").replace("30", "12")
    found = matches(spark, [item], [f"{item.replace('castle and', 'castle gate and')} {variant.replace('mill', 'sea')} "
                                    f"{variant.replace('12', '30')}"])
    assert found[0, 0].consistency == 1


def test_short_and_number_heavy_items_are_found_inside_documents(spark):
    items = ["What is the capital of France?", "Add 12 and 30", "Sort 9 4 7 1 8 2 6 3 5 11 10 12 now", "???"]
    filler = "some words that stand around every question in this text "
    docs = [filler + item + " " + filler for item in items]
    docs += [d.replace("12", "13") for d in docs[1:3]] + ["Add 12 and 30", "Sort 9 4 7 1 8 2 6 3 5 and 4 7 1 8 2 6 3 5 11 10 12 now"]
    assert set(matches(spark, items, docs)) == {(0, 0), (1, 1), (2, 2), (6, 1)}


def test_names_that_open_sentences_can_change(spark):
    items = ["Tom buys 5 pens. Tom gives Anna 2.",
             "Peter reads 12 pages of the long book. Maria counts the pages that are left. Peter reads 9 more of them."]
    changed = [items[0].replace("Tom", "Jack"), items[1].replace("Peter", "Oscar").replace("Maria", "Helen")]
    docs = [*changed, f"One day {changed[0]} That was all there was to say about it.", "Red.\nBlue.\nGreen.\n" * 9]
    found = matches(spark, items, docs)
    assert set(found) == {(0, 0), (1, 1), (2, 0)}
    assert found[0, 0].n_changed == 1 and found[1, 1].n_changed == 2 and found[1, 1].coverage == 1


def test_a_shared_phrase_pairs_no_items_with_documents(spark):
    phrase = "which of the following answers is the best one for the question above"
    names = [chr(97 + i // 8) + chr(97 + i % 8) for i in range(80)]
    items = [" ".join(f"{word}{n}" for word in "every item asks about some matter with words of its own today".split()) + f" {phrase}"
             for n in names[:60]]
    items_df = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [f"text{n} says {phrase} and then goes on about thing{n}" for n in names] + [items[7]]
    docs_df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    windows = decontamination.item_windows(items_df).withColumnRenamed("id", "item_id")
    found = decontamination.document_windows(docs_df, [(8, False)], None).withColumnRenamed("id", "doc_id")
    assert found.join(windows, "window").select("doc_id", "item_id").distinct().count() > 4000
    assert decontamination.possible_pairs(found, windows, 0.5).collect() == [(80, 7)]
    assert set(matches(spark, items, docs)) == {(80, 7)}


def page_texts(spark, pages):
    """Main texts of pages of one host, in order."""
    rows = [(i, f"http://c.example/{i}", page) for i, page in enumerate(pages)]
    out = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in out.orderBy("page_id").collect()]


def test_articles_do_not_decide_over_the_rest_of_a_page(spark):
    page = ('<div class="with-sidebar"><div>Story {0} is told here</div><div>Call us</div><article>Teaser {0}</article></div>'
            '<div class="comments"><article class="comment">First {0}</article><article>Second {0}</article></div>')
    plain = "<div><div>Story {0} is told here</div><div>Call us</div></div>"
    texts = page_texts(spark, [(page if i % 2 else plain.replace("<div>", '<div class="with-sidebar">', 1)).format(i)
                               for i in range(20)])
    assert texts[3] == "Story 3 is told here\nTeaser 3" and texts[4] == "Story 4 is told here"


def test_a_notice_in_every_article_is_cut(spark):
    page = "<article><p>Story {0}</p><p>Write to us</p><div>Read our letter</div><p>End of {0}</p></article>"
    assert page_texts(spark, [page.format(i) for i in range(20)])[7] == "Story 7\nEnd of 7"
    assert page_texts(spark, [page.format(1)] * 20)[7].count("\n") == 3


def test_headings_stay_however_many_pages_have_them(spark):
    page = ("<article><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>{0} leeks<li>Salt {0}</ul><h2>Method</h2><p>Boil it {0} times.</p>"
            "<h3>Letters</h3><p>Write to us</p></article>")
    for n in (5, 20, 500):
        text = page_texts(spark, [page.format(i) for i in range(n)])[3]
        assert text.startswith("Soup 3\nIngredients\n3 leeks\nSalt 3\nMethod\nBoil it 3 times.")
        assert ("Write to us" in text) == ("Letters" in text) == (n < 10)


def test_a_title_stays_above_a_line_that_all_articles_have(spark):
    page = "<article><h1>Soup {0}</h1><p>By our own reporter</p><h2>Letters</h2><p>Write to us</p><p>Story {0}</p></article>"
    assert page_texts(spark, [page.format(i) for i in range(20)])[7] == "Soup 7\nStory 7"


def test_a_line_of_half_the_articles_stays(spark):
    page = "<article><p>Story {0}</p><div>{1}</div><p>End of {0}</p></article>"
    texts = page_texts(spark, [page.format(i, "The match was lost." if i % 2 else f"Won by {i}.") for i in range(300)])
    assert texts[5] == "Story 5\nThe match was lost.\nEnd of 5"


def test_presentation_tells_a_branch_from_the_template(spark):
    page = "<div class='a'>Results<p>{0}</p>{1}</div><div class='b'>Contact<p>x</p></div>"
    texts = page_texts(spark, [page.format(i, "<table></table>" * i) for i in range(20)])
    assert texts[7] == "Results\n7"


def test_deep_pages_need_little_memory():
    tracemalloc.start()
    assert html_text.Page('<div class="row">' * 50_000 + "deep").blocks[0].text == "deep"
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
