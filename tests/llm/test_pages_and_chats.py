"""Main text of web pages and roles of transcripts, on made-up pages and talks."""

import random
from collections import Counter

from pyspark.sql import functions as F

from wayfarer.llm import page_text
from wayfarer.llm.page_text import main_texts
from wayfarer.llm.transcripts import fit_roles, format_chats


def test_template_of_a_host_is_left_out_and_articles_stay(spark):
    pages = [
        (
            i,
            f"https://news.example/{i}",
            f"<html><body><div class=top><div>Daily News</div></div><div><h1>Title {i}</h1><p>Text &amp; more {i}<br> of it."
            f"<p>Second\n  part {i}</div><div class='comment-list'><p>Nice {i}</div><div>All about us</div></body>",
        )
        for i in range(12)
    ]
    odd = [(50, None, None), (51, "nonsense", ""), (52, "https://one.example", "<p>Only &lt;one&gt; page</p><script>x='<p>'</script>")]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(pages + odd, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert found[i].text == f"Title {i}\n\nText & more {i} of it.\n\nSecond part {i}"
    assert [found[i].text for i in (50, 51, 52)] == ["", "", "Only <one> page"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def texts_of(spark, rows):
    """The main texts by page, of pages with extra columns named like the operator's own."""
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    extra = ["host", "part", "copy", "draw", "text", "texts", "places", "template", "n_chars"]
    found = main_texts(pages.repartition(3).withColumns({name: F.lit("x") for name in extra}))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    return {r.page_id: r.text for r in found.collect()}


def test_lines_that_most_pages_hold_in_one_place_are_left_out(spark):
    # Made-up pages: lists of slots, each with one of a few lines, a banner on some pages, class names that vary.
    rng = random.Random(7)
    rows, slots = [], {}
    for i in range(200):
        host = rng.choice(["a.example", "a.example", "b.example"])
        lines = [f"{host} slot {slot} line {0 if rng.random() < slot / 6 else rng.randrange(3)}" for slot in range(6)]
        banner = "<section>Notice</section>" if rng.random() < 0.3 else ""
        body = "".join(f"<div class=s{'abcdef'[slot]}>{line}</div>" for slot, line in enumerate(lines))
        article = f"Article {i} " * 20
        rows.append((i, f"http://{host}/{i}", f"<body>{banner}<div class='{rng.choice('xyz')}'>{body}</div><p>{article}</p>"))
        slots[i] = host, lines, article.strip(), bool(banner)
    counts = Counter((host, slot, line) for host, lines, _, _ in slots.values() for slot, line in enumerate(lines))
    pages = Counter(host for host, *_ in slots.values())
    found = texts_of(spark, rows)
    for i, (host, lines, article, _) in slots.items():
        left = [line for slot, line in enumerate(lines) if counts[host, slot, line] < pages[host] / 2]
        assert found[i].split("\n\n") == [*left, article]


def test_hints_do_not_drop_articles(spark):
    # Made-up articles within elements whose names hint at other things, and real comments and adverts.
    story = "<h1>Title</h1><p>All of the story is here.</p>"
    rows = [
        (1, "http://a.example", f"<div class='post share-on'>{story}</div><div class=comments>Nice</div>"),
        (2, "http://b.example", f"<div class='story related-2020'>{story}</div><div class=post-share>Share</div>"),
        (3, "http://c.example", f"<form id=page>{story}<form><input> Search</form></form>"),
        (4, "http://d.example", f"<div class=widget-page>{story}</div><form>Send</form>"),
        (5, "http://e.example", "<p>One <span class=ad>Buy!</span>line</p><div class=sidebar>More</div>"),
    ]
    found = texts_of(spark, rows)
    assert {found[1], found[2], found[4]} == {"Title\n\nAll of the story is here."} and found[5] == "One line"
    assert found[3].startswith("Title\n\nAll of the story is here.")


def test_deeply_nested_and_wide_pages_are_read(spark):
    deep = "<div>" * 100_000
    wide = "".join(f"<div class={'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i // 100]}>{i}</div>" for i in range(1000))
    rows = [(i, "http://a.example", f"{deep}Text {i}</span></b>") for i in range(6)] + [(9, "http://a.example", wide), (9, None, None)]
    found = texts_of(spark, rows[:-1])
    assert [found[i] for i in range(6)] == [f"Text {i}" for i in range(6)]
    assert found[9] == "\n\n".join(map(str, range(1000)))
    assert texts_of(spark, rows[-1:]) == {9: ""} and texts_of(spark, [(None, "", "<p>x")]) == {None: "x"}
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_one_template_applies_to_all_parts_of_a_large_host(spark, monkeypatch):
    monkeypatch.setattr(page_text, "HOST_PART_PAGES", 10)
    rows = [(i, f"http://a.example/{i}", f"<div>Menu</div><p>Article {i} is long.</p>") for i in range(60)]
    assert texts_of(spark, rows) == {i: f"Article {i} is long." for i in range(60)}


def talk(rng):
    """A made-up talk: questions of a user, long answers, some turns without a name."""
    lines, roles, starts, turns = [], [], [], []
    for turn in range(rng.randrange(2, 8)):
        role = ("user", "assistant")[turn % 2]
        said = ["What about it, and why?"] if role == "user" else ["An answer. " * 20, "More of the answer. " * 10]
        name = {"user": "User: ", "assistant": "Assistant: "}[role] if rng.random() < 0.8 else ""
        lines += [name + said[0], *said[1:]]
        roles += [role] * len(said)
        starts += [True] + [False] * (len(said) - 1)
        turns.append((role, "\n".join(said).strip()))
    return "\n".join(lines), roles, starts, turns


def test_roles_are_recovered_from_held_out_talks(spark):
    rng = random.Random(3)
    train, held_out = [talk(rng) for _ in range(150)], [talk(rng) for _ in range(60)]
    schema = "text string, roles array<string>, starts array<boolean>"
    model = fit_roles(spark.createDataFrame([row[:3] for row in train] + [(None, None, None)], schema))
    rows = [(i, row[0]) for i, row in enumerate(held_out)] + [(-1, None), (-2, " \n")]
    found = {r.n: r for r in format_chats(spark.createDataFrame(rows, "n long, text string"), model).collect()}
    right = sum([tuple(t) for t in found[i].turns] == row[3] for i, row in enumerate(held_out))
    assert right >= 0.9 * len(held_out)
    assert found[-1].turns == found[-2].turns == [] and found[-1].chat == ""
    assert found[0].chat.startswith("<|user|>\nWhat about it, and why?\n<|end|>\n")
