"""Page text and tool calls on small made-up input."""

from __future__ import annotations

import json
import random

import pytest

from ratewatch.llm.html_text import extract_text, main_text
from ratewatch.llm.toolcalls import link_calls

ARTICLE = "It was a long day in the hills, and nobody had thought of bringing a map along. " * 2


def test_article_without_furniture():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <nav><a href="/">Home</a></nav><script>var x = "<p>no</p>";</script>
    <div class="ad">{ARTICLE}</div><article><h1>Caf&eacute; &amp;
      more</h1><p>One.<br>Two <b>bo</b>ld<p>{ARTICLE}</p><form><input><label>Mail</label></form>
    <aside>{ARTICLE}</aside></article><section id="comments"><article><p>{ARTICLE}</p></article></section>
    <footer>&copy; me</footer>"""
    assert main_text(page) == f"Café & more One. Two bold {ARTICLE.strip()}"


def test_page_without_containers():
    page = f'<div><a href="/">Home</a> <a href="/b">Blog</a></div><p>{ARTICLE}</p><p>{ARTICLE}</p>'
    assert main_text(page) == f"{ARTICLE.strip()} {ARTICLE.strip()}"


def test_head_without_end_tag():
    head = "<head><title>T</title><meta charset=utf-8><noscript><img src=a>no</noscript><style>p{}</style>"
    for start in ("<body>", "", "</head>", "</head><body>"):
        assert main_text(f"<html>{head}{start}<p>{ARTICLE}</p><p>{ARTICLE}</p>") == f"{ARTICLE * 2}".strip()


FURNISHED = f"""<nav><a href="/">Home</a> <a href="/b">Blog</a></nav><div class="ad">Buy these very good boots
 now</div>{{}}<section class="comments"><p>{ARTICLE[:80]}</p></section><footer>All rights reserved</footer>"""
TEXT = f"<p>{ARTICLE}</p><p>Yes.</p><p>{ARTICLE}</p><div>{ARTICLE}</div>"
PLAIN = f"{ARTICLE}Yes. {ARTICLE}{ARTICLE}".strip()


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form action='/'>{FURNISHED.format(f'<main><article>{TEXT}</article></main>')}</form></body>",
        f"<body><form action='/'>{FURNISHED.format(f'<div>{TEXT}</div>')}</form></body>",
        f"<body class='post has-comments'>{FURNISHED.format(TEXT)}</body>",
        f"<body class='comments' id='sidebar'>{FURNISHED.format(TEXT)}</body>",
        f"<body>{FURNISHED.format(f'<article class="post comments-open">{TEXT}</article>')}</body>",
        f"<body>{FURNISHED.format(f'<article class="comments">{TEXT}</article>')}</body>",
        f"<body>{FURNISHED.format(f'<div class="content with-sidebar">{TEXT}</div>')}</body>",
        f"<body>{FURNISHED.format(f'<div class="widget banner"><div class="x">{TEXT}</div></div>')}</body>",
        f"<body><button>Menu{FURNISHED.format(TEXT)}</body>",
        f"<body>{FURNISHED.format(f'<button>Menu</button><select><option>One</select>{TEXT}')}</body>",
    ],
)
def test_names_and_open_tags_cannot_empty_a_page(page):
    assert main_text(page) == PLAIN


def test_silent_element_that_never_ends():
    assert ARTICLE.strip() in main_text(f"<body><canvas><div>{ARTICLE}</div><div>{ARTICLE}</div></body>")
    assert main_text(f"<body><p>{ARTICLE}</p><script>var a = '<p>no</p>'") == ARTICLE.strip()


def test_headline_in_a_header_before_the_article():
    site = '<header><h1><a href="/">The Daily Page</a></h1></header>'
    page = f"<body>{site}<header><h1>Rain expected</h1><p>Menu</p></header><article>{TEXT}</article></body>"
    assert main_text(page) == f"Rain expected {PLAIN}"
    own = f"<body><header><h1>The Daily Page</h1></header><article><h1>Rain</h1>{TEXT}</article></body>"
    assert main_text(own) == f"Rain {PLAIN}"


def test_pages_against_the_parts_they_are_made_of():
    """Pages put together at random from parts whose role is known."""
    rnd = random.Random(8)
    words = lambda n: " ".join(rnd.choices("rain hill map day boot long walk über née".split(), k=n))
    furniture = [
        lambda: f"<nav><ul>{''.join(f'<li><a href=x>{words(2)}</a></li>' for _ in range(5))}</ul></nav>",
        lambda: f'<div class="ad">{words(12)}</div>',
        lambda: f'<aside><p>{words(15)}</p></aside>',
        lambda: f'<div id="cookie-notice"><p>{words(14)}</p></div>',
        lambda: f"<form><label>{words(2)}</label><input><button>{words(1)}</button></form>",
        lambda: f'<section class="comments"><div class="comment"><p>{words(20)}</p></div></section>',
        lambda: f"<script>{words(9)}</script><style>{words(9)}</style><!-- {words(9)} -->",
    ]
    some = lambda: "".join(rnd.choice(furniture)() for _ in range(rnd.randint(0, 3)))
    for _ in range(200):
        blocks = [words(200)] + [words(rnd.choice([1, 5, 30, 60])) for _ in range(rnd.randint(4, 9))]
        inner = "".join(f"<p>{b}</p>" if rnd.random() < 0.8 else f"{some()}<p>{b}" for b in blocks)
        page = f"<html><head><title>{words(3)}</title><body>{some()}<article>{inner}</article>{some()}"
        page += f"<footer>{words(6)}</footer>" if rnd.random() < 0.5 else ""
        assert main_text(page) == " ".join(blocks)


def test_null_and_broken_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>" + "<b>" * 2000 + ARTICLE, "x"), (4, "<!-- open", None)]
    out = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert extract_text(spark.createDataFrame([], "page_id long, html string, text string")).count() == 0
    assert [(r["text"], r["n_chars"]) for r in sorted(out, key=lambda r: r["page_id"])] == [
        ("", 0),
        ("", 0),
        (ARTICLE.strip(), len(ARTICLE.strip())),
        ("", 0),
    ]


def test_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"b": "integer", "a": "number?"}}
    calls = [
        (1, 1, "late", "add", '{"b": {"$result": "early"}}'),
        (1, 3, "early", "add", '{"b": 2, "a": 1.50}'),
        (1, 4, "x", "add", '{"b": {"$result": "y"}}'),
        (1, 5, "y", "add", '{"b": {"$result": "x"}}'),
        (1, 6, "bad", "add", '{"b": "2", "c": 1}'),
        (1, 7, "junk", "add", '{"b": 2} junk'),
        (1, 10, "tail", "add", '{"b": 2}] junk'),
        (2, 1, "early", "other", "{}"),
        (None, 1, "early", "add", None),
    ]
    results = [(1, 2, "early", "three"), (1, 9, "early", "again"), (1, 8, "nobody", None)]
    out = link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        schemas,
    ).collect()
    rows = [(r["call_id"], r["kind"], r["level"], r["linked"], r["problems"]) for r in out if r["conv_id"] == 1]
    assert rows == [
        ("early", "call", 0, True, []),
        ("early", "result", 0, True, []),
        ("early", "result", 0, True, []),
        ("bad", "call", 0, False, ["b is not integer", "c is unknown"]),
        ("junk", "call", 0, False, ["not an object"]),
        ("tail", "call", 0, False, ["not an object"]),
        ("late", "call", 1, False, []),
        ("x", "call", None, False, []),
        ("y", "call", None, False, []),
        ("nobody", "result", None, False, []),
    ]
    assert len(out) == len(calls) + len(results)
    texts = [r["json"] for r in out if r["conv_id"] == 1]
    assert texts[0] == '{"arguments":{"a":1.5,"b":2},"id":"early","name":"add","type":"call"}'
    assert all(t == json.dumps(json.loads(t), sort_keys=True, separators=(",", ":")) for t in texts)


def test_levels_of_long_chains_forks_and_circles(spark):
    from ratewatch.llm.toolcalls import levels

    needs = {f"c{k}": [f"c{k - 1}"] if k else [] for k in range(40)}
    needs |= {"fork": ["c3", "c30"], "on": ["fork", "c1"], "gone": ["nobody"]}
    needs |= {"self": ["self"], "x": ["y"], "y": ["z", "c5"], "z": ["x"], "behind": ["c2", "x"]}
    rows = [(1, name, json.dumps([{"$result": n} for n in needed])) for name, needed in needs.items()]
    found = levels(spark.createDataFrame(rows, "conv_id long, call_id string, arguments string")).collect()
    want = {f"c{k}": k for k in range(40)} | {"fork": 31, "on": 32, "gone": 0}
    assert {r["call_id"]: r["level"] for r in found} == want and len(found) == len(want)
