"""Labelled page fragments from which the text classifier learns.

Written for this purpose. Each page is a list of fragments in reading order;
every fragment holds one block of text, marked 1 if it belongs to the article
and 0 if it is furniture of the page. `~` stands for a sentence of filler words.
"""

PAGES = [
    [
        (0, '<nav><ul><li><a href="/">Home</a></li>'),
        (0, '<li><a href="/news">News</a></li></ul></nav>'),
        (0, '<div class="ad">~ ~</div>'),
        (1, "<article><h1>Rain expected</h1>"),
        (1, "<p>~ ~ ~</p>"),
        (1, "<p>Yes.</p>"),
        (1, '<p><a href="/a">Read the whole report here</a></p>'),
        (1, "<p>~ ~</p></article>"),
        (0, "<footer>~</footer>"),
    ],
    [
        (0, "<header><p>The Daily Page</p></header>"),
        (0, '<div class="cookie-notice"><p>~ ~ ~</p></div>'),
        (1, "<main><h1>~</h1>"),
        (1, "<p>~ ~ ~ ~</p>"),
        (0, '<aside><p>~ ~</p></aside>'),
        (0, '<div class="advert"><p>~ ~ ~</p></div>'),
        (1, "<p>Short.</p>"),
        (1, '<ul><li><a href="/x">One</a> source</li></ul></main>'),
        (0, '<section class="comments"><p>~ ~ ~</p>'),
        (0, "<p>Agreed!</p></section>"),
        (0, "<footer><p>~ ~ ~</p></footer>"),
    ],
    [  # links between the parts of an article
        (0, '<nav><a href="/">Home</a> <a href="/n">News</a></nav>'),
        (1, "<article><h1>Snow</h1>"),
        (0, '<nav><a href="#1">Part one</a></nav>'),
        (1, "<p>No.</p>"),
        (0, '<nav><a href="#2">Part two</a></nav>'),
        (1, "<p>Not yet</p>"),
        (0, '<nav><a href="#3">Part three</a></nav>'),
        (1, "<p>~</p>"),
        (0, '<nav><a href="#4">Part four</a></nav>'),
        (1, "<p>The end.</p></article>"),
    ],
    [(1, "<article><h1>Wind</h1>"), (1, "<p>~ ~</p>"), (1, "<p>It stopped.</p></article>")],
    [  # no container says what is what: only text and links tell
        (0, '<div><a href="/">Home</a> <a href="/b">Blog</a> <a href="/c">Contact us</a></div>'),
        (0, '<div><a href="/d">Latest posts from our blog</a></div>'),
        (1, "<h1>A walk in the hills</h1>"),
        (1, "<p>~ ~ ~ ~</p>"),
        (1, "<p>~ ~ ~</p>"),
        (1, "<p>It rained.</p>"),
        (1, "<p>~ ~ ~ ~ ~</p>"),
        (1, '<p>~ ~ <a href="/e">more on this</a> ~</p>'),
        (0, '<div><a href="/f">Next page</a></div>'),
        (0, '<div><a href="/g">Terms of use</a> <a href="/h">Privacy</a></div>'),
        (0, "<div>All rights reserved</div>"),
    ],
    [
        (0, '<div><a href="/">Start</a></div>'),
        (0, '<div><a href="/1">Topics</a> <a href="/2">Authors</a></div>'),
        (1, "<div>~ ~ ~ ~ ~ ~</div>"),
        (1, "<div>~ ~ ~</div>"),
        (1, "<div>~</div>"),
        (1, "<div>~ ~ ~ ~</div>"),
        (0, '<div><a href="/3">Related: five more walks</a></div>'),
        (0, '<div><a href="/4">Related: what to pack for them</a></div>'),
        (0, "<div>Share</div>"),
    ],
    [(1, "<p>~ ~</p>"), (1, "<p>~ ~ ~</p>"), (1, "<p>~</p>")],
    [(1, "~ ~")],
    [
        (0, '<div><a href="/">Home</a></div>'),
        (1, "<p>~ ~ ~</p>"),
        (1, "<p>~ ~</p>"),
    ],
]
