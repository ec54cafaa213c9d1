"""Small invented web pages whose content is marked, to train the main-text extractor.

Elements with ``data-main`` hold content together with everything inside them,
except elements with ``data-rest`` and what those hold. The marks are not used as
features. Besides whole pages there are pages composed of the usual containers of
content and the usual names of what surrounds it.
"""

PAGES = [
    """<head><title>A walk</title><style>p{margin:0}</style><script>var t=1;</script></head><body>
    <nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav><div class="ad">Buy two lamps, get one.</div>
    <article data-main><h1>A walk by the river</h1><p>We left early, and it rained.</p><p>Then the sun came out over the hills.</p>
    <p>Yes.</p></article><footer>&copy; Walks. All rights reserved by the walkers of the valley.</footer></body>""",
    """<body><header class="site-header"><div class="logo">Paper</div><div class="menu"><a href=/x>World</a> <a href=/y>Sport</a></div></header>
    <main data-main><h1>Bridge opens</h1><h2>Traffic is back</h2><p>The bridge opened on Monday after a long repair.</p>
    <ul><li>Two lanes</li><li>One path</li></ul><blockquote>It took years, said the engineer.</blockquote>
    <div class="advert" data-rest>Cars at half price this week only.</div><p>More work follows in spring.</p></main>
    <aside class="sidebar"><h3>Most read</h3><p>Ten ways to cross a river without a bridge.</p></aside><footer><p>Contact us</p></footer></body>""",
    """<body><div id="cookie-notice">We use cookies to make this site better. <button>Accept</button></div>
    <div class="content" data-main><h1>Soup</h1><p>Cut the onions and fry them slowly in butter.</p><table><tr><td>Onions</td><td>4</td></tr></table>
    <pre>simmer 20 min</pre></div><div class="comments"><h3>Comments</h3><p>I made this soup and my children loved it, thank you.</p>
    <p>Too much salt for me.</p></div><form class="newsletter"><p>Get our letter.</p><label>Mail</label></form></body>""",
    """<body><div class="wrapper"><div class="navbar"><ul><li><a href=/>Start</a></li></ul></div>
    <div class="post" data-main><div class="post-body"><h2>Birds</h2><p>Storks came back in March.</p><p>They nest on the church.</p>
    <figure><figcaption>A stork on its nest</figcaption></figure></div><div class="share" data-rest>Share this page with friends</div>
    <div class="related" data-rest><h4>Related</h4><p>Why do geese fly south in such large groups?</p></div></div>
    <section id="comments" class="reader-comments"><p>We saw one yesterday near the old mill, it was lovely.</p></section></div>
    <div class="footer">Imprint and privacy</div></body>""",
    """<body><div role="banner" class="header">Town news</div><section class="article-body" data-main><h1>Market day</h1>
    <p>The market moves to the square.</p><p>Stalls open at eight.</p><dl><dt>Place</dt><dd>Old square</dd></dl></section>
    <div class="sidebar widget"><p>The weather will be mild today with some wind from the west.</p></div>
    <div class="promo banner">Subscribe now and save a third of the price.</div><div class="popup modal notice">Please turn off your ad blocker.</div></body>""",
    """<body><ul class="breadcrumb"><li>Home</li><li>Blog</li></ul><article data-main><header><h1>On tea</h1></header><p>Tea is simple.</p>
    <section><h2>Water</h2><p>Use fresh water and let it boil once.</p></section><aside data-rest><p>Our shop has new pots in many colours this month.</p></aside>
    <nav data-rest><a href=/1>Next part</a></nav><footer data-rest>Posted in drinks</footer></article>
    <div class="comment-list"><div class="comment"><p>I prefer coffee, but this was a nice read.</p></div></div></body>""",
    """<body><p data-main>A plain page with one paragraph of text and nothing else on it.</p><p data-main>And a second one.</p></body>""",
    """<body><div data-main><h1>Old page</h1><p>Made long ago by hand, with care.</p><div>Some text stands in a box.</div></div>
    <div class="alert">This site moves to a new address soon.</div><div id="footer">Last changed in May</div></body>""",
    """<body><nav class="main-menu"><p>Sections of the paper</p></nav><div class="sponsored ads"><p>A long text that praises a new kind of shoe in many words.</p></div>
    <article class="story" data-main><h1>Snow</h1><p>Snow fell all night and the roads were closed.</p><h3>Schools</h3><p>Closed too.</p><ol><li>Stay home</li><li>Keep warm</li></ol></article>
    <aside id="right-column"><p>Read also what the mayor said about the snow last year.</p></aside><div class="disclaimer legal">No liability is taken.</div></body>""",
]

# How content is usually held.
CONTAINERS = ["article", "main", "section class=article-body", "div class=content", "div id=main", "div class=post-content",
              "div class=entry", "div id=story", "div class=text", "div class=page-body", "div"]

# What is not content, as tags or as names of classes and ids.
AROUND = ["nav", "aside", "footer", "form", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
          "div class=sponsored", "div class=promo", "div class=banner", "div class=sidebar", "div id=sidebar",
          "aside class=widget", "div class=menu", "div class=navigation", "div class=navbar", "div class=breadcrumbs",
          "div class=header", "div id=header", "div class=footer", "div id=footer", "div class=notice", "p class=notice",
          "div class=cookie-notice", "div class=cookie-banner", "div class=consent", "div class=alert",
          "div class=popup", "div class=modal", "div class=newsletter", "div class=subscribe", "div class=signup",
          "div class=comments", "section class=comments", "div id=comments", "div class=comment", "ol class=comment-list",
          "div class=reader-comments", "div class=related", "div class=recommended", "div class=share", "div class=social",
          "div class=tags", "div class=pagination", "div class=copyright", "div class=disclaimer", "div class=login"]

# Elements that tell nothing by themselves: they are content where their parent is.
NEUTRAL = ["<div>Some words in a box.</div>", "<div><p>Words in a box.</p></div>", "<div class=x2><div class=x3><p>Words in two boxes.</p></div></div>",
           "<div class=x4><div class=x5><div class=x6><p>Words in three boxes.</p></div></div></div>",
           "<div class=x1><p>Words in a named box.</p></div>", "<center>Words in the middle.</center>", "<section><p>A section.</p></section>",
           "<p><a href=/a>A linked line of words</a></p>", "<p>See <a href=/a>a long list of linked words</a></p>",
           "<ul><li><a href=/a>One linked entry</a></li><li><a href=/b>Another</a></li></ul>", "<div><a href=/a>A linked box</a></div>",
           "<table><tr><td><a href=/a>A linked cell</a></td><td>4</td></tr></table>", "<div><h2>A heading</h2><p>And words.</p></div>"]


def labelled_pages() -> list[str]:
    """The pages above, one for every name in AROUND with such an element inside and after the content, and one for
    every neutral element in each kind of container, with the same element among what surrounds the content."""
    def element(opening: str, inner: str, mark: str = "") -> str:
        return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"

    composed = []
    for i, around in enumerate(AROUND):
        rest = "<p>Some words that do not belong to the text.</p>" if i % 2 else "Some words that do not belong to the text."
        container = CONTAINERS[i % len(CONTAINERS)]
        title = "<h1>A title</h1>" if i % 3 == 0 or container == "div" else ""
        held = f"{title}<p>First part.</p>{element(around, rest, ' data-rest')}<p>Second part, with more.</p>"
        composed.append(f"<body>{element('nav', '<ul><li><a href=/>Home</a></li></ul>')}"
                        f"{element(container, held, ' data-main')}{element(around, rest)}</body>")
    for i, neutral in enumerate(NEUTRAL * 3):
        container = CONTAINERS[i % (len(CONTAINERS) - 1)]
        held = f"<h1>A title</h1>{neutral}<p>First part.</p>{neutral}{neutral}"
        composed.append(f"<body>{element(AROUND[i % len(AROUND)], neutral)}{element(container, held, ' data-main')}"
                        f"{element(AROUND[(i * 7 + 2) % len(AROUND)], neutral + neutral)}</body>")
    return PAGES + composed
