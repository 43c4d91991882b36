"""Small pages, made up, that show the block classifier what belongs to an article.

Blocks inside an element with the attribute ``data-main`` belong to it.
"""

import random

LABELLED_PAGES = [
    """<body><header><a href=/>The Gazette</a></header><nav><ul><li><a href=/1>Home</a><li><a href=/2>World news</a><li>
    <a href=/3>Sport</a></ul></nav><article><h1 data-main>Bridge opens</h1><p data-main>The new bridge over the river opened on Monday
    after three years of work, and the first cars crossed it at noon.<p data-main>It rained.<div class=ad>Great shoes at half
    the price, only today in our shop.</div><p data-main>The mayor <a href=/m>thanked</a> all who had built it.</article>
    <footer>&copy; The Gazette. All rights reserved.</footer></body>""",
    """<body><div class="cookie-notice">We use cookies to make this site better for you and for our partners.</div><div id=menu>
    <a href=/a>Recipes</a> <a href=/b>Videos</a></div><div class=content><h1 data-main>Onion soup</h1><p data-main>Cut the onions
    and fry them slowly in butter until they are brown and sweet, which takes about half an hour.<ul><li data-main>4 onions
    <li data-main>butter</ul><p data-main>Serve hot.</div><div class=sidebar><h3>Popular now</h3><p>Ten soups for cold evenings
    that you and your family will love this winter.</p></div><div id=footer>Contact us by mail or telephone.</div></body>""",
    """<body><main><article><header><h1 data-main>A walk in the hills</h1></header><p data-main>We left early and saw nobody until the
    first village, where an old man sold us bread.<p data-main>Bread!<aside>Read more: the best boots for long walks in
    any weather</aside><p data-main>The way down was steep.</article><section class=comments><h2>Comments</h2><p>What a lovely story, I
    walked there with my father many years ago and still remember the view.<p>Thanks!</section></main><form><label>Your
    name</label><button>Send</button></form></body>""",
    """<body><p data-main>This plain page has no more than a few paragraphs of text, and each of them is part of what its author
    wrote down.<p data-main>There is no menu.<p data-main>The end.</body>""",
    """<body><div class=navbar><a href=/>Start</a></div><h1 data-main>Minutes of the meeting</h1><p data-main>All members were there.
    <p data-main>The treasurer read the accounts, which were accepted without a vote after some questions.<div class=share><a
    href=/t>Share this page</a></div><div class=related><a href=/x>Minutes of March</a> <a href=/y>Minutes of April</a></div></body>""",
    """<body><ul><li><a href=/1>One</a><li><a href=/2>Two</a><li><a href=/3>Three more things to read</a></ul><article><h2 data-main>Tides</h2>
    <p data-main>Tides follow the moon.<blockquote data-main>Time and tide wait for no man.</blockquote><table><tr><td data-main>High
    <td data-main>06:12</table><p data-main><a href=/w>Tide tables of the whole coast</a></article><div class=newsletter>Get our letter
    every week, free of charge and without any advertising.</div><div class=disqus-thread><p>I do not agree with this at all, the moon has
    nothing to do with it.</div></body>""",
    """<head><title>Harbour</title><meta charset=utf-8><body class="page has-sidebar"><div class="site with-header"><div class=widget><article>
    <h1 data-main>The old harbour</h1><p data-main>Ships have not called here since the sand closed the channel, but the warehouses still stand.
    <p data-main>Some are homes now.</article></div><div class=sidebar><p>Sign up today and get the best of our stories in your mail
    each week.</div></div><div class=site-footer>All rights reserved.</div></body>""",
    """<head><title>Bees</title><div class="layout has-social-header"><main><h1 data-main>Keeping bees</h1><p data-main>A hive needs sun in
    the morning, shade at noon, and water that is not too far away.<p data-main>Start in spring.</main><div class=comments-area><article
    class=comment-body><p>We have had two hives in our garden for years and never been stung.</article></div></div>""",
]


def made_up_pages(count: int = 400, seed: int = 1) -> list[str]:
    """Pages of many layouts. Half of them have no names of classes that tell a frame from the
    article, and a third no article element. Only how many words and links stand where
    matters to the classifier, so the words themselves say nothing."""
    rng = random.Random(seed)
    text = lambda low, high: " ".join(["word"] * rng.randint(low, high))
    link = lambda low, high: f"<a href=/x>{text(low, high)}</a>"
    maybe = lambda chance, part: part if rng.random() < chance else ""

    def page() -> str:
        if rng.random() < 0.1:
            return f"<body data-main>{text(2, 60)}" + "".join(f"<p>{text(1, 60)}</p>" for _ in range(rng.randint(0, 4)))
        telling = rng.random() < 0.5
        # Some pages have no paragraphs, only more elements that divide them.
        p = rng.choice(["p", "p", "p", "div"])
        name = lambda *names: f' class="{rng.choice(names)}"' if telling else ""

        def links(*names: str) -> str:
            items = [link(1, 6) for _ in range(rng.randint(2, 9))]
            shape = rng.randrange(4)
            if shape == 0:
                return f"<nav>{' '.join(items)}</nav>"
            if shape == 1:
                return f"<div{name(*names)}>{' | '.join(items)}</div>"
            return f"<div{name(*names)}><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul></div>"

        def block() -> str:
            kind = rng.random()
            if kind < 0.55:
                return f"<{p} data-main>{text(12, 70)} {maybe(0.3, link(1, 4))} {text(1, 20)}</{p}>"
            if kind < 0.7:
                return f"<{(e := rng.choice([p, 'div']))} data-main>{text(1, 11)}</{e}>"
            if kind < 0.8:
                return f"<h2 data-main>{text(1, 7)}</h2>"
            if kind < 0.9:
                return "<ul>" + "".join(f"<li data-main>{text(1, 14)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
            if kind < 0.93:
                return f"<p data-main>{link(2, 9)}</p>"
            if kind < 0.95:
                return f"<blockquote data-main>{text(5, 40)}</blockquote>"
            if kind < 0.97:
                return f"<aside><p>{text(3, 40)}</p></aside>"
            return f"<div{name('ad', 'google-ads', 'share')}>{maybe(0.5, text(1, 4))} {link(3, 12)}</div>"

        body = f"<h1 data-main>{text(2, 9)}</h1>" + "".join(block() for _ in range(rng.randint(2, 10)))
        wrapper = rng.choice(["article", "main", "div"])
        offer = f"<div{name('newsletter', 'promo')}>{text(4, 25)} {link(1, 4)}</div>"
        comment = lambda: f"<{p}>{text(3, 50)}</{p}>"
        comments = f'<section class="{rng.choice(["comments", "user-comments", "replies"])}"><h3>{text(1, 3)}</h3>{comment()}{comment()}</section>'
        notice = f"<{(tag := rng.choice(['div', 'footer']))}{name('footer', 'site-footer')}>{text(3, 14)} {maybe(0.5, link(1, 3))}</{tag}>"
        return "".join(
            [
                "<body>",
                maybe(0.3, f"<div{name('cookie-notice', 'consent')}>{text(6, 25)} {link(1, 3)}</div>"),
                maybe(0.6, f"<div{name('header', 'masthead')}>{link(1, 4)}</div>"),
                links("menu", "navbar"),
                f"<{wrapper}>{body}{maybe(0.2, comments)}</{wrapper}>",
                maybe(0.2, f"<aside><h3>{text(1, 4)}</h3><p>{text(5, 50)}</p></aside>"),
                maybe(0.5, links("related", "recommended")),
                maybe(0.4, offer),
                maybe(0.4, comments),
                maybe(0.9, notice),
                "</body>",
            ]
        )

    return [page() for _ in range(count)]
