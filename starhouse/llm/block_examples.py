"""Small labelled pages for the block classifier, made up for training.

Each page is a list of (markup, keep) fragments in page order; every text block that a
fragment adds carries its label.
"""

_LONG = "The river rose by two metres overnight and the council closed both bridges until the water falls again. "
_MENU = '<a href="/a">Home</a>'

LABELLED_PAGES = [
    # A news page: short and long paragraphs, a headline and a linked sentence all belong to the article.
    [("<html><body><nav><ul><li>" + _MENU + "</li><li>" + _MENU + "</li></ul></nav>", False),
     ('<div class="ad">Buy now.</div>', False),
     ("<article><h1>Bridges closed</h1>", True), ("<p>" + _LONG * 3 + "</p>", True), ("<p>Why?</p>", True),
     ('<p>See <a href="/b">the full report of the council</a></p>', True), ("<p>" + _LONG + "</p></article>", True),
     ("<footer>Some rights reserved. " + _LONG + "</footer></body></html>", False)],
    # The same parts, with long text outside the article and comments inside it.
    [("<header><p>" + _LONG + "</p></header>", False), ('<div class="cookie-notice"><p>' + _LONG * 2 + "</p></div>", False),
     ("<main><h2>Floods</h2>", True), ("<p>Yes.</p>", True), ("<p>" + _LONG * 2 + "</p>", True),
     ("<aside><p>" + _LONG + "</p></aside>", False), ("<p>" + _LONG + "</p>", True),
     ('<form><p>Leave your address and we will write to you every week.</p></form>', False),
     ('<section class="comments"><p>' + _LONG + "</p>", False), ("<p>Agreed.</p></section></main>", False)],
    # A page without an article tag: running text is kept, rows of links and stray words are not.
    [('<div id="menu"><p>' + _MENU + "</p></div>", False), ("<div><p>" + _MENU + "</p>", False),
     ("<p>" + _MENU + "</p></div>", False), ("<div><p>" + _LONG * 2 + "</p>", True), ("<p>" + _LONG + "</p>", True),
     ("<p>Nobody was hurt in the night.</p>", True), ("<p>" + _LONG * 2 + "</p></div>", True),
     ("<div><p>" + _MENU + "</p>", False), ("<p>" + _MENU + "</p></div>", False),
     ('<div class="sidebar"><p>' + _LONG * 2 + "</p></div>", False)],
    # An article that holds one line, one that is only a link, and adverts and share links inside an article.
    [("<article><p>Closed.</p></article>", True), ('<article><p><a href="/c">Photographs</a></p>', True),
     ('<div class="advert"><p>' + _LONG + "</p></div>", False), ('<div class="share">' + _MENU + "</div>", False),
     ("<p>Open again.</p></article>", True), ('<div class="comments"><p>' + _LONG * 3 + "</p></div>", False)],
    # Links, lists and single words count as the article's text wherever they stand in it.
    [("<div><p>" + _MENU + "</p></div>", False),
     ("<article><ul><li>" + _MENU + "</li><li>" + _MENU + "</li><li>Maps</li><li>" + _MENU + "</li></ul>", True),
     ("<p>" + _LONG + "</p><p>" + _MENU + "</p><p>" + _LONG * 2 + "</p><p>" + _MENU + "</p></article>", True),
     ("<div><p>" + _MENU + "</p></div>", False), ("<footer><p>" + _MENU + "</p></footer>", False)],
    [("<main><p>" + _MENU + "</p><p>" + _LONG + "</p><p>" + _MENU + "</p>", True),
     ("<p>" + _MENU + "</p><p>End.</p></main>", True), ("<p>" + _MENU + "</p><p>" + _MENU + "</p>", False)],
    # Menus, frames, notices and comments stay out of the text when an article surrounds them.
    [("<article><nav><p>" + _LONG + "</p></nav>", False), ("<p>" + _LONG + "</p>", True),
     ("<header><p>Reports</p></header><footer><p>" + _LONG + "</p></footer>", False), ("<p>Now.</p>", True),
     ('<div class="comments"><p>No.</p></div><div class="notice"><p>Old.</p></div></article>', False)],
    # Plain text without any markup around it.
    [("<p>" + _LONG + "</p><p>" + _LONG * 4 + "</p><p>" + _LONG * 3 + "</p>", True),
     ('<div class="comments"><p>' + _LONG + "</p><p>They should have closed them sooner.</p></div>", False)],
    [("<p>" + _LONG + "</p>", True), ("<p>The bridges open again on Monday.</p>", True)],
    [(_LONG * 3, True)],
    [("The bridges open again on Monday.", True)],
    # Outside an article, links as long as a paragraph are still only links to other pages.
    [("<div><p>" + _LONG * 2 + "</p><p>" + _LONG + "</p></div>", True),
     ('<div><p><a href="/d">' + _LONG + '</a></p><p><a href="/e">' + _LONG * 2 + '</a></p><p><a href="/f">' + _LONG + "</a></p></div>", False)],
]
