"""Invented web pages whose elements are labelled, to teach the main-text model.

``data-main="1"`` marks an element and what lies in it as main text, ``"0"``
the opposite; the page itself starts as 0.
"""

LONG = "The committee met on Tuesday, heard three reports and agreed to publish the figures before the end of the month."
MORE = "Nobody had expected the bridge to open this early, but the weather held, and the last bolts were set by noon."
TEXT = f"{LONG} {MORE}"
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Sport</a></li><li><a href="/d">About us</a></li></ul>'

PAGES = [
    f'<body><nav>{MENU}</nav><article data-main="1"><h1>Bridge opens</h1><p>{TEXT}</p><p>{MORE}</p><p>It is open.</p></article><footer>&copy; Daily. {LONG}</footer></body>',
    f'<body><header><div class="logo"><a href="/">Daily</a></div>{MENU}</header><main data-main="1"><h1>Figures</h1><p>{LONG}</p><ul><li>{MORE}</li><li>Two.</li></ul>'
    f'<aside class="related" data-main="0"><h3>Read more</h3><p><a href="/x">{MORE}</a></p></aside><p>{TEXT}</p></main><footer><p>Contact</p><p>{MORE}</p></footer></body>',
    f'<body><div id="header" class="top">{MENU}</div><div class="ad banner">{MORE}</div><div id="content" class="post entry" data-main="1"><h2>Notes</h2><p>{TEXT}</p>'
    f'<blockquote><p>{LONG}</p></blockquote><pre>x = 1</pre></div><div id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{LONG}</p></div>'
    f'<div class="comment"><p>{MORE}</p></div><form><p>Your name</p></form></div><div id="footer" class="footer">{LONG}</div></body>',
    f'<body><div class="cookie notice">We use cookies. {LONG}</div><div class="wrapper"><div class="sidebar widget">{MENU}<p>{MORE}</p></div>'
    f'<div class="article body text" data-main="1"><h1>Story</h1><p>{MORE}</p><p>{TEXT}</p><table><tr><td>One</td><td>{LONG}</td></tr></table></div></div></body>',
    f'<body><nav class="menu">{MENU}</nav><div class="ad">{LONG}</div><article data-main="1"><h1>Short</h1><p>Yes.</p></article><footer>{TEXT}</footer></body>',
    f'<body><section class="promo advert sponsored"><p>{TEXT}</p></section><section class="main story" data-main="1"><p>{TEXT}</p><div><p>{LONG}</p></div></section>'
    f'<section class="newsletter subscribe"><form><p>{LONG}</p></form></section><aside><p>{TEXT}</p></aside></body>',
    f'<body><div data-main="1"><p>{TEXT}</p><p>{TEXT}</p><p>{MORE}</p></div><div>{MENU}</div></body>',
    f'<body><p data-main="1">{TEXT}</p><p data-main="1">{LONG}</p></body>',
    f'<body><article data-main="1"><header><h1>Heading</h1></header><p>{TEXT}</p><p>{LONG}</p><div class="share social" data-main="0"><a href="/s">Share</a></div>'
    f'<section class="comments" data-main="0"><p>{TEXT}</p><p>{MORE}</p></section></article><footer><div><p>{TEXT}</p></div></footer></body>',
]
