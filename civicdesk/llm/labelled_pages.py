"""Small made-up web pages for training the page model; elements with ``data-main`` hold the article."""

_LONG = "A sentence that tells what happened, at some length, and why it mattered to the people there. Then came another one."
_SHORT = "He agreed."
_MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>World</a></li><li><a href='/c'>Sport</a></li></ul>"

PAGES = [
    f"<body><nav>{_MENU}</nav><div class='ad'>Buy two, get one free today.</div><article data-main><h1>A headline</h1><p>{_LONG}<p>{_SHORT}"
    f"<p>{_LONG}</article><footer>&copy; A paper &middot; All rights reserved.</footer></body>",
    f"<body><header><h1>The Daily</h1>{_MENU}</header><main><div class='content'><h1 data-main>A headline</h1><p data-main>{_LONG}</p>"
    f"<aside><h3>Related</h3><ul><li><a>Another story</a></li></ul></aside><p data-main>{_SHORT}</p><p data-main>{_LONG}</p></div>"
    f"<section id='comments'><h2>Comments</h2><p>{_LONG}</p><p>Nice one!</p></section></main><footer><p>{_SHORT}</p></footer></body>",
    f"<body><div id='cookie-notice'><p>We use cookies to improve this site.</p><button>Accept</button></div><div id='menu'>{_MENU}</div>"
    f"<div id='article-body' data-main><h2>A headline</h2><div>{_LONG}</div><ul><li>First point.</li><li>Second point.</li></ul><p>{_LONG}</p></div>"
    f"<div class='sidebar'><p>{_LONG}</p></div><div class='footer'>Contact us</div></body>",
    f"<body><div class='header'>The Daily</div><article><header data-main><h1>A headline</h1></header><p data-main>{_LONG}</p>"
    f"<div class='advert'><p>{_LONG}</p></div><blockquote data-main>{_SHORT}</blockquote><table data-main><tr><td>12</td><td>Cells</td></tr></table>"
    f"<form><label>Your e-mail</label><p>Subscribe to our letter.</p></form><p data-main>{_SHORT}</p></article>"
    f"<div class='comments'><div class='comment'><p>{_LONG}</p></div><div class='comment'>{_SHORT}</div></div></body>",
    f"<body><aside class='notice'><p>{_LONG}</p></aside><main data-main><h1>A headline</h1><p>{_SHORT}</p><p>{_LONG}</p><h2>More</h2><p>{_SHORT}</p>"
    f"<pre>x = 1</pre></main><aside><p>{_LONG}</p></aside><footer>{_MENU}<p>Imprint</p></footer></body>",
    f"<body><nav>{_MENU}</nav><div class='post'><h1 data-main>A headline</h1><p data-main>{_LONG}</p><p data-main>{_LONG}</p>"
    f"<div class='share'><a>Share</a></div></div><div class='related'><a>Next story</a><p>{_SHORT}</p></div><div class='newsletter'><p>{_LONG}</p></div></body>",
    f"<body><nav>{_MENU}</nav><article data-main><h1>A headline</h1><p><b>{_SHORT}<br><p>{_LONG}</article><footer>{_SHORT}</footer></body>",
    f"<body><div role='banner'>{_SHORT}</div><div role='main' data-main><p>{_LONG}</p><p>{_SHORT}</p></div><div role='contentinfo'>{_LONG}</div></body>",
    f"<body><p data-main>{_LONG}</p><p data-main>{_SHORT}</p><p data-main>{_LONG}</p></body>",
]
