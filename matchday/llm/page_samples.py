"""Small pages that say which text blocks of a page belong to its article.

M and a number stand for so many words of the article, B for so many words of
anything else. The pages are made up.
"""

LABELLED_PAGES = (
    # the article is named
    """<header><a href=/>B2</a><p>B6</header><nav><ul><li><a href=/a>B1</a><li><a href=/b>B2</a></ul></nav>
    <article><h1>M7</h1><p>M60<p>M3<p>M25<ul><li>M4<li><a href=/c>M3</a></ul><div class=ad>B20</div><p>M1</article>
    <aside><h3>B2</h3><p>B40</aside><section class=comments><p>B35<p>B2</section><footer>B12</footer>""",
    """<div class=cookie-notice>B45</div><p>B30<main><h1>M3</h1><p><a href=/x>M6</a><p>M90<h2>M2</h2><p>M14</main>
    <p>B25<div><a href=/y>B8</a></div><p>B3""",
    """<p>B4<article><p>M2</article><p>B50<ul><li><a href=/z>B5</a></ul>""",
    """<article><p><a href=/d>M4</a><p>M2<p>M30<p><a href=/e>M1</a><p><a href=/g>M9</a><p>M1<p><a href=/h>M3</a></article>""",
    """<article><p>M1<p><a href=/1>M12</a><p>M1<p><a href=/2>M2</a><p>M30<p><a href=/3>M9</a><p>M12<p><a href=/4>M1</a><p>M3</article>""",
    """<article><p><a href=/5>M20</a><p><a href=/6>M8</a><p>M5<p>M4<p>M50<p>M2<p><a href=/7>M15</a><p><a href=/8>M1</a></article>""",
    """<p>B3<article><p>M8<p><a href=/9>M3</a><p>M1</article><p><a href=/0>B10</a>""",
    """<article><ul><li><a href=/j>M2</a><li><a href=/o>M5</a><li>M1</ul><h2>M1</h2><p>M9<h2>M2</h2></article>""",
    # only a container hints at it
    """<div id=top><a href=/>B1</a> <a href=/n>B2</a></div><div id=content><h1>M5</h1><p>M40<p>M6<p>M70
    <div class=sidebar><p>B30</div><p>M2</div><div>B9</div><div><a href=/q>B4</a></div>""",
    """<p>B12<div class=entry><p>M1<p>M33<p><a href=/w>M5</a><p>M20</div><p>B28<p>B6""",
    # nothing is named
    """<table><tr><td><a href=/>B1</a><td><a href=/b>B2</a><td><a href=/c>B1</a></table>
    <table><tr><td><h1>M6</h1><p>M55<p>M8<p>M80<p>M31</table><p><a href=/t>B3</a><p>B5""",
    """<div><a href=/>B3</a></div><div><a href=/b>B2</a></div><h2>M4</h2><div>M28</div><div>M12</div><div>M45</div>
    <div><a href=/l>B6</a> B1</div><div><a href=/m>B7</a></div><div>B4</div>""",
    """<div><a href=/>B2</a></div><h1>M4</h1><p>M52<p>M2<p>M60<p>M1<p>M35<p>M3<p>M48<p><a href=/p>B3</a><p><a href=/q>B2</a>""",
    """<ul><li><a href=/>B1</a><li><a href=/n>B1</a></ul><p>M30<p>M2<p>M3<p>M44<p>M20 <a href=/e>M2</a><p>M2<p>M31<hr><p>B3""",
    """<p>M75<p>M40""",
    """<p>M18""",
    """<h1>M3</h1><p>M4<p>M22<p>M5<p>M38<hr><p>B3<p><a href=/f>B2</a>""",
    """<div><a href=/>B2</a> B2 <a href=/r>B2</a></div><div>B2</div><div><a href=/s>B9</a></div><div><a href=/u>B12</a></div>""",
    """<h1>M2</h1><div>M65 <a href=/v>M3</a> M20</div><div>M30 <a href=/k>M6</a></div><div><a href=/i>B5</a></div><div>B2</div>""",
)
