"""Small labelled pages, made up to train the main-text extractor.

The main text lies between ``<!--main-->`` and ``<!--/main-->``."""

PAGES = (
    """<html><head><title>Otters return to the river</title><script>var a = 1;</script></head><body class="page">
<header class="site-header"><div class="logo">River News</div><nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li></ul></nav></header>
<div class="cookie-notice consent">We use cookies to make this site better for you and for our partners. <button>Accept</button></div>
<article><!--main--><h1>Otters return to the river</h1><p>After forty years without a single sighting, three otters were seen below the old mill on Sunday morning.</p>
<p>The town had cleaned the banks and let the reeds grow back, and the fish came first.</p><blockquote>They looked at home at once, said a walker.</blockquote><!--/main--></article>
<aside class="sidebar related"><h3>Read more</h3><ul><li><a href="/1">Fish ladders explained</a></li><li><a href="/2">The mill reopens</a></li></ul></aside>
<section id="comments" class="comments"><h3>2 comments</h3><div class="comment">What wonderful news, I hope that they will stay with us for good.</div><div class="comment reply">So do I, they are lovely animals to watch.</div></section>
<footer class="footer"><p>Copyright River News. All rights reserved.</p><ul><li><a href="/i">Imprint</a></li></ul></footer></body></html>""",
    """<html><body><div id="top-bar" class="navbar navigation"><a href="/">Start</a> <a href="/shop">Shop</a> <a href="/help">Help</a></div>
<div class="breadcrumbs breadcrumb"><a href="/">Start</a> / <a href="/g">Garden</a></div>
<div class="ad advert">Buy two pairs of garden gloves and get a third pair for free, only this week in all our shops.</div>
<div id="content" class="content post"><!--main--><h2>Pruning apple trees</h2><p>Prune on a dry day in late winter, before the buds swell.</p><ul><li>Take out dead wood first.</li><li>Then open the crown to the light.</li></ul>
<p>A clean cut heals within one summer; a torn one may never do so.</p><!--/main--></div>
<div class="share social"><a href="#">Share</a><a href="#">Tweet</a></div><form class="newsletter subscribe signup"><label>Get our weekly letter with tips</label><input name="m"><button>Subscribe</button></form>
<div class="widget popular"><h4>Popular</h4><ol><li><a href="/a">Compost</a></li><li><a href="/b">Moles</a></li></ol></div><div id="footer" class="bottom legal">Terms of use and privacy policy of the garden club.</div></body></html>""",
    """<html><body><nav><a href="/">Blog</a><a href="/me">About me</a></nav><main id="main" role="main" class="main-content text"><!--main--><h1>A night on the pass</h1><p>The hut was full, so we slept under the roof with our boots for pillows.</p>
<figure><img src="h.jpg"><figcaption>The hut at dawn.</figcaption></figure><p>By four the wind had dropped, and we could hear the bells from the other valley. <em>Nobody</em> spoke until the <a href="/t">tea</a> was hot.</p><table><tr><td>Height</td><td>2400 m</td></tr></table><!--/main--></main>
<div class="banner promo sponsored">Our partner sells boots that last a lifetime, with free delivery to your door.</div><div class="disqus discussion responses"><p>Great story, thank you for sharing it with all of us.</p></div>
<div class="pagination pager"><a href="/1">Older</a><a href="/3">Newer</a></div><footer>Written by hand. <a href="/f">Feed</a></footer></body></html>""",
    """<html><body><div class="header masthead"><h1>The Evening Post</h1><form class="search login"><input name="q"><button>Search</button></form></div>
<div class="alert notice warning">This site will be down for maintenance on Sunday from two to four in the morning.</div><div class="popup modal overlay">Join now and never miss an evening again, the first month costs you nothing.</div>
<div class="story article-body entry"><!--main--><p>The council voted late on Monday to keep the tram line open at night.</p><p>Nine members were in favour, four against, and two had already gone home by tram.</p><p>The new timetable starts in May.</p><!--/main--></div>
<div class="recommended more-stories links"><a href="/x">Bus strike ends</a><a href="/y">Bridge to close</a></div><div class="ads advertisement sponsor">Fresh bread every night until ten, right beside the tram stop at the market.</div>
<div class="author-tools toolbar tags"><a href="/t1">Transport</a><a href="/t2">Council</a></div><div class="copyright">The Evening Post, printed daily.</div></body></html>""",
)
