"""Made-up web pages from which the weights of main text and of everything else are learned.

They show common layouts. Text that begins with "+" belongs to the page's main text; all
other text doesn't. Only the elements around a text matter, not its words.
"""

PAGES = (
    # News site
    """<header class="site-header masthead"><a href="/">Herald</a><form role="search">Search</form></header>
    <nav class="main-menu"><ul><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    <div id="breaking-news-banner">Storm warning</div>
    <main><article class="story"><header><h1>+Bridge opens</h1><p class="lead">+Crowds came early.</p></header>
    <figure><img src="b.jpg"><figcaption>+The bridge at dawn</figcaption></figure>
    <p>+The mayor cut the ribbon.</p><div class="advertisement">Buy shoes</div><p>+Traffic starts on Monday.</p>
    <h2>+Costs</h2><p>+It cost less than planned.</p><aside class="related">Read also</aside><p>+Ferries stop.</p>
    <div class="share-buttons social"><a>Share</a></div></article>
    <section id="comments" class="reader-comments"><h2>Comments</h2><article class="comment"><p>I liked it.</p>
    <p>Me too.</p></article><form class="reply">Your answer</form></section></main>
    <aside class="sidebar"><h3>Most read</h3><ol><li><a>Rain</a></li></ol><p>Weather today</p></aside>
    <footer><p>Copyright Herald</p><ul><li><a>Imprint</a></li></ul></footer>""",
    # Blog
    """<div id="page"><div id="header"><h1><a>My garden</a></h1><p>A diary</p></div>
    <div id="menu"><ul><li><a>Home</a></li><li><a>About</a></li></ul></div>
    <div id="content"><div class="post hentry"><h2 class="entry-title">+Tomatoes</h2>
    <div class="entry-content"><p>+They grow well.</p><ul><li>+Water them</li><li>+Tie them up</li></ul>
    <blockquote><p>+Never in the evening</p></blockquote><p>+More next week.</p></div>
    <div class="tags">Filed under plants</div></div>
    <div class="comments-area"><h3>Two replies</h3><ol class="commentlist"><li><p>Thanks!</p></li></ol>
    <form id="commentform"><label>Name</label><p>Leave a reply</p></form></div>
    <div class="pagination"><a>Older posts</a></div></div>
    <div id="sidebar" class="widget-area"><div class="widget"><h3>Archive</h3><ul><li><a>May</a></li></ul></div></div>
    <div id="footer"><p>Powered by soil</p></div></div>""",
    # Handbook
    """<div class="cookie-notice consent" role="dialog"><p>We use cookies.</p><button>Fine</button></div>
    <div class="navbar top"><a>Docs</a></div><div class="breadcrumbs"><a>Start</a> / <a>Install</a></div>
    <div class="toc sidebar"><ul><li><a>One</a></li><li><a>Two</a></li></ul></div>
    <main role="main"><h1>+Install</h1><p>+Run this.</p><pre>+make install</pre><h2>+Settings</h2>
    <table><tr><th>+Name</th><th>+Value</th></tr><tr><td>+depth</td><td>+7</td></tr></table>
    <dl><dt>+depth</dt><dd>+How far it looks</dd></dl><p>+That is all.</p></main>
    <div class="footer"><a>Privacy</a> <a>Terms</a></div>""",
    # Plain pages
    """<h1>+On rivers</h1><p>+They flow.</p><p>+They bend.</p><p>+They end in the sea.</p>""",
    """<p>+A short note.</p>""",
    """<div>+Written without any paragraph.<br>+Second line.</div><hr><div class="footer">Last changed in May</div>""",
    """<center><h2>+Results</h2><table><tr><td>+Anna</td><td>+12</td></tr><tr><td>+Ben</td><td>+9</td></tr></table>
    </center>""",
    # Shop and portal, laid out by nested boxes
    """<div class="wrapper"><div class="header top-bar"><div>Call us</div><div class="login">Sign in</div></div>
    <div class="ad">Cheap flights</div><div class="row"><div class="left menu"><div><a>Pots</a></div><div><a>Pans</a></div>
    </div><div class="main-content"><div class="text"><h1>+Cast iron</h1><div>+Heavy but lasting.</div>
    <div>+Season it first.</div></div><div class="promo banner">Two for one</div></div>
    <div class="right sidebar"><div class="ads sponsored">Loans</div><div class="newsletter subscribe"><p>Get our letter</p>
    <form><p>Mail address</p></form></div></div></div><div class="copyright">All rights reserved</div></div>""",
    # News page of a smaller site, with boxes inside the article
    """<nav><a>Home</a></nav><div class="notice alert"><p>Our office is closed.</p></div>
    <article><h1>+Choir wins</h1><p>+First prize again.</p><div class="ad advert"><p>Pianos</p></div><p>+They sang twice.</p>
    <nav class="pager"><a>Next</a></nav><form><p>Vote now</p></form><footer><p>Posted by admin</p></footer></article>
    <div class="comments"><div class="comment"><p>Well done</p></div></div>
    <div class="popup modal"><h2>Wait</h2><p>Join us</p></div><footer>Choir news</footer>""",
    # Encyclopedia
    """<div id="banner-notice"><p>Please donate</p></div><div id="main" class="body"><h1 class="heading">+Otter</h1>
    <div class="body-text"><p>+A mammal.</p><h2>+Food</h2><p>+Fish mostly.</p><ul><li>+Trout</li><li>+Eel</li></ul>
    <div class="navbox navigation"><ul><li><a>Badger</a></li></ul></div></div></div>
    <div id="navigation"><h3>Tools</h3><ul><li><a>Print</a></li></ul></div><div id="footer"><ul><li>Text is free</li></ul></div>""",
    # Forum and question pages
    """<header><h1>Answers</h1><nav><ul><li><a>Topics</a></li></ul></nav></header><section class="article"><h1>+Why is the sky blue</h1>
    <section><p>+Short waves scatter more.</p></section><section><h2>+Sunset</h2><p>+The path is longer.</p></section></section>
    <section class="recommended related"><h2>See also</h2><p>Rainbows</p></section>
    <section class="discussion comments"><p>First!</p></section><aside><p>About the author</p></aside><footer><p>Help</p></footer>""",
    # Boxes named by their place on the page, which says nothing about their text
    """<div id="page" class="wrapper container site"><div class="row"><div class="column left"><p>+Bees dance.</p>
    <p>+The dance shows the way.</p></div><div class="column right"><div class="ads"><p>Honey sale</p></div></div></div>
    <div class="row bottom"><div class="newsletter"><p>Letters by mail</p></div></div></div>""",
    """<div class="site wrapper page"><div class="top"><h1>+Snow</h1><p>+It fell all night.</p><p>+Roads are closed.</p></div>
    <div class="container"><ul class="menu"><li><a>Weather</a></li></ul><h3>+Schools</h3><p>+They stay shut.</p>
    <ol><li>+North</li><li>+South</li></ol></div></div><div class="cookie banner"><p>Cookies help us</p></div>""",
    """<body class="page news"><div class="container"><div class="news row"><h1>+New clock</h1><p>+It is loud.</p>
    <ul><li>+It chimes hourly</li><li>+It rests at night</li></ul></div><div class="widget"><p>Polls</p></div></div></body>""",
    # Other people's words and boxes inside articles
    """<header><h1>Toys today</h1><p>Since last year</p></header><article class="page"><h1>+Kites</h1><p>+Hold the string.</p><section class="ad"><p>Wind jackets</p></section>
    <p>+Let go slowly.</p><div class="sponsored promo"><p>Try our glue</p></div><div class="newsletter signup"><p>Sign up</p>
    </div><p>+Wait for wind.</p><div class="notice"><p>Content may be old</p></div><ul><li>+Red kite</li><li>+Blue kite</li></ul>
    <aside><p>Editors wanted</p></aside><div class="comments"><h3>Replies</h3><ul><li><p>Mine broke.</p></li></ul></div>
    <section class="responses"><div class="comment"><p>Same here</p></div></section></article>""",
    """<article><header class="header"><h1>+Soup</h1><p>+Serves four.</p></header><div class="advert"><p>Pans</p></div>
    <ol><li>+Boil water</li><li>+Add salt</li></ol><div class="share"><p>Tell a friend</p></div><form><p>Rate it</p></form>
    <div class="related"><ul><li><p>Stew</p></li></ul></div></article><header><p>Kitchen weekly</p></header>
    <div class="disclaimer notice"><p>We may earn money</p></div><div class="cookies"><p>Accept all</p></div>""",
)
