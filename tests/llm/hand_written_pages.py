"""Pages written by hand for the tests, in many layouts; every block of article text begins with ``+``.

The marks are taken out before a page is read.  All content is made up.
"""

PAGES = [
    # Plain article in a container with a compound class name.
    """<html><head><title>x</title></head><body><div class="site-top"><a href="/">The Daily Gull</a></div>
    <div class="story-text"><h1>+Harbour bridge reopens</h1><p>+The old bridge over the harbour reopened on Monday after two years of repairs.</p>
    <p>+Engineers replaced most of the deck and all of the cables.</p><p>+Traffic was light in the morning, the port said.</p></div>
    <div class="bottom-links"><a href="/a">About</a> <a href="/b">Contact</a></div></body></html>""",
    # Layout table of the nineties.
    """<body><table width=100%><tr><td><a href=1>News</a><br><a href=2>Sport</a><br><a href=3>Weather</a></td>
    <td><h2>+A walk along the canal</h2><p>+We set out before dawn, when the water was still and the herons had not yet woken.<p>+By noon we had passed
    the third lock and shared our bread with a lock keeper.<p>+He told us that the canal had frozen twice in his life.</td>
    <td><a href=4>Buy boots</a><br><a href=5>Maps</a></td></tr></table></body>""",
    # Comments inside the article element.
    """<body><header><h1>Kitchen Notes</h1></header><nav><ul><li><a href="#">Recipes</a></li><li><a href="#">Tips</a></li></ul></nav>
    <article><h2>+Bread without kneading</h2><p>+Mix flour, water, salt and a little yeast, and leave the dough alone until morning.</p>
    <p>+Bake it in a covered pot that is as hot as your oven allows.</p>
    <section id="comments"><h3>Comments</h3><p>Great recipe, thanks a lot!</p><p>Mine came out flat.</p></section></article>
    <footer>Copyright Kitchen Notes</footer></body>""",
    # No container at all.
    """<h1>+Notes on moss</h1><p>+Moss has no roots and drinks through its leaves, so it dries out and wakes up again within minutes.</p>
    <p>+Most of it grows where other plants can't.</p><p>+Gardeners fight it, though it does no harm to a lawn.</p>""",
    # Class names in another language.
    """<body><div id="kopf"><a href="/">Startseite</a> <a href="/x">Archiv</a></div><div class="beitrag"><h1>+Der Wald im Winter</h1>
    <p>+Im Winter ist der Wald still, aber nicht leer, denn viele Tiere bleiben wach.</p><p>+Spuren im Schnee verraten Fuchs und Hase.</p></div>
    <div class="fuss"><a href="/i">Impressum</a></div></body>""",
    # Meaningless class names of a script framework.
    """<body><div class="css-1x2y"><div class="css-ab"><a href="/">Home</a><a href="/w">World</a><a href="/t">Tech</a></div>
    <div class="css-9q"><h1>+Satellites count whales</h1><p>+Researchers have begun to count whales from space, using pictures sharp enough to show a single tail.</p>
    <p>+The method works best in calm water.</p><p>+Ships were needed for such counts until now, which took months.</p></div>
    <div class="css-77"><a href="/1">More stories</a><a href="/2">Whales again</a></div></div></body>""",
    # Cookie notice first, newsletter form in the middle.
    """<body><div class="cookie-banner">We use cookies to improve your visit. <button>Accept</button></div>
    <main><h1>+Why trains lean</h1><p>+A train that leans into a curve can go faster without spilling the coffee of those on board.</p>
    <form class="newsletter"><p>Get our letter every week.</p><input><button>Sign up</button></form>
    <p>+The lean is made by the track, by the train, or by both.</p></main><footer><p>All rights reserved.</p></footer></body>""",
    # Share buttons and a byline between heading and text.
    """<body><div id="content"><h1>+The last lighthouse keeper</h1><div class="share"><a href="#">Share</a> <a href="#">Tweet</a></div>
    <p>+For forty years she climbed the stairs each evening, also when the lamp had long been lit by a clock.</p>
    <p>+Now the tower is for sale.</p><blockquote>+I never minded the fog, she says.</blockquote></div>
    <div id="sidebar"><h3>Popular</h3><ul><li><a href="1">Ten islands</a></li><li><a href="2">Old maps</a></li></ul></div></body>""",
    # Lists as article text.
    """<body><nav><a href="/">Start</a></nav><div class="post"><h1>+What to pack for a week on foot</h1><p>+Less than you think, and all of it dry.</p>
    <ul><li>+Two shirts and three pairs of socks</li><li>+A pot, a spoon and a small stove</li><li>+Rain clothes that you have tried in rain</li></ul>
    <p>+Leave the book at home, since you will be too tired to read.</p></div><aside><p>Advertisement</p><a href="/shop">Tents from our shop</a></aside></body>""",
    # Comments after the article, in a list.
    """<body><div class="wrapper"><div class="entry-content"><h2>+Tuning an old piano</h2><p>+An old piano should be raised to pitch in several steps, or its strings may break.</p>
    <p>+Expect to come back after a month.</p></div><div class="comment-list"><div class="comment"><p>Ours broke two strings.</p></div>
    <div class="comment"><p>What does it cost?</p></div></div></div><div id="footer">Powered by gears</div></body>""",
    # Advert between paragraphs.
    """<body><section class="main-column"><h1>+Rivers underneath the city</h1><p>+More than a dozen rivers run through pipes below the streets, and you can hear some of them.</p>
    <div class="ad-slot"><a href="/buy">Cheap flights</a></div><p>+Plans to open one of them to the sky are twenty years old.</p>
    <p>+Two hundred metres were finished last spring.</p></section><div class="related"><a href="1">Fountains</a><a href="2">Sewers</a></div></body>""",
    # Long menu with many links before a short article.
    """<body><ul class="topnav"><li><a href="1">One</a></li><li><a href="2">Two</a></li><li><a href="3">Three</a></li><li><a href="4">Four</a></li>
    <li><a href="5">Five</a></li><li><a href="6">Six</a></li></ul><div class="text"><h1>+Ferry cancelled</h1><p>+The ferry will not run on Thursday because of strong winds.</p></div>
    <div class="footer"><a href="7">Timetable</a><a href="8">Fares</a></div></body>""",
    # Sidebar before the article.
    """<body><div class="left-menu"><h4>Topics</h4><a href="1">Birds</a><a href="2">Trees</a></div><div class="right-side"><h1>+Swifts sleep in the air</h1>
    <p>+A young swift that leaves its nest may not land again for two years.</p><p>+It eats, drinks and sleeps on the wing, high above the clouds.</p></div></body>""",
    # Breadcrumb, and tags below the text.
    """<body><div class="breadcrumb"><a href="/">Home</a> &gt; <a href="/g">Garden</a></div><article class="article-body"><h1>+Planting garlic</h1>
    <p>+Plant garlic in autumn, a hand apart, with the tip up.</p><p>+It needs the cold to split into cloves &amp; little else.</p></article>
    <div class="tags"><a href="t1">garlic</a> <a href="t2">autumn</a></div></body>""",
    # Article split over two containers.
    """<body><header class="masthead"><a href="/">The Valley Post</a></header><div class="lead"><h1>+School moves into the old mill</h1><p>+From August, ninety children will learn to read between millstones.</p></div>
    <div class="rest"><p>+The building stood empty for thirty years, and pigeons had to be moved first.</p><p>+The town paid for the roof, and parents painted the walls.</p></div>
    <footer class="colophon"><p>The Valley Post, Mill Lane 3</p></footer></body>""",
    # Headings between paragraphs.
    """<body><nav><a href="/">Index</a></nav><div class="doc"><h1>+How a lock works</h1><h2>+The pins</h2><p>+Small pins of different lengths keep the barrel from turning.</p>
    <h2>+The key</h2><p>+The right key lifts every pin to the same height, and the barrel turns.</p></div><div class="search-form"><form><label>Search</label><input></form></div></body>""",
    # Login form and notice around it.
    """<body><form class="login"><label>Name</label><input><label>Password</label><input type=password></form><div class="notice"><p>This site will be closed on Sunday.</p></div>
    <div class="page-content"><h1>+A clock made of flowers</h1><p>+Each kind of flower opens at its own hour, so a round bed of twelve kinds tells the time.</p>
    <p>+It is right to within half an hour on sunny days.</p></div></body>""",
    # Text directly in a container, with line breaks.
    """<body><div class="nav"><a href="1">Poems</a> <a href="2">Letters</a></div><div class="body">+It rained all night upon the tin,<br>and nobody came out or in,<br>the kettle sang, the fire was low,<br>and that was sixty years ago.</div>
    <div class="copyright">Copyright 1998</div></body>""",
    # Deeply nested wrappers.
    """<body><div><div><div><div><a href="/">Logo</a></div></div><div><div><div><h1>+Salt from the desert</h1><p>+Camels still carry slabs of salt across the desert, forty days there and back.</p>
    <p>+Lorries are quicker, but they break down more often.</p></div></div></div><div><div><a href="/p">Privacy</a> <a href="/c">Contact</a></div></div></div></div></body>""",
    # Teasers of other articles below the text.
    """<body><div class="header"><a href="/">Science for lunch</a></div><div class="content"><h1>+Ice that burns</h1><p>+Deep below the sea lies ice that holds so much gas that you can light it.</p>
    <p>+Nobody knows how much there is.</p></div><section class="teasers"><h3>Read next</h3><div><h4><a href="1">Glass that bends</a></h4><p>Thin glass can be rolled up.</p></div>
    <div><h4><a href="2">Wood that shines</a></h4><p>Without its brown part, wood lets light through.</p></div></section></body>""",
    # Nothing but a menu: no article.
    """<body><nav><ul><li><a href="1">Shop</a></li><li><a href="2">Basket</a></li><li><a href="3">Help</a></li></ul></nav><footer><a href="4">Terms</a></footer></body>""",
    # A dialogue about consent at the end.
    """<body><article><h1>+Counting snowflakes</h1><p>+No two snowflakes have been found alike, but then few people have looked.</p><p>+A farmer took five thousand pictures of them.</p></article>
    <div class="consent-dialog"><p>Your privacy matters to us. Choose what we may store.</p><button>Reject</button></div></body>""",
]
