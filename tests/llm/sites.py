"""Hand-written synthetic page layouts for tests. They share no code with the training layouts.

Each takes a title, the article's paragraphs as HTML, and a function that generates filler text.
"""


def blog(title, body, prose):
    return f"""<!DOCTYPE html><html><head><title>{title}</title></head>
    <body class="single has-sidebar"><div id="page">
    <header id="masthead"><p class="site-title"><a href="/">My site</a></p><p>{prose(8)}</p>
    <nav><ul><li><a href="/">Home</a><li><a href="/a">Archive</a></ul></nav></header>
    <div id="content"><main><article class="post type-post">
    <header class="entry-header"><h1 class="entry-title">{title}</h1></header>
    <div class="entry-content">{body}</div>
    <footer class="entry-footer">Posted in <a href="/c">Notes</a></footer></article>
    <div id="comments"><h2>2 thoughts</h2><ol class="comment-list">
    <li><article class="comment-body"><b>Kim</b><p>{prose(60)}</p></article></li>
    <li><article class="comment-body"><b>Sam</b><p>{prose(45)}</p></article></li></ol>
    <form><label>Your words</label><textarea>x</textarea><button>Post</button></form></div>
    </main><aside><h2>About</h2><p>{prose(50)}</p></aside></div>
    <footer><p>{prose(14)}</p></footer></div></body></html>"""


def news(title, body, prose):
    return f"""<html><body><div class="cookieBanner"><p>{prose(25)}</p><button>OK</button></div>
    <div id="topMenu"><a href="/1">World</a> <a href="/2">Sport</a> <a href="/3">Arts</a></div>
    <div class="grid"><div class="story-body"><h1>{title}</h1>{body}
    <div class="ad-slot"><p>{prose(18)}</p></div>
    <div class="shareTools"><a href="/f">Share</a> <a href="/m">Mail</a></div></div>
    <div class="right-sidebar"><h3>Most read</h3><ul><li><a href="/x">{prose(7)}</a></li>
    <li><a href="/y">{prose(6)}</a></li></ul></div></div>
    <div class="user-comments"><div><span>guest</span><p>{prose(70)}</p></div></div>
    <div id="site-footer">{prose(12)}</div></body></html>"""


def nameless(title, body, prose):
    return f"""<body><div class="q1"><a href="/">{prose(1)}</a> | <a href="/b">{prose(2)}</a></div>
    <div class="q2"><div class="q3">
    <ul><li><a href="/1">{prose(3)}</a><li><a href="/2">{prose(4)}</a>
    <li><a href="/3">{prose(2)}</a></ul></div><div class="q4"><h1>{title}</h1>{body}</div></div>
    <div class="q5">&copy; 2019 {prose(6)} <a href="/p">Privacy</a></div>"""


def table(title, body, prose):
    return f"""<BODY><TABLE WIDTH=100%><TR><TD COLSPAN=2><A HREF=/>{prose(2)}</A>
    <TR><TD><A HREF=/a>{prose(1)}</A><BR><A HREF=/b>{prose(2)}</A><BR><A HREF=/c>{prose(1)}</A>
    <TD><H1>{title}</H1>{body}<TR><TD COLSPAN=2><FONT SIZE=1>Copyright 1999 {prose(5)}</FONT>
    </TABLE></BODY>"""


SITES = (blog, news, nameless, table)
