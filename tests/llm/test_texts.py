import itertools
import random
import time

import pyarrow as pa

from tests.llm.rows import documents, prose
from tessera.llm import chat, main_text, secret_scan, toxicity


def test_patterns_and_model_find_secrets(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)

    def filled(secret):
        return f"{prose(rng, 'en', 12)} {secret} {prose(rng, 'en', 12)}"

    def digits(n, letters):
        return "".join(rng.choices(letters, k=n))

    texts = [filled(f"password={digits(18, '0123456789abcdef')}") for _ in range(60)]
    texts += [filled("AKIA" + digits(16, "ABCDEFGH234567")) for _ in range(60)]
    texts += [filled(".".join(str(rng.randint(100, 255)) for _ in range(4))) for _ in range(60)]
    tagger = secret_scan.train(documents(spark, texts))
    assert secret_scan.spans("Token: 'abcdefghijkl' x", tagger) == [(0, 20, 0)]
    assert secret_scan.pattern_spans("password=secret: abcdefghijklmnop") == []     # the first value is too short
    # An access key in lower case and with another start is only known to the model.
    unseen = filled("password " + digits(18, "ABCDEFGH234567"))
    assert [k for _, _, k in secret_scan.spans(unseen, tagger)] == [3]
    assert secret_scan.spans(texts[-1], tagger) == []
    for unseen in ("hunterxyz", "Tr0ub4dor&3!x$", "correct$horse!battery"):
        text = filled(f'password = "{unseen}"')
        assert [(text[s:e], k) for s, e, k in secret_scan.spans(text, tagger)] == [(unseen, 3)]
    odd = documents(spark, [None, "", "ä" * 50 + "0" * 16, "f" * 200_000])
    got = {r.doc_id: [(s.kind, s.start, s.end_at) for s in r.secrets] for r in secret_scan.find_secrets(odd, tagger).collect()}
    assert got == {0: [], 1: [], 2: [("hex", 50, 66)], 3: [("hex", 0, 200_000)]}
    assert secret_scan.train(documents(spark, [None, "plain words"])) is None


def test_chains_hold_all_tokens_around():
    words = [f"w{'x' * (i % 7)}" for i in range(400)]
    words[100] = words[300] = "a1"
    text = " ".join(words)
    found = [[t[0] for t in chain] for chain in secret_scan.chains(text)]
    assert len(found) == 2 and all("a1" in c and 20 < len(c) < 80 for c in found)
    assert [t[0] for c in secret_scan.chains("1 " * 5000) for t in c] == ["1"] * 5000
    assert secret_scan.chains("only plain words here") == []


def test_best_tags_match_all_taggings():
    rng = random.Random(2)
    for _ in range(50):
        emit = secret_scan.np.array([[rng.gauss(0, 2) for _ in range(3)] for _ in range(4)])
        step = secret_scan.np.array([[rng.gauss(0, 2) for _ in range(3)] for _ in range(3)])
        tagger = secret_scan.Tagger({str(i): i for i in range(4)}, emit, step)
        chain = [[str(rng.randrange(4)), "unknown"] for _ in range(4)]

        def total(tags):
            whole = [0, *tags, 0]
            return sum(step[a, b] for a, b in zip(whole, whole[1:])) + sum(
                emit[int(f[0]), t] for f, t in zip(chain, tags))

        best = max(map(total, itertools.product(range(3), repeat=4)))
        assert abs(total(tagger.tags(chain)) - best) < 1e-9


LONG = "A sentence that is long enough to count as text in an article, and then some more of it."


def test_main_text_leaves_page_furniture_out(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
      <nav><ul><li><a href=/a>Home</a></ul></nav><div class="cookie-notice">{LONG}</div>
      <div id=content><h1>Title &amp; more</h1><p>{LONG}<br>next  line<p>Short.</p><div class=ad>{LONG}</div>
      <p>{LONG} <b>bold</b><script>var a="</p>";</script></p><p>End.</p></div>
      <aside>{LONG}</aside><section id="comments"><p>{LONG}</p><form>{LONG}</form></section>
      <footer>&copy; {LONG}</footer></body></html>"""
    want = f"Title & more\n{LONG} next line\nShort.\n{LONG} bold\nEnd."
    assert main_text.main_text(page) == want
    assert main_text.main_text(f"<article><p>{LONG}</p><p>cut <foo") == f"{LONG}\ncut"
    assert [main_text.main_text(h) for h in (None, "", "<p></p>", "word", "<nav>only</nav>")] == ["", "", "", "word", ""]
    assert main_text.main_text("<p>" + LONG * 5000) == " ".join([LONG * 5000])
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(pages).collect()} == {1: want, 2: ""}


def test_main_text_has_all_sections():
    first, second = f"<p>{LONG}</p>" * 6, f"<p>{LONG}</p>" * 2
    want = "\n".join(["Title", *[LONG] * 8])
    for tag in ("article", "main", "div"):
        page = f"<body><nav>Menu</nav><{tag}><h1>Title</h1><section>{first}</section><section>{second}</section></{tag}>"
        assert main_text.main_text(page + "<footer>End</footer></body>") == want


def test_main_text_goes_by_whole_names():
    assert main_text.main_text(f'<body><div class="content no-sidebar"><p>{LONG}</p></div></body>') == LONG
    page = f'''<article><h2 id="related-work">Related</h2><p>{LONG}</p><h2 id="search-results">Results</h2>
      <p class="comment">{LONG}</p><h2 id="search">Search</h2><p>{LONG}</p></article>
      <div class="site-footer">{LONG}</div><ul class="comment-list"><li>{LONG}</ul>'''
    assert main_text.main_text(page) == "\n".join(["Related", LONG, "Results", LONG, "Search", LONG])
    assert main_text.main_text(f'<body><div class="widget"><p>{LONG}</p></div></body>') == LONG


def test_repairs_are_the_cheapest():
    rng = random.Random(3)

    def brute(roles, state=0):
        if not roles:
            return chat.INSERT * len(chat.ENDING[state])
        return min(cost + brute(roles[1:], new) for cost, new, _, _ in chat.choices(state, roles[0]))

    for _ in range(60):
        roles = [rng.randrange(4) for _ in range(rng.randint(1, 5))]
        whole = chat.path([[chat.cheapest(roles, s)[0] for s in range(4)]])
        cut = rng.randint(0, len(roles))
        halves = chat.path([[chat.cheapest(r, s)[0] for s in range(4)] for r in (roles[:cut], roles[cut:])])
        assert whole[1] == halves[1] == brute(roles)


def test_conversations_are_rendered_and_parts_join(spark):
    # Made-up turns.
    turns = [(1, 0, "User ", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"),
             (2, 5, "assistant", "first"), (2, None, None, None),
             *((3, i, ("user", "assistant")[i % 2], str(i)) for i in range(3000)), (3, 3000, "user", "last"),
             (None, 0, "user", "nobody"),
             *((4, 1_700_000_000_000 + 9000 * i, ("user", "assistant")[i % 2], str(i)) for i in range(9)),
             (5, 0, "tool", "same"), (5, 0, "function", "same"),
             *((6, 1_700_000_000_000 + 9000 * i, ("user", "assistant")[i % 2], str(i)) for i in range(9000))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got, rows = {}, chat.repair(table).collect()
    assert sorted((r.conv_id or 0, r.part) for r in rows) == [*((i, 0) for i in range(6)), (6, 0), (6, 1), (6, 2)]
    for r in sorted(rows, key=lambda r: r.part):
        got[r.conv_id] = got.get(r.conv_id, "") + r.text

    def turn(role, text):
        return f"<|im_start|>{role}\n{text}<|im_end|>\n"

    assert got[1] == turn("user", "hi") + turn("assistant", "hello")
    assert got[2] == turn("user", "") + turn("assistant", "first")
    assert got[3] == "".join(turn(("user", "assistant")[i % 2], i) for i in range(3000)) + \
        turn("user", "last") + turn("assistant", "")
    assert got[4] == "".join(turn(("user", "assistant")[i % 2], i) for i in range(9)) + turn("assistant", "")
    assert got[5].count("same") == 2
    assert got[6] == "".join(turn(("user", "assistant")[i % 2], i) for i in range(9000))
    assert got[None] == turn("user", "nobody") + turn("assistant", "")
    assert chat.repair(table.limit(0)).count() == 0


def test_blocks_of_a_page_are_told_apart():
    words, more = "word " * 40, "more " * 90

    def text(html):
        return main_text.main_text(html).replace(words.strip(), "W").replace(more.strip(), "M")

    assert text(f'<ul><li class="ad">Buy<li>{words}</ul>') == "W"
    assert text("a < b end") == "a < b end"
    assert text(f'<div class="no-sidebar"><p>{words}</div><div class="user-comments"><p>{more}</div>'
                '<div class="ad-slot">x</div>') == "W"
    assert text(f'<article><h1>T</h1><section>{more}</section><section id="search-results">{words}</section></article>') == "T\nM\nW"
    assert text(f'<article><h2 id="related-work">H</h2><p>{words}<div class="userComments">{more}</div></article>') == "H\nW"
    links = '<p><a href="/x">some other page</a></p>' * 5
    assert text(f"<div><h1>T</h1><p>{more}</p><p>End.</p>{links}<p>Imprint</p></div>") == "T\nM\nEnd."


def test_open_elements_take_linear_time():
    for cell in ("<td>x", "<li><a href=y>x", "<div>x", "<tr><td>x</b>", "<b>x</i>"):
        start = time.process_time()
        main_text.main_text("<table><i>" + cell * 8000)
        assert time.process_time() - start < 3


def test_pronoun_beside_an_insult_counts_anywhere():
    # A made-up insult.
    lexicon = {"gromp": 3.0}
    early = "your word " * 300 + "word " * 50
    assert toxicity.features(early + "you gromp", lexicon)[5] == 1 / 2
    assert toxicity.features("gromp word word " * 300 + "you word", lexicon)[5] == 1 / 4
    assert toxicity.features(early + "gromp", lexicon)[5] == 1 / 53
    assert toxicity.features("gromp word", lexicon)[5] == 1 / 1001


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(4)
    # Made-up insults.
    insults = ["gromp", "snarvel", "blurfing"]

    def text(label):
        words = prose(rng, "en", 40).split()
        for _ in range(3 * label):
            words.insert(rng.randrange(len(words)), "you " + rng.choice(insults))
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(600)]
    labelled = documents(spark, [text(n) for n in labels]).withColumn(
        "label", (toxicity.F.col("doc_id") % 4 == 0).cast("int"))
    odd = documents(spark, [text(1), text(0), "You GR0MP! you sn@rvel, gromp!", None, ""])
    got = {r.doc_id: r.score for r in toxicity.score(odd, labelled).collect()}
    assert min(got[0], got[2]) >= 0.7 and max(got[1], got[3], got[4]) < 0.3
    alone = toxicity.score(odd, labelled.where("label = 0")).collect()
    assert {r.score for r in alone} == {0.0}
