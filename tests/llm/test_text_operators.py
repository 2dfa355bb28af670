import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from roadlens.llm import decontamination, line_dedup, main_text, mixing, quality_rules, url_rules

SPACE = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "one", "One\none", "a b a b a b a b", "\x85 é\x1fÉ | $5\n\n| x", "w " * 3000]


def docs_of(spark, texts):
    """Texts with a source, repeated rows and columns whose names clash with the results' ones."""
    rows = [(i, t, ["a", "b", None][i % 3], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, position long").repartition(3)


def prose(rng, words, n):
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n"]) for _ in range(n))


def measured(text):
    words = re.findall(SPACE, text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_text_measures_equal_a_step_by_step_count(spark):
    rng = random.Random(2)
    texts = [*ODD[:-1], *(prose(rng, ["ab", "c", "#d", "é|", "f"] * k + [f"w{i}" for i in range(50)], 120) for k in (1, 9, 30))]
    got = quality_rules.quality_rules(docs_of(spark, texts)).collect()
    assert {r.doc_id: r[1:6] for r in got} == {i: measured(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)


def test_rule_order_never_changes_a_verdict(spark):
    texts = ["SHOUT " * 3 + " ".join(f"W{i}" for i in range(60)), " | ".join(f"list{i}" for i in range(60)), " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))]
    docs = quality_rules.text_measures(docs_of(spark, texts))
    for order in (list(quality_rules.RULES), list(reversed(quality_rules.RULES))):
        kept = {r.doc_id: r.ok for r in docs.select("doc_id", quality_rules.first_broken_rule(order).isNull().alias("ok")).collect()}
        assert kept == {0: False, 1: False, 2: True}
    assert sorted(quality_rules.order_rules(docs_of(spark, texts))) == sorted(quality_rules.RULES)


def expected_targets(size, weights, most):
    """Share by weight, cap, and share out the excess again until none is above its limit."""
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped = dict.fromkeys(names, 0.0), set()
    while True:
        rest = sum(size.values()) - sum(target[s] for s in capped)
        for s in set(names) - capped:
            target[s] = rest * weight[s] / sum(weight[x] for x in set(names) - capped)
        over = {s for s in set(names) - capped if target[s] > most * size[s] + 1e-9}
        if not over:
            return target
        capped |= over
        target.update({s: most * size[s] for s in over})


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    source = lambda i: None if i % 11 == 0 else "tiny" if i % 401 == 0 else f"s{min(rng.randrange(12), 5)}"
    rows = [(i, source(i), " x" * rng.randrange(30) if i % 50 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    size, taken = {}, {}
    for i, s, t in rows:
        size[s] = size.get(s, 0) + len((t or "").split())
        taken[s] = taken.get(s, 0) + got[i].taken
        assert got[i].size == len((t or "").split()) and got[i].taken <= 3 * got[i].size
    for s, want in expected_targets(size, (5, 2, 1), 3).items():
        assert abs(taken[s] - want) <= 31
        assert all(abs(r.target - want) < 1e-6 and r.source_size == size[s] for i, r in got.items() if rows[i][1] == s)
    copies = {r.doc_id: r.n for r in mixing.mix_documents(docs).groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert all(copies.get(i, 0) * r.size == r.taken for i, r in got.items())


def test_contamination_equals_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = [f"t{i}" for i in range(40)]
    items = [(str(i), prose(rng, vocabulary, rng.choice([1, 2, 5, 13, 30]))) for i in range(25)] + [("9", "t1 t2"), ("n", None), ("e", "?!")]
    texts = [*ODD]
    for _ in range(40):
        held = rng.choice(items)[1] or ""
        texts.append(prose(rng, vocabulary, rng.randrange(60)) + rng.choice([held.upper(), held[:40], ""]) + "; " + prose(rng, vocabulary, 9))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = set()
    for i, t in enumerate(texts):
        own, hit, held = words(t), set(), set()
        for name, item in items:
            item = words(item)
            size = min(13, len(item))
            for a in range(len(item) - size + 1 if item else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == item[a : a + size]:
                        hit |= set(range(b, b + size))
                        held.add(name)
        want.add((i, len(own), len(hit), tuple(sorted(held))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for chars in (decontamination.BLOCK_CHARS, 500):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        got = decontamination.benchmark_overlap(docs_of(spark, texts), benchmark).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got} == want
    assert decontamination.benchmark_overlap(docs_of(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_shared_lines_go_and_copies_stay(spark):
    own = lambda i: f"own text of page {i} that is much longer than what is shared {hashlib.md5(str(i).encode()).hexdigest()}"
    rows = [(i, f"{own(i)}\n  Cookie notice\t\n{own(i + 1000)}" + ("\nread more" if i < 9 else ""), f"site{i}") for i in range(12)]
    rows += [(100 + i, "a copied page\nwith lines of its own", f"site{i}") for i in range(12)]
    rows += [(200, None, "site1"), (201, "", None), (202, "Cookie notice and more\n\n", None), (0, rows[0][1], "site0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit("x"))
    got = line_dedup.remove_shared_lines(docs)
    assert got.columns == docs.columns
    cut = {(i, t.replace("\n  Cookie notice\t", "") if t and i < 100 else t) for i, t, _ in rows}
    assert {(r.doc_id, r.text) for r in got.collect()} == cut and got.count() == len(rows)
    assert line_dedup.remove_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_go_whatever_their_share(spark):
    passage = "a long passage that was put on many short pages and fills most of each of them"
    rows = [(i, f"{passage}\nown {i}", f"site{i}") for i in range(12)] + [(20, f" {passage}", "site0")]
    rows += [(100 + i, "a copied page\nwith lines of its own" + " " * i, f"site{i}") for i in range(12)]
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own {i}" if i < 12 else "" if i == 20 else t for i, t, _ in rows}


def test_stories_on_many_sites_stay_with_their_own_bylines(spark):
    story = [f"paragraph {k} of a story that an agency sold to a dozen sites" for k in range(6)]
    rows = [(i, "\n".join([f"By writer {i}", *(story if i % 4 else story[1:]), "Cookie notice"]), f"site{i}") for i in range(12)]
    rows += [(50 + i, f"page {i} has a text of its own that nobody else has\nCookie notice", f"site{i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"_id": F.lit("a"), "_text": F.lit("b")})
    got = line_dedup.remove_shared_lines(docs).collect()
    assert {(r.doc_id, r.text, r._id, r._text) for r in got} == {(i, t.replace("\nCookie notice", ""), "a", "b") for i, t, _ in rows}


@pytest.mark.parametrize("sites", [9, 10, 11])
def test_sites_are_counted_exactly_around_the_limit(spark, sites):
    rng = random.Random(sites)
    rows = [(100 * k + i, f"own text {k} {i} {rng.random()} of this page\nline {k}", f"site{i % (sites + k % 2)}") for k in range(20) for i in range(30)]
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.split("\n")[0] if sites + i // 100 % 2 >= 10 else t for i, t, _ in rows}


RULES = [*url_rules.SITE_RULES, ("example.com", "/en/a", "allow"), ("example.com", "/en/ab/c", "block")]


def expected_rule(url):
    """The longest fitting entry by plain string comparison."""
    if not url or "://" not in url:
        return None, None, None, "review"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "review"


def test_urls_equal_plain_matching(spark):
    urls = [f"{s}{h}{p}" for s in ("https://", "x://y://") for h in ("COM", "a.com", "Example.com", "www.example.com", "notexample.com", "b.net", "net", "", "a.com:80")
            for p in ("", "/", "/en", "/en/", "/en/a", "/en/ab/c?x=/", "/en/abc#/fr/", "/fr/1", "?/en/", "/en//x")] + [None, "", "example.com/en/", "://"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages, RULES, default="review").collect()}
    assert got == {i: (*(x or "" for x in expected_rule(u)[:2]), *expected_rule(u)[2:]) for i, u in enumerate(urls)}


# Pages below are made up for the tests.
@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p></p><!-- x", ""), ("just text, no markup", "just text, no markup"), ("<p>a<![if x]>b", "ab"),
    ("<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><li>Menu</nav>"
     "<article><h1>Head  line</h1><p><b>One &amp; two,<br>three.<p>Four <a href=x>five</a>\n six.</article>"
     "<div class='ad'>Buy, buy, buy</div><div id=comments><p>First, of all comments, with many, many, commas</div><footer>&copy; me</footer>",
     "Head line\n\nOne & two, three.\n\nFour five six."),
    ("<body><div><p>" + "Long, long text. " * 9 + "<script>var t='</p>';</script></p><ul><li>point one, of two<li>point two</ul></div><div><a href=1>x</a> <a href=2>y</a></div>",
     ("Long, long text. " * 9).strip() + "\n\npoint one, of two\n\npoint two"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("before", [
    '<script>document.write("<!-- x")</script>', "<style><!-- p{}</style>", "<p title='<!-- x'></p>", "<!-- x --!>", "<!-->", "<title>On <!-- in pages</title>", "<textarea><!--</textarea>",
])
def test_only_comments_hide_text(before):
    assert main_text.main_text(f"{before}<article><p>The article.</p>") == "The article."
    assert main_text.main_text(f"{before}<article><p>The article.</p><!-- hidden -->") == "The article."
    assert main_text.main_text(f"{before}<article><p>The article.</p><!-- hidden <p>text") == "The article."


LONG = ("Long, long text. " * 20).strip()


@pytest.mark.parametrize("html,text", [
    (f"<article><h1>Head</h1><div><p>{LONG}</div></article>", f"Head\n\n{LONG}"),
    (f"<main><h1><a href=x>Head</a></h1><section><p>{LONG}</section><section><p>Short end.</section><nav>Menu</nav></main><div>Other</div>", f"Head\n\n{LONG}\n\nShort end."),
    (f"<body><div><div><h1>Head</h1></div><div><p>{LONG}</div><div><a href=x>Next</a></div></div>", f"Head\n\n{LONG}"),
    # Wrappers around the whole page may be named for what else they hold.
    (f'<div class="site has-sidebar"><article><p>{LONG}</article><div class=sidebar>Other</div></div>', LONG),
    (f'<div class="wrap nav-open"><nav>Menu</nav><article><p>{LONG}</article></div>', LONG),
    (f'<form id=aspnetForm><input><div><p>{LONG}</div></form>', LONG),
    (f'<div class="page sidebar-left"><div><p>{LONG}</div></div>', LONG),
    (f"<div class=content><p>{LONG}</div><div id=comments><article><p>{LONG} {LONG} {LONG}</article></div>", LONG),
    (f"<body><div><p>{LONG}<p>The end.<ul><li><a href=x>Source one</a><li><a href=x>Source two</a></ul></div></body>", f"{LONG}\n\nThe end.\n\nSource one\n\nSource two"),
    (f"<body><div><div><p>{LONG}</div><p>The end.</div></body>", f"{LONG}\n\nThe end."),
    (f"<article><p>If <math><mi>x</mi></math> then {LONG}</article>", f"If x then {LONG}"),
])
def test_all_parts_of_an_article_stay(html, text):
    assert main_text.main_text(html) == text


def test_deeply_nested_and_very_long_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<div>" * 3000 + "deep text"), (2, None, "<p>" + "word, " * 50000), (2, None, None)], "page_id long, url string, html string")
    got = main_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, 9), (2, 0), (2, 299999)]
