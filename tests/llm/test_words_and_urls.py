"""Phrases, spelling variants and URL verdicts against plain versions; all texts and addresses are made up."""

import random
import re
from collections import Counter

from tests.llm.rows import documents
from walletlake.llm import collocations, spelling, url_filter
from walletlake.llm.near_words import near_pairs


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_collocations(docs, least, most=5, top=2000):
    counts, n_words = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            for start in range(len(words)):
                for end in range(start + 1, min(start + most, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    within = set()
    for (lang, words), n in frequent.items():
        for start in range(len(words)):
            for end in range(start + 2, len(words) + 1):
                if end - start < len(words) and n >= frequent[lang, words[start:end]]:
                    within.add((lang, words[start:end]))
    rows = []
    for lang in n_words:
        scored = []
        for (own, words), n in frequent.items():
            if own == lang and (own, words) not in within:
                cuts = [(1000 * n * n_words[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                scored.append((-score, -n, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        rows += [(lang, rank, text.decode(), -n, first, rest, n_words[lang], -score) for rank, (score, n, text, first, rest) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_collocations_against_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_CHARS", 5000)
    rng = random.Random(1)
    texts = []
    for _ in range(500):
        words = []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(["the", "The", "of", "sea", "tree", "é", "ÉA", "día", "x\x01y"]) + rng.choice([" "] * 8 + [", ", "\n", "  \t", ". "]))
            words += ["once upon a time "] if rng.random() < 0.1 else []
        texts.append((rng.choice(["en", "de", None]), "".join(words)))
    texts += [("en", None), (None, ""), ("fr", " , "), ("en", "sea tree " * 3000)]
    docs = spark.createDataFrame([(n, *row, "x") for n, row in enumerate(texts)], "doc_id bigint, lang string, text string, phrase string")
    assert sorted(map(tuple, collocations.find_collocations(docs, least_count=8).collect())) == plain_collocations(texts, 8)
    assert sorted(map(tuple, collocations.find_collocations(docs, least_count=8, top=3).collect())) == plain_collocations(texts, 8, top=3)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts, letters, least, times):
    n = Counter(ascii_lower(word) for text in texts for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""))
    n = {word: count for word, count in n.items() if count >= least and len(word) >= letters}
    n_near, form = {}, {}
    for word in n:
        others = [other for other in n if near(word, other)]
        best = min(others, key=lambda other: (-n[other], other), default=None)
        n_near[word], form[word] = len(others), best if best and n[best] >= times * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], n_near[word], n.get(form[word])))
    return sorted(rows, key=str)


def misspelt(rng, word):
    for _ in range(rng.choice([0] * 12 + [1, 1, 2])):
        place = rng.randrange(len(word) + 1)
        word = word[:place] + rng.choice("aeé") * rng.randint(0, 1) + word[place + rng.randint(0, 1) :]
    return word


def test_spelling_variants_against_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    common = ["planet", "Éléphant", "straße", "kettle", "kittens", "mittens", "ÿÿÿÿÿÿ", "abcabcabc"]
    texts = [rng.choice([" ", "-", "_1 "]).join(misspelt(rng, rng.choice(common)) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "é" * 3000, "é" * 3000 + " " + "é" * 2999, "日本 plänet×÷"]
    for shard_words in (10_000, 7):  # with 7, crowded halves are cut into blocks
        monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
        got = spelling.spelling_variants(documents(spark, texts), 6, 2, 3).collect()
        assert sorted(map(tuple, got), key=str) == plain_variants(texts, 6, 2, 3)
    assert spelling.spelling_variants(documents(spark, texts).limit(0)).count() == 0


def test_position_index_against_all_pairs():
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abñ", k=rng.randint(1, 6))) for _ in range(400)})
    got = near_pairs(words[:250], words[150:])
    assert got == {(q, w) for q in words[150:] for w in words[:250] if near(q, w) and len(w) - len(q) in (0, 1)}


RULES = [url_filter.SiteRule("block", "net"), url_filter.SiteRule("allow", "good.net", "/en/"), url_filter.SiteRule("block", "mixed.com", "/ads/")]


def test_stated_rules_and_parts_of_a_url(spark):
    cases = [
        ("https://A.Good.NET/en/x?y=/z", "a.good.net", "/en/x", "good.net/en/", "allow"),
        ("http://good.net/EN/x", "good.net", "/EN/x", "net/", "block"),
        ("http://good.net?x=1", "good.net", "", None, "allow"),
        ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"),
        ("ftp://x.mixed.com/ads/#a://b/", "x.mixed.com", "/ads/", "mixed.com/ads/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("a\nb://h\n/p\nq#r", "h\n", "/p\nq", None, "allow"),
        ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(n, case[0], "old", "old") for n, case in enumerate(cases)] * 2, "page_id bigint, url string, host string, html string")
    got = url_filter.judge_urls(pages, RULES, labelled=pages.limit(0).selectExpr("url", "html verdict"))
    assert got.columns == ["page_id", "url", "host", "html", "path", "rule", "verdict"]
    rows = {(row["page_id"], row["host"], row["path"], row["rule"], row["verdict"]) for row in got.collect()}
    assert rows == {(n, *case[1:]) for n, case in enumerate(cases)} and got.count() == 2 * len(cases)
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_on_held_out_urls(spark):
    rng, rows = random.Random(6), []
    for n in range(3000):
        site, folder, query = rng.choice(["a.com", "b.com", "c.org"]), rng.choice(["news", "shop", "click"]), rng.choice(["", "?ref=1"])
        bad = folder == "click" or (site == "b.com" and query != "")
        rows.append((n, f"https://w{rng.randint(1, 500)}.{site}/{folder}/{n}{query}", "block" if bad else "allow"))
    table = spark.createDataFrame(rows, "page_id bigint, url string, verdict string")
    got = url_filter.judge_urls(table.where("page_id >= 2000"), RULES, table.where("page_id < 2000")).collect()
    assert sum(row["verdict"] == rows[row["page_id"]][2] for row in got) >= 0.97 * len(got)
