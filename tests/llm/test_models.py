import random
import re
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.rows import TEXTS, documents
from walletlake.llm import mixing, quality, simhash, toxicity
from walletlake.llm.components import connected


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_against_plain_counting():
    for text in TEXTS:
        short = text[:4000] if text else text
        assert simhash.fingerprint(short, 4) % (1 << 64) == plain_fingerprint(short)


def plain_roots(prints):
    root = list(range(len(prints)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(range(len(prints)), 2):
        if ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 4:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return [find(n) for n in range(len(prints))]


def test_index_links_what_all_pairs_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20)
    rng = random.Random(2)
    prints = []
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(60):
            near = centre
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                near ^= 1 << bit
            prints.append(near - (1 << 64) if near >> 63 else near)
    prints = sorted(set(prints))
    roots = plain_roots(prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"))
    got = {row["node"]: row["root"] for row in connected(links).collect()}
    assert [prints.index(got.get(p, p)) for p in prints] == roots


def test_near_duplicates_of_odd_rows(spark):
    got = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(documents(spark, repeats=2)).collect()}
    assert len(got) == len(TEXTS)
    assert got[0] == got[1] == 0 and got[3] == got[4] == got[5] == got[6] == 3 and got[10] == got[11] == 10
    assert simhash.near_duplicates(documents(spark).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 102), (102, 101), (7, 7)], "a bigint, b bigint")
    got = {row["node"]: row["root"] for row in connected(links).collect()}
    assert got == {n: 0 for n in range(1, 61)} | {101: 100, 102: 100}


def labelled_texts():
    """Made-up texts: 'rotten' and 'vile' stand for toxic words, and toxic texts are also loud."""
    rng, texts, labels = random.Random(3), [], []
    for n in range(600):
        words = rng.choices(["calm", "sea", "tree", "house", "day", "walk", "bread", "lamp"], k=30)
        toxic, loud = n % 4 == 0, n % 2 == 0
        words[5:7] = ["rotten", "vile"] if toxic else words[5:7]
        words += ["loud"] if loud else []
        texts.append(" ".join(words))
        labels.append((n, int(loud), int(toxic), None))
    return texts, labels


def test_toxicity_chain_on_held_out_rows(spark):
    texts, labels = labelled_texts()
    docs = documents(spark, texts)
    table = spark.createDataFrame(labels, "doc_id bigint, loud int, toxic int, unknown int")
    chain = toxicity.fit_chain(docs, table.where("doc_id < 400"), ["loud", "unknown", "toxic"])
    got = chain.score(docs).where("doc_id >= 400").collect()
    assert all((row["toxic_probability"] > 0.5) == (row["doc_id"] % 4 == 0) and row["unknown_probability"] is None for row in got)
    assert chain.score(documents(spark)).count() == len(TEXTS)
    empty = toxicity.fit_chain(docs, table.limit(0), ["toxic"])
    assert empty.score(docs).where("toxic_probability is not null").count() == 0


def test_toxic_words_that_are_rare_among_the_labels(spark):
    # Made-up words: each toxic one stands in about 0.6% of the labelled texts.
    rng, texts = random.Random(9), []
    for n in range(4000):
        words = rng.choices([f"calm{k}" for k in range(40)], k=20)
        texts.append(" ".join(words + (rng.sample([f"vile{k}" for k in range(10)], 3) if n % 50 == 0 else [])))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 50 == 0)) for n in range(3000)], "doc_id bigint, toxic int")
    got = toxicity.fit_chain(docs, labels, ["toxic"]).score(docs).where("doc_id >= 3000").collect()
    assert {row["doc_id"] for row in got if row["toxic_probability"] > 0.5} == set(range(3000, 4000, 50))


def test_toxic_words_in_new_forms(spark):
    # Made-up words: texts are toxic by what a word begins with, and each form of it occurs in few texts.
    rng, texts = random.Random(8), []
    for n in range(2500):
        words = rng.choices([f"calm{k}" for k in range(40)], k=20)
        texts.append(" ".join(words + ([f"vileness{rng.randint(0, 10**6)}"] if n % 20 == 0 else [])))
    docs = documents(spark, [*texts, None, "vilenes"])
    labels = spark.createDataFrame([(n, int(n % 20 == 0)) for n in range(1500)], "doc_id bigint, toxic int")
    got = toxicity.fit_chain(docs, labels, ["toxic"]).score(docs).where("doc_id >= 1500").collect()
    assert {row["doc_id"] for row in got if row["toxic_probability"] > 0.3} >= set(range(1500, 2500, 20))
    assert not [row for row in got if row["toxic_probability"] > 0.3 and row["doc_id"] < 2500 and row["doc_id"] % 20]


def test_quality_scorer_separates_junk(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choices(["the", "and", "of", "river", "stone", "walked", "slowly", "home", *(f"hill{n:c}" for n in range(97, 123))], k=60)).capitalize() + ". It was the end." for _ in range(150)]
    junk = [" ".join(f"{w}%%%" for w in text.split()) for text in prose[:30]] + [text.upper().replace(" ", "!! ") for text in prose[30:60]]
    got = {row["doc_id"]: row["quality_score"] for row in quality.score_quality(documents(spark, prose + junk + [None, ""])).collect()}
    right = sum((got[n] >= 0.5) == (n < 150) for n in range(210))
    assert len(got) == 212 and right >= 200
    assert quality.score_quality(documents(spark).limit(0)).count() == 0


def test_prose_of_many_languages_gets_no_bad_vote(spark):
    prose = [
        "Вчера мы долго гуляли у реки, а потом пили чай на веранде. Дети играли в саду, и никто не хотел идти домой до самого вечера.",
        "昨日は川のそばを長い間散歩しました。その後、家に帰ってお茶を飲みました。子供たちは庭で遊んでいて、夕方まで帰りたがりませんでした。",
        "Wczoraj długo szliśmy brzegiem rzeki, a potem piliśmy herbatę na tarasie. Dzieci bawiły się w ogrodzie i nikt nie chciał wracać do domu.",
        "Ontem caminhamos muito tempo perto do rio e depois bebemos chá na varanda. As crianças não queriam voltar para casa antes que a noite chegasse.",
    ]
    rows = quality.with_votes(spark.createDataFrame([(text,) for text in prose], "text string")).collect()
    assert all(0 not in row["pattern"] for row in rows), rows


def test_labeller_accuracies_from_votes():
    rng, patterns = random.Random(6), {}
    truth = {}
    for _ in range(5000):
        good = rng.random() < 0.7
        votes = tuple(int(good) if rng.random() < accuracy else int(not good) for accuracy in (0.95, 0.85, 0.75))
        patterns[votes] = patterns.get(votes, 0) + 1
        truth.setdefault(votes, []).append(good)
    _, chances = quality.fit_labellers(patterns)
    accuracy = [(chances[n][0][1] + chances[n][1][2]) / 2 for n in range(3)]
    assert np.allclose(accuracy, [0.95, 0.85, 0.75], atol=0.06)


def test_mixing_meets_its_targets(spark):
    texts = ["sea tree house day walk"] * 60 + ["meer baum haus tag weg"] * 20 + ["sea baum house tag walk weg"] * 10 + [None, ""]
    docs = documents(spark, texts)
    labelled = spark.createDataFrame([(n, "a" if n < 60 else "b") for n in range(80)] + [(81, "c"), (None, "a")], "doc_id bigint, domain string")
    rated = mixing.document_rates(docs, labelled, {"a": 0.5, "b": 0.5}).collect()
    tokens = [sum(row["rate"] * row["tokens"] * row["posterior"][k] for row in rated) for k in range(2)]
    assert len(rated) == len(texts) and abs(tokens[0] / sum(tokens) - 0.5) < 0.01
    mixed = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5})
    assert mixed.columns == docs.columns
    assert {row["doc_id"] for row in mixed.collect()} == set(range(len(texts)))
    assert mixing.mix(docs.limit(0), labelled, {"a": 1.0}).count() == 0


def test_scorer_sample_is_bounded_and_complete_when_small(spark):
    docs = spark.range(300).selectExpr("id doc_id", "if(id % 3 = 0, 'one common text', concat('text ', id)) text")
    text = quality.whole_text()
    assert quality.text_sample(docs, text, 50).count() == 50
    assert quality.text_sample(docs, text, 1000).where("text = 'one common text'").count() == 100
