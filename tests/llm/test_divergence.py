import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cellcast.llm.source_divergence import source_divergence

SCHEMA = "lang string, source string, text string"


def plain_divergence(rows, top, min_docs=3):
    """The same comparison, term by term in whole Python numbers."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in counts}:
        terms = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(terms)) for t in terms}

        p, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for source, own in p.items():
            pairs = [(sum((own[t] - o[t]) ** 2 // o[t] for t in terms), other) for other, o in p.items() if other != source]
            apart = [((own[t] - q[t]) ** 2 // q[t], t) for t in terms if groups[source][t] and own[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", apart, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:most])}
    return found


def test_equals_brute_force_however_the_cells_are_cut(spark):
    draw = random.Random(3)
    words = ["Öl", "öl", "東京", "tea", "TEA", "x1y", "naïve"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(9)]
    rows = [
        (draw.choice(["en", "de"]), f"s{min(draw.randint(0, 11), draw.randint(0, 11))}", " ".join(draw.choices(words, k=draw.randint(0, 40))))
        for _ in range(260)
    ]
    # Null values, a source without terms and a language with a single source, whose terms are too rare.
    rows += [(None, None, None), ("en", None, "tea"), ("en", "silent", "123 !"), ("fr", "s1", "seul")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = plain_divergence(rows, top=5)
    assert {tuple(r) for r in source_divergence(docs, top=5).collect()} == expected
    assert {tuple(r) for r in source_divergence(docs, top=5, sources=3, slice_terms=7).collect()} == expected


def test_terms_that_no_source_holds_often_enough(spark):
    docs = spark.createDataFrame([("en", "a", "one"), ("en", "b", "two")], SCHEMA)
    assert {tuple(r) for r in source_divergence(docs).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert source_divergence(docs.where("false")).count() == 0


def test_other_columns_do_not_matter(odd_docs):
    clashing = odd_docs.withColumns({"term": F.lit("x"), "value": F.lit(1), "count": F.lit(2)})
    found = {tuple(r) for r in source_divergence(clashing).collect()}
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert found == plain_divergence(rows, top=200)
