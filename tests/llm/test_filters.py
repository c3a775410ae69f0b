"""URL filter, quality rules, language ID and personal data on small tables, odd rows included."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_id, personal_data, quality_rules, url_filter

# Invented URLs; the hosts don't exist.
LABELLED = [(f"https://{a}{i}.example.com/en/{i}", a in ("casino-", "pills-")) for a in ("casino-", "pills-", "news", "garden") for i in range(12)]


def test_url_parts_rules_and_learned_verdict(spark):
    urls = [
        (1, "HTTPS://News.Example.ORG/ES/1?q=/x"), (2, "http://a.example.org/es/1"), (3, "http://example.org/en/12#t"), (4, None),
        (5, "no scheme/at all"), (6, "http://notorg/fr/"), (7, "https://casino-77.example.net/en/3"), (8, "https://news99.example.net/en/3"), (9, ""),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("rule", F.lit("clashing"))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(LABELLED, "url string, block boolean")).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("news.example.org", "/ES/1", "org/", "allow")
    assert (rows[2].rule, rows[2].verdict) == ("example.org/es/", "block")
    assert (rows[3].rule, rows[3].verdict) == ("example.org/en/1", "block")
    assert all((rows[i].host, rows[i].path, rows[i].rule) == ("", "", None) for i in (4, 5, 9))
    assert rows[6].rule is None
    assert (rows[7].verdict, rows[8].verdict) == ("block", "allow")


def test_urls_without_labels_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    row = url_filter.judge_urls(pages, spark.createDataFrame([], "url string, block boolean")).first()
    assert row.verdict == "allow" and row.block_score is None


def test_quality_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "bé ", "c\n", " ", "\t", "#", "|", "a b c ", "\n\n", " ", "X"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string").withColumn("n_words", F.lit("clashing"))
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert len(rows) == 201 and rows[900].n_words == 0 and rows[900].failed & 1
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_ablation_counts_documents_that_one_rule_removes(spark):
    rows = spark.createDataFrame([(1,), (3,), (0,), (4,), (4,)], "failed long")
    found = {r.rule: (r.fails, r.only_this_rule) for r in quality_rules.ablation(rows, "v1").collect()}
    assert found["too_few_words"] == (2, 1) and found["repeated_phrases"] == (1, 0) and found["repeated_lines"] == (2, 2)


def test_language_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    words = {"en": "the and with thing other where".split(), "fr": "être aux quelle où leçon même".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(5, 90))), lang) for i, lang in enumerate(["en", "fr"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 % ²", "fr"), (902, "the thing " * 9000, None)], "doc_id long, text string, lang string")
    network = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = {r.doc_id: r for r in language_id.identify(docs, network).collect()}
    assert {found[i].lang_pred for i in (900, 901)} == {"und"} and found[902].lang_pred == "en"
    held = [r for r in docs.where(language_id.held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()]
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held) >= 0.95 * len(held)
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    assert language_id.fit(docs.limit(0)) is None
    assert language_id.identify(docs.where("doc_id < 3"), None).where("lang_pred <> 'und'").count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_exact_spans_match_the_plain_patterns():
    # Made-up fragments; the card number is a public test number.
    parts = ["a", "b.", "@", "@", "1", "22", "255", "256", ".", ".", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "_", "é", "%"]
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _passes(k, m[0])]
        assert personal_data.exact_spans(text) == expected


def test_long_runs_take_linear_time():
    assert personal_data.exact_spans("a" * 2_000_000 + "1" * 2_000_000) == []


def test_loose_candidates_are_judged(spark):
    # Invented numbers and addresses.
    rows = [(i, f"phone (212) 555-01{i:02d} or +1 (212) 555-02{i:02d}, mail me{i}@example.com; order id 99{i:02d}0071x ok") for i in range(60)]
    rows += [(900, None), (901, "")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900] == found[901] == []
    for i in range(60):
        texts = {rows[i][1][s.start : s.end] for s in found[i]}
        assert {f"(212) 555-01{i:02d}", f"+1 (212) 555-02{i:02d}", f"me{i}@example.com"} <= texts
        assert not any(t.startswith("99") for t in texts)


def test_clashing_result_columns_are_refused(spark):
    with pytest.raises(ValueError, match="lang_pred"):
        language_id.identify(spark.createDataFrame([("a", "b")], "text string, lang_pred string"), None)
