"""Operators on texts, against the tokenizer libraries, brute force and held-out labels.
All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

from basketcast.llm import bpe, classifiers, components, main_text, mixing, passages, simhash, token_counts

ODD_TEXTS = [None, "", " \n\t ", "word", "A a  a b", "é́ ΟΣ \U0001f600 <|endoftext|> </s> \x1c\x00", "For " * 300, "x" * 5000, "The the THE cat's 123."]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string, key string"


def documents(spark, texts, source="s"):
    """Rows with null ids, repeated rows and columns whose names the operators use too."""
    rows = [(i, t, "en", source, len(t or ""), "extra", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[-1], None, None, None, None, None)], DOCS)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)]


def test_token_counts_match_sentencepiece():
    import sentencepiece

    counter = token_counts.PrefixCounter(token_counts.default_model())
    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    for text in ODD_TEXTS:
        assert counter.total(text) == len(model.encode(text or ""))
    text = ODD_TEXTS[5]
    assert counter.prefixes(text).tolist() == [len(model.encode(text[:k])) for k in range(1, len(text) + 1)]


def test_budget_questions_from_stored_counts(spark):
    rows = token_counts.with_prefix_counts(documents(spark, ["hello wonderful world", None])).orderBy("doc_id").dropDuplicates(["doc_id"])
    whole = token_counts.tokens_of_prefix("prefix_tokens", 1000)
    found = {r[0]: tuple(r[1:]) for r in rows.select("doc_id", whole, token_counts.longest_prefix("prefix_tokens", 4)).collect()}
    assert found[0] == (4, 21) and found[1] == (0, 0)


def test_bpe_matches_tokenizers_and_decodes():
    from tokenizers import Tokenizer

    codec, known = bpe.BpeCodec(bpe.default_tokenizer()), Tokenizer.from_file(bpe.default_tokenizer())
    rng = random.Random(1)
    mixed = ["".join(rng.choices(["a", "the", " ", "ing", "é", "'s", "ΑΣ", "1", "!", "İ", "aaa"], k=12)) for _ in range(300)]
    for text in [*ODD_TEXTS, *mixed]:
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, dtype=int)) == known.decode(ids, skip_special_tokens=False)


def test_bpe_digests_cover_every_row(spark):
    docs = documents(spark, ODD_TEXTS)
    assert bpe.encoding_digests(docs).count() == docs.count()
    assert bpe.encoding_digests(docs.limit(0)).count() == 0


def test_simhash_components_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for c in np.repeat(centres, 12)]
    values = np.unique(np.array(prints, dtype=np.uint64))
    group = np.arange(values.size)
    for i in range(values.size):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)
        group[np.isin(group, group[near])] = group[near].min()
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for most in (simhash.CELL_ROWS, 6):
        found = components.connected_components(simhash.near_links(table, most=most)).collect()
        root = {r.id: r.component for r in found}
        labels = [root.get(int(v), int(v)) for v in values.view(np.int64)]
        assert len(set(zip(labels, group.tolist()))) == len(set(labels)) == len(set(group.tolist()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(3, 400))
    docs = documents(spark, [text, text + " end", " ".join(words(4, 300)), None, ""])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    shared, own = words(5, 60), [words(10 + i, 80) for i in range(6)]
    changed = [*shared[:30], "edited", *shared[31:]]
    texts = [" ".join([*w[:40], *p, *w[40:]]) for w, p in zip(own, [shared, shared, changed, [], shared[:30], []])]
    docs = documents(spark, [*texts, None, "short"])
    spans = {(r.rank, r.to_rank, r.first_word, r.n_words) for r in passages.repeated_spans(docs).collect()}
    assert spans == {(1, 0, 40, 60), (2, 0, 40, 60)}
    left = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert left[0].text == texts[0] and left[3].text == texts[3] and left[4].text == texts[4]
    assert left[1].text.split() == own[1] and left[1].n_chars == len(left[1].text)


def test_a_passage_is_found_wherever_it_stands():
    shared, other, own = words(20, 60), words(21, 70), words(22, 80)
    codes = [passages.word_codes(" ".join(w)) for w in ([*own[:40], *shared, *own[40:]], [*shared[:40], *other, *shared])]
    assert passages.matching_spans(*codes) == [(40, 60)]
    edited = passages.word_codes(" ".join([*own[:40], *shared[:45], "edited", *shared[46:], *own[40:]]))
    assert passages.matching_spans(edited, codes[1]) == [(40, 60)]
    # The second half stands first in the earlier text, so no stretch of it is similar as a whole.
    turned = passages.word_codes(" ".join([*shared[40:], *other, *shared[:52], *other, *shared[48:]]))
    assert passages.matching_spans(codes[0], turned) == [(40, 52)]


def test_every_copy_within_a_document_is_found(spark):
    shared, own = words(23, 60), words(24, 3_040)
    texts = [" ".join([*own[:40], *shared]), " ".join([*shared, *own[40:], *shared])]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    apart = rows.where("doc_id = 0").coalesce(1).union(rows.where("doc_id = 1").coalesce(1))
    spans = {(r.rank, r.to_rank, r.first_word, r.n_words) for r in passages.repeated_spans(apart).collect()}
    assert spans == {(1, 0, 0, 60), (1, 0, 3_060, 60)}


def test_passages_of_frequent_lines_are_found(spark):
    """Each part of the passage stands in many earlier documents, but never 50 words in a row."""
    shared = words(30, 60)
    parts = [shared[i : i + 45] for i in range(0, 20, 5)] * 10
    texts = [" ".join([*words(1_000 + i, 60), *p, *words(2_000 + i, 60)]) for i, p in enumerate([*parts, shared, shared])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {(r.rank, r.to_rank, r.first_word, r.n_words) for r in passages.repeated_spans(rows).collect()}
    assert (41, 40, 60, 60) in spans


def test_passages_edited_again_and_again_are_found(spark):
    """Every text with a passage that any earlier text has, by comparing all pairs of a group."""
    rng, texts, expected = random.Random(40), [], set()
    for group in range(60):
        passage, codes = words(3_000 + group, 60), []
        for version in range(4):
            own = words(4_000 + 10 * group + version, 120)
            texts.append(" ".join([*own[:60], *passage, *own[60:]]))
            codes.append(passages.word_codes(texts[-1]))
            if any(passages.matching_spans(codes[-1], earlier) for earlier in codes[:-1]):
                expected.add(len(texts) - 1)
            passage = list(passage)
            passage[rng.randrange(60)] = f"edited{group}x{version}"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(expected) > 170
    for partitions in (1, 7):
        found = {r.rank for r in passages.repeated_spans(rows.repartition(partitions)).collect()}
        # Min-hashes can miss a short passage with an edit amid it, but never a hundredth of them here.
        assert found <= expected and len(expected - found) <= len(expected) // 100


def test_sources_take_their_share(spark):
    texts = [" ".join(words(i, 5 + i % 40)) for i in range(400)]
    docs = documents(spark, texts).withColumn("source", mixing.F.when(mixing.F.col("doc_id") % 3 == 0, "big").otherwise("small"))
    rows = mixing.mix_report(docs).collect()
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for target in {r.target for r in rows}:
        assert sum(r.taken for r in rows if r.target == target) == pytest.approx(target, abs=10)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_classifiers_on_unseen_words(spark):
    rng = random.Random(6)
    plain = [" ".join(words(100 + i, 40)) for i in range(300)]
    rude = [" ".join([*t.split()[:20], "grumbl" + rng.choice(["e", "ing", "er"]), *t.split()[20:]]) for t in plain[:150]]
    import pandas as pd

    model = classifiers.train_toxicity(pd.DataFrame({"text": rude + plain[150:], "label": [1] * 150 + [0] * 150}))
    scored = classifiers.with_score(documents(spark, ["abc def grumbled ghij abcd", "abc def ghij abcd", None, ""]), model, classifiers.TOXIC_WINDOW)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[0] > 0.5 > max(score[1], score[2], score[3])


def test_main_text_by_names_and_by_shape():
    page = (
        "<title>t</title><div class='menu'><a href=/>Home</a></div><div><h2>A &amp; b</h2><p>The first   paragraph is long, and it ends well."
        "<p>So does the second one, which says a little more.</div><div class=comments>I liked this story, thank you.</div><footer>us</footer>"
    )
    weights = main_text.fit_blocks([])
    assert main_text.main_text(page, weights).split("\n")[0:2] == ["A & b", "The first paragraph is long, and it ends well."]
    assert "liked" not in main_text.main_text(page, weights)
    assert main_text.main_text(None, weights) == main_text.main_text("<p>", weights) == ""


def test_pages_without_end_tags_keep_their_text():
    page = "<html><head><meta charset=utf-8><title>Name</title><script>var a = '<p>';</script>{}<body><p>One <svg class='i'/>two.<p>Three.<svg><text>x</text></svg></body>"
    for end in ("", "</head>"):
        assert [b.text for b in main_text.page_blocks(page.format(end))] == ["One two.", "Three."]
    assert [b.text for b in main_text.page_blocks("<head><title>Name</title><p>One.")] == ["One."]


ARTICLE = "<h1>Name</h1><p>The first paragraph is long, and it ends well.</p><p>So does the second one, which says a little more.</p>"


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post with-sidebar">{}</article><div class="sidebar">Links</div>',
        '<body class="has-sidebar page"><div class="content">{}</div><div class="nav">Home</div>',
        '<body><form id="page" action="/"><div class="menu">Home</div><div class="content">{}</div></form>',
        "<body><form><div>{}</div><footer>us</footer></form>",
        '<article title=it\'s>{}</article><div class="ad"">Buy now</div>',
        '<main><div class="x" title="a > b">{}</div></main><article class="comment">I liked it.</article>',
    ],
)
def test_ordinary_pages_keep_their_article(page):
    text = "\n".join(re.findall(r">([^<]+)<", ARTICLE))
    assert main_text.main_text(page.format(ARTICLE), main_text.fit_blocks([])) == text


def test_time_follows_the_length_of_a_page():
    page = "<article>" + "<p>A sentence of some words, as any other.</p>" * 40_000 + "</article>"
    start = time.perf_counter()
    assert main_text.main_text(page, main_text.fit_blocks([])).count("\n") == 39_999
    assert time.perf_counter() - start < 20


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(50):
        scores = [rng.uniform(-2, 2) for _ in range(7)]
        edges = [(i, j, rng.random()) for i in range(7) for j in range(i) if rng.random() < 0.5]

        def cost(labels):
            own = sum(abs(s) for s, kept in zip(scores, labels) if (s > 0) != kept)
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_tokenizer_folder_is_named_by_the_environment():
    assert bpe.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
