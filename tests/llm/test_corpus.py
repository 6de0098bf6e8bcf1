"""Corpus operators on small rows built here, odd ones included, against brute force, round trips or planted cases.

All texts are made up for the tests, credentials and insults too.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens.llm import chat, credentials, decontamination, language, line_dedup, near_duplicates, packing, page_text, quality, toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long, fp long, words string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with extra columns whose names operators use inside; a NULL id, and an empty text besides."""
    rows = [(i, t, langs[i] if langs else "en", None, None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None), (len(rows), "", None, None, None, None, None), (len(rows) + 1, None, None, None, None, None, None)], DOC)


def prose(seed, n, words="alpha beta gamma delta omega river stone cloud table green"):
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + str(rng.randrange(50)) for _ in range(n))


def test_languages_are_told_apart_on_unseen_texts(spark):
    own = {"aa": "kano rimu tavo selin", "bb": "strecht wurgst pfliz drumk"}
    texts = [" ".join(random.Random(i).choices(own[lang].split(), k=30)) for i in range(40) for lang in own]
    docs = documents(spark, texts, ["aa", "bb"] * 40)
    models = language.train(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify_language(docs, models).collect()}
    assert all(found[i].lang == ("aa", "bb")[i % 2] and found[i].score > 0.9 for i in range(80))
    assert found[80].lang is None and found[81].score == 0 and len(found) == 83
    assert language.identify_language(docs, language.train(docs.limit(0))).where("lang is not null").isEmpty()


def test_a_rare_language_gets_a_limit_too(spark):
    common = spark.range(40000).selectExpr("id doc_id", "'kano rimu tavo selin' text", "'aa' lang")
    rare = spark.createDataFrame([(50000 + i, "strecht wurgst pfliz drumk", "bb") for i in range(3)], "doc_id long, text string, lang string")
    models = language.train(common.union(rare))
    assert models.langs == ["aa", "bb"] and np.isfinite(models.limits).all()
    odd = spark.createDataFrame([(1, "strecht wurgst pfliz drumk"), (2, "wqst hhrz wwpf xxgk kkdr zzpt")], "doc_id long, text string")
    assert {r.doc_id: (r.lang, r.accepted) for r in language.identify_language(odd, models).collect()} == {1: ("bb", True), 2: ("bb", False)}


def test_character_model_is_a_distribution():
    symbols, _ = language.symbols(["abracadabra banana"], language.symbol_table())
    keys, n = np.unique(language.grams(symbols)[symbols != language.EDGE], return_counts=True)
    model = language.CharacterModel.fit(keys, n)
    context = keys[5] >> np.uint64(16) << np.uint64(16)
    total = model.probability(context | model.keys[0]).sum() + model.probability(np.array([context | np.uint64(999)])).sum()
    assert total == pytest.approx(1)


def test_weak_credentials_need_company(spark):
    key = "AKIA" + "Z9" * 8
    texts = ["user: maria went home", f"user: maria\n{key} secret = 'hunter2x'", "see https://a.example/x", f"password=abc token: longenough {'0f' * 12}"]
    spans = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert spans[0] == spans[2] == spans[4] == spans[5] == []
    assert spans[1] == [(0, 11, "account"), (12, 32, "access"), (33, 51, "assign")]
    assert [k for _, _, k in spans[3]] == ["assign", "hex"]


def test_toxic_sentences_are_found_from_document_labels(spark):
    clean = [prose(i, 40) + ". " + prose(i + 500, 30) for i in range(200)]
    texts = [t + ". What a zorgwit you are." if i % 4 == 0 else t for i, t in enumerate(clean)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i].score >= 0.5) == (i % 4 == 0) for i in range(202) if i != 200)
    start, end = scored[152].sentences[0][:2]
    assert texts[152][start:end].strip() == "What a zorgwit you are"
    assert 0 <= scored[None].score < 0.5 and toxicity.with_scores(docs, toxicity.train(docs, labels.limit(0))).count() == 203


def test_main_text_without_the_rest_of_the_page(spark):
    marked = "<nav><a href=x>Home</a></nav><article><h1>Title {0}</h1><p>Long text of the article number {0} &amp; more.</p></article><footer>&copy; x</footer>"
    rows = [(i, "u", marked.format(i)) for i in range(30)]
    rows += [(30, "u", "<main><p>One<br>two &lt;b&gt;<script>var a='</p>'</script></p><div class='comments'><p>I like this story very much.</p></div></main>"), (31, None, None), (32, "u", ""), (33, "u", "<article><p>open <b>tags")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in page_text.extract_main_text(pages, page_text.train(pages)).collect()}
    assert text[7] == "Title 7\nLong text of the article number 7 & more."
    assert text[30] == "One two <b>" and text[31] == text[32] == "" and text[33] == "open tags"


def test_only_closed_elements_hide_text():
    def text(middle):
        return " ".join(b.text for b in page_text.cut(f"<p>one</p>{middle}<p>two</p>"))

    for shown in ("<svg-icon name=x></svg-icon>", "<button-group>", "<title-bar></title-bar>", "<svg width='1'/>", "<svg/>", "<button>", "<select><option>", "</button>", "<svg><title/><style/></svg>"):
        assert text(shown) == "one two"
    for hidden in ("<button>x</button>", "<svg>a<svg>b</svg>c</svg>", "<title>x</title>", "<script>if (a<b) '<p>'</script >", "<SELECT><option>x</Select>"):
        assert text(hidden) == "one two"
    assert text("<button><p>half</p><button>x</button>") == "one half two"
    assert text("<script>x") == text("<!-- x") == "one"


@pytest.mark.parametrize("piece", ["<script ", "<a ", '<a "', "<a '\"", "<!", "<div>", "<ul></div><div>", "</script"])
def test_a_million_characters_of_broken_markup_end_soon(piece):
    # Made-up broken markup; a search through the rest of the page at each piece would take minutes.
    blocks = page_text.cut("<p>one</p>" + piece * (1_000_000 // len(piece)))
    assert blocks[0].text == "one"


def test_a_tag_without_its_end_stops_at_the_next():
    assert [b.text for b in page_text.cut('<p>one</p><div class="x" <p>two</p> 3 <4 <a href=x<b>bold</b></a><p>x <y')] == ["one", "two", "3 <4 bold", "x <y"]


def test_packing_is_gapless_and_tight(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, [prose(i, 1 + i * 7 % 90) for i in range(120)] + ["<|endoftext|>"])
    placed = packing.pack(packing.tokenized_pieces(docs, ranks, capacity=64), capacity=64).toPandas()
    at = placed.sort_values(["sequence_id", "offset"])
    ends = (at.offset + at.length).groupby(at.sequence_id)
    assert (ends.shift().fillna(0) == at.offset).all() and ends.max().max() <= 64
    assert at.sequence_id.nunique() <= 1.05 * at.length.sum() / 64 + 1
    assert at[at.piece > 0].length.eq(64).all() and len(at.doc_id.unique()) == 124
    import tokenizers

    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = b"".join(at[at.doc_id == 5].sort_values("piece").ids)
    assert np.frombuffer(own, "<u4").tolist() == [*other.encode(prose(5, 36)).ids, 2]
    assert packing.pack(packing.tokenized_pieces(docs.limit(0), ranks)).count() == 0


def test_ids_equal_those_of_the_vocabulary_in_its_json_form(spark):
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    other = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a<|endoftext|>b", "<|endoftext|>", "x  <|endoftext|>\n<|endoftext|> y", "<|endoftext |> <|endof", "it's 12\u00a0\u00e9\t\n end "]
    pieces = packing.tokenized_pieces(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pieces}
    assert [ids[i] for i in range(len(texts))] == [[*other.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_best_fit_plan_places_every_rank_once():
    histogram = {length: random.Random(length).randrange(1, 40) for length in range(1, 33)}
    held, ranks = Counter(), Counter()
    for length, a, b, first, each, at in packing.best_fit_plan(histogram, 32):
        ranks[length] += b - a
        for rank in range(a, b):
            held[first + (rank - a) // each] += length
    assert ranks == Counter(histogram) and max(held.values()) <= 32


def test_later_copies_of_passages_go(spark):
    passage = prose(1, 60)
    texts = [f"{prose(2, 9)}\n{passage}\n{prose(3, 9)}", f"{prose(4, 9)}\n{passage}\n{prose(5, 9)}\n{passage}", f"short line\n{prose(6, 9)}", f"short line\n{prose(7, 9)}", f"{prose(2, 9)}\n{passage}\n{prose(3, 9)}"]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [out[i].text for i in (0, 2, 3)] == [texts[0], texts[2], texts[3]]
    assert out[1].text == f"{prose(4, 9)}\n{prose(5, 9)}" and out[4].text == "" and out[4].removed_lines == 3
    assert out[None].text == "no id" and out[5].text == "" and out[6].text is None


def test_passages_of_short_lines_go_whichever_document_has_them(spark):
    rng = random.Random(5)
    texts = ["one two three\nfirst", "four five six\nsecond", "seven eight nine\nthird", "x\none two three\nfour five six\nseven eight nine\ny", "z\none two three\nfour five six\nseven eight nine\nw"]
    texts += ["\n".join(rng.choice(["a b c", "d e", "f g h i", "j", "k l m", ""]) for _ in range(rng.randrange(1, 14))) for _ in range(120)]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert out[3].text == texts[3] and out[4].text == "z\nw"
    seen = set()
    for i, text in enumerate(texts):
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 8]
        gone = {k for a, b in runs if tuple(lines[a:b]) in seen for k in range(a, b)}
        assert [x for x in out[i].text.split("\n") if x] == [x for k, x in enumerate(lines) if x and k not in gone]
        seen |= {tuple(lines[a:b]) for a, b in runs}


def test_white_space_around_lines_does_not_count(spark):
    lines = ["one two three four", "", "five six seven eight nine"]
    texts = ["\n".join(lines), "\r\n".join(["x", *lines, "y"]), "\n".join(["z", *("\t" + line + " \u00a0" for line in lines)])]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert (out[0], out[1], out[2]) == (texts[0], "x\r\ny", "z")


def test_common_blocks_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        blocks = line_dedup.common_blocks(a, b)
        assert {i for x, y in blocks for i in range(x, y)} == {i for i, v in enumerate(a) if v in b}
        assert all(a[x:y] in [b[j : j + y - x] for j in range(len(b))] for x, y in blocks)


def test_event_logs_fold_and_read_back(spark):
    spelled = "\\b </turn>\n<turn user> \\lturn \\"
    events = [
        (1, 1, "message", "user", "hi"), (1, 2, "message", "assistant", "dra"), (1, 3, "delta", None, "ft"), (1, 4, "regenerate", "assistant", "He"), (1, 5, "delta", None, "llo"),
        (2, 1, None, "us>er", spelled), (2, 2, "message", "assistant", "wrong"), (2, 3, "edit", None, spelled), (3, None, "delta", None, None), (None, 1, "message", "user", "a"), (None, 1, "message", "user", "a"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, role string, text string")
    out = chat.format_conversations(log).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    turns = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert turns[1] == ([("user", "hi"), ("assistant", "Hello")], "Hello")
    assert turns[2] == ([("us>er", spelled), ("assistant", spelled)], spelled)
    assert turns[3] == ([("", "")], "") and turns[None][0] == [("user", "a")] * 2


def test_measures_match_brute_force(spark):
    texts = ["a b c a b c", "x " * 30, "one\ntwo\n one\none\n\n", "# $ a|b", prose(1, 80, "a b"), "ab", "a b c d"]
    out = {r.doc_id: r for r in quality.text_measures(documents(spark, texts), "doc_id").collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (out[i].n_words, out[i].n_repeat_words, out[i].word_chars) == (len(words), len(covered), len("".join(words)))
    assert (out[2].n_dup_lines, out[3].n_symbols, out[8].n_words) == (1, 3, 0)


def test_cutoffs_follow_the_exact_binomial_bound(spark):
    from math import comb

    tail = spark.createDataFrame([(500, 2), (500, 0), (90, 1)], "n long, k long").withColumn("p", quality.binomial_tail("n", "k", 0.02)).collect()
    assert all(r.p == pytest.approx(sum(comb(r.n, j) * 0.02**j * 0.98 ** (r.n - j) for j in range(r.k + 1))) for r in tail)
    docs = documents(spark, [prose(i, 60) + (" ##" * 40 if i % 5 == 0 else "") for i in range(1000)])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1000)], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert all(out[i].kept == (i % 5 > 0) for i in range(1000)) and not out[1000].kept and len(out) == 1003


def test_benchmark_items_are_found_with_small_edits(spark):
    item, other = prose(1, 40), prose(2, 40)
    edited = item.split()
    edited[20] = "changed"
    texts = [f"{prose(3, 30)} {item.upper()} {prose(4, 9)}", prose(5, 200), f"{' '.join(edited)}\n{prose(6, 60)}", other, " ".join(item.split()[:15])]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 2)) for r in decontamination.find_benchmark_items(documents(spark, texts), benchmark, 0.75).collect()}
    assert found == {(0, 1): (30, 1.0), (2, 1): (0, 0.76), (3, 2): (0, 1.0)}
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == 8


def test_near_copies_of_benchmark_items_match_brute_force(spark):
    rng = random.Random(7)
    items = [prose(1000 + i, 104) for i in range(40)]
    texts = []
    for i in range(800):
        words = items[i % 40].split()
        for at in rng.sample(range(104), 2):
            words[at] = f"other{i}"
        texts.append(" ".join(words))

    def count(text):
        words = text.split()
        return Counter(zip(*(words[k:] for k in range(5)), strict=False))

    alike = [(count(text) & count(items[i % 40])).total() / (count(text) | count(items[i % 40])).total() for i, text in enumerate(texts)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_items(documents(spark, texts), benchmark, 0.82).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 40) for i, s in enumerate(alike) if s >= 0.82}


def test_groups_match_brute_force(spark):
    base = prose(1, 400)
    texts = [base + " " + prose(i, i % 4) for i in range(40)] + [prose(100 + i, 60) for i in range(60)] + [base, base]
    out = near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 2).where("doc_id is not null").orderBy("doc_id").toPandas()
    fps, group = out.fp.to_numpy(np.int64), out.doc_id.to_numpy(np.int64)
    near = np.bitwise_count(fps[:, None] ^ fps) <= 2
    for _ in range(len(fps)):
        group = np.array([group[row].min() for row in near])
    assert (out.component_id == group).all()
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts), 3, 2)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.tolist()))


def test_a_repeated_id_keeps_a_row_of_its_own_group(spark):
    copied, own = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(1, copied), (5, copied), (5, own), (5, own), (7, own), (None, own)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, own), (1, copied), (5, own)]


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(1)
    values = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, dtype=np.uint64), *(np.uint64(77) ^ (np.uint64(1) << np.uint64(b)) for b in range(0, 64, 3))], axis=None).astype(np.uint64))
    i, j = near_duplicates.trie_links(values, values, 0, 0, 2)
    want = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if int(values[a] ^ values[b]).bit_count() <= 2}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == want and len(i) == len(want)


def test_fingerprints_that_begin_alike_are_split_among_tasks(spark):
    rng = random.Random(5)
    # Most differ from one value in a few bits, so that single trie nodes hold far more than the rest.
    near = {0x9ABCDEF012345678 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(500)}
    values = np.array(sorted(near | {rng.getrandbits(64) for _ in range(100)}), np.uint64)
    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    expected = dict(zip(*(x.tolist() for x in near_duplicates.spanning_links(values[i], values[j])), strict=True))
    fps = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = near_duplicates.hamming_links(fps, 2, node_size=30).toPandas().to_numpy(np.int64).view(np.uint64)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) > 0).all()
    assert dict(zip(*(x.tolist() for x in near_duplicates.spanning_links(links[:, 0], links[:, 1])), strict=True)) == expected
