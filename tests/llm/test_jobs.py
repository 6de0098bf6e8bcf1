"""The runnable jobs over a folder of small tables, against brute force (all rows are made up, credentials too)."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from procurelens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(40))


def texts() -> list[str | None]:
    rng = random.Random(11)
    pieces = ["password = hunter22x", 'API_KEY: "abc"', "Token:'Zm9vYmFy=='", "AKIA" + "Q7" * 9, "AKIA1", "deadbeef" * 4, "cafe", "naïve 😀", "#tag", "a|b", "\n", "\n\n", "the same line\n", " ", "\t", "river", "Stone", "cloud"]
    made = [" ".join(rng.choices(pieces, k=rng.randrange(1, 90))) for _ in range(60)]
    return [*made, made[3], made[3] + " end", "", None, " \n ", "one two", "ONE two"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    plain = [" ".join(random.Random(i).choices([f"word{j}" for j in range(400)], k=80)) for i in range(40)]
    docs = [*texts(), *plain, f"{plain[0]}\n{PASSAGE}", f"{PASSAGE}\n{plain[1][:300]} tail", f"{plain[2][:200]} {ITEM}"]
    rows = [(i, t, ("en", "de")[i % 2], "web", len(t or "")) for i, t in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, len(docs), 2)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs


def test_credentials_and_their_digest(spark, folder):
    root, docs = folder
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = {r.doc_id: r for r in jobs.document_credentials(spark, root).collect()}
    assert len(found) == len(docs)
    for i, text in enumerate(docs):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        counts = Counter(k for _, k, _ in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (counts[0], counts[1], counts[2])
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(found[i].spans.split(","))


def test_quality_measures(spark, folder):
    root, docs = folder
    found = {r.doc_id: r for r in jobs.document_quality(spark, root).collect()}
    assert len(found) == len(docs)
    for i, text in enumerate(docs):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + j for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_fingerprints_and_their_groups(spark, folder):
    root, docs = folder
    prints = []
    for text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, root).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_languages_and_toxicity_mark_the_holdout(spark, folder):
    root, docs = folder
    held = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(docs))}
    languages = {r.doc_id: r for r in jobs.document_languages(spark, root).collect()}
    toxic = {r.doc_id: r for r in jobs.document_toxicity(spark, root).collect()}
    for i, text in enumerate(docs):
        assert languages[i].held_out == toxic[i].held_out == held[i]
        assert (languages[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= languages[i].score <= 1 and 0 <= toxic[i].score <= 1 and toxic[i].predicted == (toxic[i].score >= 0.5)


def test_the_pipeline_packs_every_clean_document_once(spark, folder):
    root, docs = folder
    packed = corpus_pipeline.run(spark, root).toPandas()
    kept = set(packed.doc_id)
    copies, first_plain = texts().index(None), len(texts())
    assert len(docs) - 1 not in kept  # holds a benchmark item
    assert {*range(first_plain, first_plain + 40)} <= kept and 3 in kept and 60 not in kept and copies not in kept
    at = packed.sort_values(["sequence_id", "offset"])
    ends = (at.offset + at.length).groupby(at.sequence_id)
    assert (ends.shift().fillna(0) == at.offset).all() and ends.max().max() <= 1024
