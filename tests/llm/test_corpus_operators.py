"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.  ``odd_rows`` holds nulls, empty and blank texts, repeated
rows, a repeated id with another text, and columns whose names operators would like to use.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import bpe, chat_snapshots, decontamination, language_id, language_model, main_text
from shoplens.llm import near_duplicates, quality_classifier, quality_rules, repeated_passages
from shoplens.llm.tables import held_out

DOCS = "doc_id bigint, text string, kept string, score int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = sentence(1, 120)
    return [
        (1, base, "x", 1),
        (2, base, "x", 1),
        (3, base + " and a new ending", None, 2),
        (4, sentence(2, 80) + "\n" + base[:300], None, None),
        (5, None, None, None),
        (6, "", None, None),
        (7, " \n\t ", None, None),
        (8, "Ünïcode 日本語 " * 40, None, None),
        (9, "two words", None, None),
        (9, "two words", None, None),
        (None, sentence(3, 60), None, None),
    ]


@pytest.fixture(scope="module")
def odd_rows(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_brute_force(odd_rows, rows, no_rows):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(raw[at : at + 100])
        expected[doc_id] = bytes(np.frombuffer(raw, np.uint8)[~covered])
    result = repeated_passages.remove_repeated_passages(odd_rows)
    assert result.columns == ["doc_id", "text", "kept", "score", "kept_", "n_removed", "n_spans"]
    found = result.collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: bytes(r["kept_"]) for r in found if r["doc_id"] is not None} == expected
    assert repeated_passages.without_repeated_passages(no_rows).count() == 0


def test_near_duplicates_match_brute_force(odd_rows, rows, no_rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_components(odd_rows, 4).collect()}
    for doc_id, own in sets.items():
        assert found[doc_id]["n_shingles"] == len(own)
        if doc_id is not None:
            linked = [d for d, s in sets.items() if d and own and 100 * len(own & s) >= 80 * len(own | s)]
            assert found[doc_id]["component_id"] == min([*linked, doc_id])
    kept = near_duplicates.keep_one_of_each(odd_rows, 4)
    assert kept.columns == odd_rows.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.near_duplicate_components(no_rows).count() == 0


def test_texts_that_share_an_id_all_stay(spark):
    one, other = sentence(600, 60), sentence(601, 60)
    docs = spark.createDataFrame([(1, one), (1, other), (1, one), (2, one), (3, None), (3, None)], "doc_id bigint, text string")
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, other), (3, None)], key=str)


def test_benchmark_passages_are_found_with_edits(spark, odd_rows):
    passage = sentence(50, 30)
    edited = passage[:60] + "zz" + passage[63:]
    docs = spark.createDataFrame(
        [(1, sentence(51, 50) + " " + passage.upper()), (2, edited), (3, sentence(52, 200)), (4, None)], "doc_id bigint, text string"
    )
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id bigint, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found}.keys() == {(1, 7), (2, 7)}
    assert {r["doc_id"]: r["edits"] for r in found}[1] == 0
    assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()] == [3, 4]
    assert decontamination.benchmark_matches(docs, benchmark.where("false")).count() == 0
    assert decontamination.remove_contaminated(odd_rows, benchmark).count() == odd_rows.count()


def test_encoding_equals_the_tokenizer(spark, odd_rows, rows, no_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    content = bpe.read_tokenizer()
    result = bpe.decode_documents(bpe.encode_documents(odd_rows, content), content).collect()
    expected = [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in result), key=str) == sorted(expected, key=str)
    for r in result:
        assert r["decoded"] == tokenizer.decode(np.frombuffer(r["ids"], "<u4").tolist(), skip_special_tokens=False)
    assert bpe.encode_documents(no_rows, content).count() == 0


def test_quality_labels_are_learned(spark, odd_rows, no_rows):
    texts = [(i, sentence(i, 60) if i % 2 else re.sub(r"\b", "#", sentence(i, 60)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, label int")
    model = quality_classifier.fit_quality_model(docs.where(~held_out(3, 1)))
    scored = quality_classifier.score_quality(docs.where(held_out(3, 1)), model).collect()
    assert scored and all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)
    odd = quality_classifier.score_quality(odd_rows, model)
    assert odd.columns[-1] == "score_" and all(0 <= r["score_"] <= 1 for r in odd.collect())
    assert quality_classifier.fit_quality_model(docs.where("false")) is None


def test_languages_are_told_apart(spark, odd_rows):
    def text(seed: int, letters: str) -> str:
        words = sentence(0, 150).translate(str.maketrans("abcdefgh", letters)).split()
        return " ".join(random.Random(seed).choices(words, k=50))

    rows = [(i, text(i, "etaoinsh" if i % 2 else "qwxzkvjp"), "one" if i % 2 else "two") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    dictionaries = language_id.language_dictionaries(docs.where("doc_id < 80"))
    found = language_id.identify_language(docs.where("doc_id >= 80"), dictionaries).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
    odd = language_id.identify_language(odd_rows, dictionaries).collect()
    assert {r["lang_pred"] for r in odd if r["doc_id"] in (5, 6, 7)} == {"und"}


def test_languages_are_learned_below_a_shared_header(spark):
    def text(seed: int, letters: str) -> str:
        words = sentence(0, 150).translate(str.maketrans("abcdefgh", letters)).split()
        return " ".join(random.Random(seed).choices(words, k=300))

    header = sentence(700, 100)
    rows = [(i, text(i, "etaoinsh" if i % 2 else "qwxzkvjp"), "one" if i % 2 else "two") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    examples = docs.where("doc_id < 80").withColumn("text", F.concat(F.lit(header + " "), "text"))
    found = language_id.identify_language(docs.where("doc_id >= 80"), language_id.language_dictionaries(examples)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)


def test_text_scores_count_tokens_and_are_finite(odd_rows, rows, no_rows):
    found = language_model.score_texts(odd_rows, held_out(5, 1)).collect()
    assert len(found) == len(rows)
    assert sorted(r["n_tokens"] for r in found) == sorted(len(WORD.findall(r[1] or "")) + 1 for r in rows)
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert language_model.score_texts(no_rows, held_out(5, 1)).count() == 0


def test_text_scores_know_which_word_follows(spark):
    words = [f"{w}ing" for w in "go sleep walk read sing talk cook play".split()]
    texts = [" ".join((words[i % 8 :] + words[: i % 8]) * 20) for i in range(100)]
    rows = [*enumerate(texts), (100, " ".join(words * 20)), (101, " ".join(words[::-1] * 20))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 40
    assert found[100]["score"] > found[100]["base_score"] + 40


def test_quality_measurements_match_plain_python(odd_rows, rows, spark):
    extra = [(20, "a b c a b c\nsame\nsame\n\n\n", None, None), (21, "x x x x | # $", None, None)]
    docs = odd_rows.unionByName(spark.createDataFrame(extra, DOCS))
    for r, measured in zip(sorted({(r[0] or 0, r[1] or "") for r in rows + extra}), sorted(
        {(m["doc_id"] or 0, m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"], m["n_symbols"])
         for m in quality_rules.measure_texts(docs).collect()}), strict=True):
        words = WORD.findall(r[1])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in r[1].split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", r[1]))
        assert measured == (r[0], len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), symbols)


def test_conversation_snapshots_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", None), (None, 0, "user", "lost"), (6, 0, None, "x"), (6, 0, None, "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["rendered"]) for r in chat_snapshots.render_conversations(table).collect()}
    assert {c: n for c, (n, _) in found.items()} == {3: 3, 5: 1, 6: 1}
    assert found[3][1].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n")
    assert chat_snapshots.render_conversations(table.where("false")).count() == 0


def test_main_text_leaves_the_frame_of_a_page(spark):
    shared = "read our very long shared notice about all the things we do"
    pages = [
        (1, "http://a.example/1", "<nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three<div class='comments'>no</div></article>"),
        (2, "http://a.example/2", f"<div>{shared}</div><div>only here</div>"),
        (3, "http://a.example/3", f"<div>{shared}</div><div>only there</div>"),
        (4, None, None),
        (5, "http://b.example", "<script>var a='<p>x</p>'</script>"),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert found == {1: "A & B\none two\nthree", 2: "only here", 3: "only there", 4: "", 5: ""}


def test_main_text_is_the_same_without_article_tags(spark):
    phrase = "as far as we can tell from here"
    bodies = [[f"{sentence(200 + i, 40)} {phrase} {sentence(300 + i, 20)}", sentence(400 + i, 3)] for i in range(20)]
    bodies.append([bodies[0][0], "another version"])
    pages = []
    for i, body in enumerate(bodies):
        text = "".join(f"<p>{b}</p>" for b in body)
        frame = f"<div>Home</div><div>{{}}</div><div>All rights reserved</div><div>{sentence(500, 30)} {i}</div>"
        pages.append((i, "http://a.example/", frame.format(text)))
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"].split("\n") for r in main_text.extract_main_text(table).collect()}
    assert found == {i: [*body, str(i)] for i, body in enumerate(bodies)}


def test_digests_are_those_of_the_kept_bytes(odd_rows):
    row = repeated_passages.remove_repeated_passages(odd_rows).where("doc_id = 1").first()
    assert hashlib.sha256(row["kept_"]).hexdigest() == hashlib.sha256(row["text"].encode()).hexdigest()
