import hashlib
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagweave.llm import bpe, language, linear, quality, tokenstore, toxicity

# Made-up texts: neutral words, insults and junk that only these tests use.
RNG = random.Random(4)
WORDS = {"en": ["the", "house", "river", "walking", "thing", "with", "morning"],
         "de": ["der", "haus", "fluss", "gehend", "ding", "mit", "morgen"]}
ODD = [None, "", " \n\t ", "12 !!", "x" * 3000, "word " * 30000, "<|endoftext|> a<|endoftext|>,b", "<|EndOfText|> a", "aaaaaaaa", "日本語 🎉 é\x85",
       "don't we'll\n\n  x   y", "हिन्दी ½ ² Él İ"]


def prose(lang="en", n=40):
    return " ".join(RNG.choice(WORDS[lang]) for _ in range(n)) + "."


def folder(name):
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


needs_vocabularies = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


def plain_marginals(scores, moves):
    """Label chances of each word by listing every sequence of labels."""
    n, k = scores.shape
    out = np.zeros((n, k))
    for code in range(k ** n):
        labels = [code // k ** t % k for t in range(n)]
        weight = np.exp(sum(scores[t, a] for t, a in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        for t, a in enumerate(labels):
            out[t, a] += weight
    return out / out.sum(1, keepdims=True)


def test_forward_backward_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([4, 1, 6, 2]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(13, 3))
    expected = [plain_marginals(part, moves) for part in np.split(scores, np.cumsum(lengths)[:-1])]
    assert np.allclose(language.forward_backward(scores, lengths, moves), np.concatenate(expected))


def test_languages_of_texts_and_of_words_in_mixed_text(spark):
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "de"] * 40)] + [(100 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, lang string")
    field = language.fit_on_documents(docs)
    got = language.identify_languages(docs, field).collect()
    assert len(got) == len(rows) + 1
    assert all(r.lang_pred == rows[r.doc_id][2] and r.score > 0.9 for r in got if r.doc_id < 100)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {100, 101, 102, 103}
    # Fractions and raised digits are no letters; vowel signs belong to their words.
    signs = spark.createDataFrame([(1, "½ ² ³ 12 _")], "doc_id int, text string")
    assert language.identify_languages(signs, field).first().lang_pred == "und"
    assert field.label_words(["हिन्दी cafe\u0301"])[0] == ["हिन्दी", "cafe\u0301"]
    words, texts, chances = field.label_words(["the river with walking der fluss mit gehend"])
    assert [field.languages[x.argmax()] for x in chances[0]] == ["en"] * 4 + ["de"] * 4
    assert language.keep_identified(docs, field).where("doc_id < 104").count() == 81
    nothing = language.fit_on_documents(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("module,fit,score,mark", [
    (toxicity, toxicity.fit_toxicity, toxicity.score_toxicity, " you utter nincompoop "),
    (quality, quality.fit_quality, quality.score_quality, " ### $$$ BUY!! BUY!! ")])
def test_classifiers_on_held_out_texts(spark, module, fit, score, mark):
    label = "toxic" if module is toxicity else "quality"
    bad = lambda i: i % 4 == 0
    rows = [(i, prose() + (mark if bad(i) else " ") + prose()) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, 9) for r in rows + rows[:1]], "doc_id bigint, text string, score int")
    value = lambda i: int(bad(i) == (module is toxicity))
    labels = spark.createDataFrame([(i, value(i)) for i in range(200)] + [(399, None)], f"doc_id bigint, {label} int")
    got = score(docs, fit(docs, labels)).collect()
    assert len(got) == len(rows) + 1 and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if 200 <= r.doc_id < 400]
    assert sum(r.predicted == value(r.doc_id) for r in held_out) / len(held_out) > 0.98
    constant = score(docs, fit(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in constant] == [0.5]


def test_dual_coordinate_descent_reaches_the_least_loss():
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 30, 6)) for _ in range(60)]
    labels = np.array([int(row[0] < 4) for row in rows])
    ratios = rng.normal(size=32) + 2
    x = np.zeros((60, 33))
    for i, row in enumerate(rows):
        x[i, row] = ratios[row] / np.linalg.norm(ratios[row])
    x[:, 32] = 1
    signs = 2 * labels - 1
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()
    weights, bias = linear.dual_coordinate_descent(rows, labels, ratios, passes=500)
    best = np.append(weights, bias)
    assert all(loss(best) <= loss(best + step) + 1e-6 for step in rng.normal(size=(200, 33)) * 0.01)


@needs_vocabularies
def test_byte_pairs_equal_the_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(folder(bpe.VOCABULARY))
    texts = ODD + ["".join(RNG.choice("abcdest' \t\n.,!0é日<|>\xa0\u3000\x1c") for _ in range(RNG.randrange(60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in bpe.encoding_digests(docs, folder(bpe.VOCABULARY)).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())), text


@needs_vocabularies
def test_a_word_of_a_million_letters_is_encoded_like_the_library():
    text = "".join(RNG.choice("abcdestxyz") for _ in range(1_000_000))
    ids, lengths = bpe.BytePairEncoder.from_file(folder(bpe.VOCABULARY)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(folder(bpe.VOCABULARY)).encode(text, add_special_tokens=False).ids
    assert lengths.tolist() == [len(ids)]


@needs_vocabularies
def test_token_files_give_back_every_id_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(folder(tokenstore.VOCABULARY))
    texts = ODD + [prose() for _ in range(50)]
    rows = [(7 * i % 61 - 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + [(None, "left out")]], "doc_id bigint, text string, part string")
    tokenstore.write_token_files(docs.repartition(5), folder(tokenstore.VOCABULARY), str(tmp_path / "ids"))
    got = sorted(map(tuple, tokenstore.read_token_files(spark, str(tmp_path / "ids")).collect()))
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(a, b, c, bytes(d)) for a, b, c, d in got] == expected
    tokenstore.write_token_files(docs.limit(0), folder(tokenstore.VOCABULARY), str(tmp_path / "none"))
    assert tokenstore.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("sizes", [[1], [0, 3, 0], [70000, 1, 200000, 65536, 65535, 2]])
def test_segments_decode_to_their_ids_and_notice_damage(sizes):
    rng = np.random.default_rng(5)
    ids = (rng.exponential(300, sum(sizes)) ** 1.2).astype(np.uint32)
    file = tokenstore.encode_segment(np.arange(len(sizes)), np.array(sizes), ids)
    doc_ids, lengths, back = tokenstore.decode_segment(file)
    assert back.tolist() == ids.tolist() and lengths.tolist() == sizes and len(doc_ids) == len(sizes)
    # Deliberately corrupted: one stored word is changed, with the archive's own checksums made anew.
    parts = dict(np.load(io.BytesIO(file)))
    if len(parts["words"]) > 100:
        parts["words"][50] ^= 1
        damaged = io.BytesIO()
        np.savez(damaged, **parts)
        with pytest.raises((ValueError, IndexError)):
            tokenstore.decode_segment(damaged.getvalue())


def test_training_samples_take_a_repeated_id_once(spark, monkeypatch):
    rows = [(1, f"copy {i:02d}", "en") for i in range(50)] + [(i, f"text {i}", "en") for i in range(2, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i, _, _ in rows], "doc_id bigint, toxic int")
    expected = ["copy 00"] + [f"text {i}" for i in range(2, 8)]
    texts, marks = linear.labelled_sample(docs, labels, "toxic", 7)
    assert texts == expected and marks.tolist() == [1, 0, 1, 0, 1, 0, 1]
    monkeypatch.setattr(language, "fit_language_field", lambda texts, langs: (texts, langs))
    assert language.fit_on_documents(docs, 7) == (expected, ["en"] * 7)
