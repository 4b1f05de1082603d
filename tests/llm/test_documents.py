"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from transitslice.llm import chat_format, masked_lm, packing, piece_codec, quality_knn, quality_rules, simhash, token_counts
from transitslice.llm.byte_bpe import ByteBpe
from transitslice.llm.shared import tokenizer_path

ODD = [None, "", " \n\t", "one", "a b c d e " * 30, "É x\x1cy <|endoftext|> ▁ ok", "line\n" * 12, "word" * 900, "a  b\n c ", "日本語 テキスト 😀"]
SCHEMA = "doc_id long, text string, lang string, fingerprint string, n_words string"


def _texts(n: int = 60) -> list[str]:
    """Made-up prose, and the same with symbols stuck to every word."""
    rng = random.Random(4)
    return [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + ("%%%" if i % 3 == 0 else "")
                     for _ in range(rng.randint(20, 120))) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, repeated rows, and columns whose names clash with results."""
    texts = ODD + _texts()
    rows = [(i, t, "en" if i % 2 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3] + [(None, "no id", None, None, None)], SCHEMA)


def test_rules_measure_like_brute_force_and_keep_good_texts(spark, docs):
    labels = spark.createDataFrame([(i + len(ODD), int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    got = quality_rules.apply_quality_rules(docs, labels, max_false_rejection=0.9)
    assert got.count() == docs.count()
    for r in got.collect():
        text, m = r.text or "", r.quality_rules
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert m.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        if r.doc_id is not None and r.doc_id >= len(ODD):
            assert m.kept == ((r.doc_id - len(ODD)) % 3 > 0)


def test_columns_may_have_any_names(spark):
    """A table with the names that operators use inside passes through them unchanged."""
    names = ["component_id", "fingerprint", "rows", "code", "id", "row", "_steps", "_stratum", "stratum", "good_id", "_code", "words", "v"]
    texts = [(i, t, "en", *(f"{n}{i}" for n in names)) for i, t in enumerate(_texts(12))]
    docs = spark.createDataFrame(texts + texts[:2], ["doc_id", "text", "lang", *names])
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    judged = quality_rules.apply_quality_rules(docs, labels)
    assert sorted(judged.select(*docs.columns).collect()) == sorted(docs.collect())
    assert judged.columns == [*docs.columns, "quality_rules"]
    assert sorted(simhash.one_per_group(docs).collect()) == sorted(docs.distinct().collect())
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == simhash.one_per_group(docs.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb
    rows = spark.createDataFrame([(k, n) for n in (1, 10, 300) for k in (0, 1, 5) if k <= n], "k long, n long")
    for k, n, p in rows.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect():
        assert p == pytest.approx(sum(comb(n, j) * 0.05 ** j * 0.95 ** (n - j) for j in range(k + 1)))


def test_near_duplicates_equal_all_pairs_search(spark, docs):
    base = _texts(4)[1].split()
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, len(base), 3)]
    more = spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(near + near[:2])], SCHEMA)
    got = simhash.near_duplicates(docs.union(more).where("doc_id is not null")).distinct().collect()
    code = {r.doc_id: int(r.fingerprint, 16) for r in got}
    group = {i: i for i in code}
    for _ in code:
        before = dict(group)
        for a in code:
            group[a] = min(group[b] for b in code if (code[a] ^ code[b]).bit_count() <= 2)
        if group == before:
            break
    assert {r.doc_id: r.component_id for r in got} == group
    kept = simhash.one_per_group(docs.union(more)).select("doc_id").collect()
    assert sorted(r[0] for r in kept if r[0] is not None) == sorted(set(group.values()))


def test_texts_are_encoded_whole_with_the_ids_of_the_library(monkeypatch):
    encoder = ByteBpe(tokenizer_path(packing.VOCABULARY))
    for text in [*filter(None, ODD), "it's  we'll\r\n\t x ", " \u00a0 12½!? <|endoftext|> \n end"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids
    asked, ids = [], encoder.ranks.encode_ordinary
    monkeypatch.setattr(encoder.ranks, "encode_ordinary", lambda text: asked.append(text) or ids(text))
    encoder.encode("words that were never seen before")
    assert asked == ["words that were never seen before"]


def test_packing_round_trip(spark, docs):
    path = tokenizer_path(packing.VOCABULARY)
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(once, path, window=64).toPandas()
    for doc in once.collect():
        own = rows[rows.doc_id == doc.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 64
    assert rows.length.sum() > 0.9 * 64 * rows.sequence_id.nunique()
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def _codec_and_library():
    path = tokenizer_path(piece_codec.MODEL)
    return piece_codec.PieceCodec(path), SentencePieceProcessor(model_file=path)


def test_long_units_are_encoded_like_by_the_library():
    codec, library = _codec_and_library()
    rng = random.Random(1)
    # made-up texts without spaces, and long runs of one character
    texts = ["".join(rng.choice(letters) for _ in range(2000)) for letters in ("数据获取一个的是不了在有、。", "ひらがなカタカナ漢字の、", "abcdefghijklmnABC/+", "aab")]
    texts += ["a" * 999, "-" * 700 + "\n" + "=" * 300, " " * 900 + "a", "the\nquick\nbrown" * 50, "\0" * 300, "x\0y \0", "organisation" * 90]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text[:20]
        assert codec.decode(ids) == text


def test_token_counts_and_pieces_equal_the_libraries(docs):
    counter = token_counts.TokenCounter(tokenizer_path(token_counts.VOCABULARY))
    codec, library = _codec_and_library()
    texts = [r.text for r in docs.collect()]
    want = [len(counter.library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert counter.count(pd.Series(texts, dtype=object)) == want
    assert [counter.count_huge(t or "", chunk=50, overlap=4) for t in texts] == want
    for text, ids in zip(texts, codec.encode(texts)):
        plain = np.frombuffer(ids, "<u4").tolist()
        assert plain == (library.encode(text) if text else [])
        assert codec.decode(ids) == (text or "").replace("▁", " ")


def test_classifier_learns_and_scores_everything(spark, docs):
    labels = spark.createDataFrame([(i + len(ODD), int(i % 3 > 0)) for i in range(40)], "doc_id long, quality int")
    model = quality_knn.train_quality_model(docs, labels)
    rows = docs.withColumn("score", quality_knn.quality_score(spark, model, F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in rows) and all(r.score == 0 for r in rows if not (r.text or "").strip())
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id >= len(ODD) + 40]
    assert all((r.score >= 0.3) == ((r.doc_id - len(ODD)) % 3 > 0) for r in unseen)
    assert quality_knn.train_quality_model(docs, labels.limit(0)) is None


def test_likelihood_prefers_what_the_corpus_says(spark):
    rows = [(i, "the cat sat on the mat and the dog ran to the door") for i in range(400)] + [(900, "mat the ran and dog sat door"), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = masked_lm.corpus_vocabulary(docs)
    assert words[0] == "the"
    scored = masked_lm.score_documents(docs, words, masked_lm.train_masked_model(docs, words)).collect()
    mean = {r.doc_id: r.masked_lm.log_probability / max(r.masked_lm.n_words, 1) for r in scored}
    assert mean[0] > mean[900] and mean[901] == 0
    assert mean[0] == pytest.approx(mean[399], abs=1e-4)


def test_every_word_is_learned(spark):
    text = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(i, f"{text} end{i % 16}") for i in range(6000)], "doc_id long, text string").coalesce(1)
    words = masked_lm.corpus_vocabulary(docs)
    net = masked_lm.Network(masked_lm.train_masked_model(docs, words))
    logs = net.log_probability(*masked_lm.windows([masked_lm.WordIds(words).of(text)]))
    assert logs.min() > -2  # about -8.3 without learning


def test_rare_words_have_probabilities_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "WORDS", masked_lm.OTHER_WORDS + 2)  # only "a" and "b" get ids of their own
    ids = masked_lm.WordIds([])
    often, once = next((f"x{i}", f"x{j}") for i in range(99) for j in range(i) if ids[f"x{i}"] == ids[f"x{j}"])
    rows = [(1, "a b " * 20)] * 9 + [(2, f"a {often} b")] * 7 + [(3, f"a {once} b"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = masked_lm.corpus_vocabulary(docs)
    monkeypatch.undo()
    scored = masked_lm.score_documents(docs, words, masked_lm.first_parameters()).collect()
    sums = {(r.doc_id, r.text): r.masked_lm.log_probability for r in scored}
    assert len(scored) == len(rows) and words == ["a", "b"]
    assert sums[2, f"a {often} b"] - sums[3, f"a {once} b"] == pytest.approx(np.log(7), abs=1e-4)


def test_gradients_are_slopes_of_the_loss():
    rng = np.random.default_rng(8)
    net = masked_lm.Network(masked_lm.first_parameters())
    net.p["members"] += rng.standard_normal(net.p["members"].shape).astype(np.float32) * 0.2
    around, target = rng.integers(0, masked_lm.WORDS + 1, (300, 4)), rng.integers(0, masked_lm.WORDS, 300)
    slopes = net.gradients(around, target)
    for name, g in slopes.items():
        step = 0.05 / np.abs(g).max()
        loss = [-masked_lm.Network(net.p | {name: net.p[name] + np.float32(k * step) * g}).log_probability(around, target).mean(dtype=float)
                for k in (1, -1)]
        assert (loss[0] - loss[1]) / (2 * step) == pytest.approx(float((g.astype(float) ** 2).sum()), rel=0.02), name


def test_likelihood_sums_every_word_given_its_neighbours(spark, docs):
    words = masked_lm.corpus_vocabulary(docs)[:50]
    net = masked_lm.Network(masked_lm.first_parameters())
    ids = masked_lm.WordIds(words)
    rows = docs.collect()
    seen = Counter(w for r in rows for w in masked_lm.split_words(r.text))
    together = Counter()
    for w, n in seen.items():
        together[ids[w]] += n
    clash = docs.withColumn("id", F.lit("x")).withColumn("row", F.lit("y")).withColumn("words", F.lit("z"))
    for most in (masked_lm.COUNTED_WORDS, -masked_lm.WORDS + 20):  # counts held by every task, and joined ones
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(masked_lm, "COUNTED_WORDS", most)
            got = masked_lm.score_documents(clash, words, net.p).collect()
        assert len(got) == len(rows)
        for r in got:
            own = masked_lm.split_words(r.text)
            padded = [masked_lm.WORDS] * 2 + [ids[w] for w in own] + [masked_lm.WORDS] * 2
            want = 0.0
            for i, w in enumerate(own):
                sides = np.array([[padded[i], padded[i + 1], padded[i + 3], padded[i + 4]]])
                want += float(net.log_probability(sides, np.array([ids[w]]))[0]) + (0 if w in words else np.log(seen[w] / together[ids[w]]))
            assert (r.masked_lm.n_words, r.id, r.row, r.words) == (len(own), "x", "y", "z")
            assert r.masked_lm.log_probability == pytest.approx(want, abs=2e-3 * max(len(own), 1))
    assert masked_lm.score_documents(docs.limit(0), words, masked_lm.train_masked_model(docs.limit(0), words)).count() == 0


def test_copies_of_many_tasks_are_averaged_in_levels(spark):
    rows = [(t, p, float(t), np.full(3, t * (p + 1.0) * t).tobytes()) for t in range(1, 200) for p in range(2)]
    copies = spark.createDataFrame(rows, "task int, part int, weight double, values binary")
    mean = sum(t * t for t in range(1, 200)) / sum(range(1, 200))
    assert masked_lm.averaged(copies, 200) == pytest.approx([mean] * 3 + [2 * mean] * 3)


def test_speakers_over_cut_transcripts(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["Human", None, "ai", "odd"]), "y" * rng.choice([3, 40, 800])) for i in range(700)]
    rows += [(None, None, None, None), (2, 0, None, "User: hi?"), (2, 1, None, "hello"), (2, 1, None, "hello")]
    lines = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = chat_format.format_chat(lines).orderBy("conv_id", "turn").collect()
    monkeypatch.setattr(chat_format, "RUN_BITS", 4)
    parts = chat_format.format_chat(lines).orderBy("conv_id", "turn").collect()
    assert len(whole) == len(parts) == len(rows)
    assert sum(a.role == b.role for a, b in zip(whole, parts)) >= 0.99 * len(rows)  # ties may fall either way
    first = next(r for r in whole if r.conv_id == 2 and r.turn == 0)
    assert first.role == "user" and first.starts_turn and first.rendered == "<|user|>\nhi?\n"


def test_every_text_comes_back_from_the_canonical_form(spark):
    # made-up lines: headers inside texts, prefixes that are no markers, blanks and line breaks at the ends
    texts = ["Model: T5, what does it cost?", "  two blanks  ", "<|user|>", "a\n<|assistant|>\n\\<|user|>\n", "", None, "\n\n", "x\r", "\\", "<|user|> x"]
    rows = [(c, i, "user" if i % 3 else "assistant", t) for c in (1, 2) for i, t in enumerate(texts[::c])]
    lines = chat_format.format_chat(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for chat in (1, 2):
        own = sorted((r for r in lines if r.conv_id == chat), key=lambda r: r.turn)
        spoken = [(r.role, t or "") for r, t in zip(own, texts[::chat])]
        want = [(role, "\n".join(t for _, t in said)) for role, said in groupby(spoken, lambda x: x[0])]
        assert chat_format.parse_chat("".join(r.rendered for r in own)) == want


def test_best_path_equals_all_paths():
    rng = np.random.default_rng(5)
    for n in range(1, 7):
        moves, emission, seen = np.log(rng.dirichlet(np.ones(3), 4)), np.log(rng.random((9, 3))), rng.integers(0, 9, n)
        score = {p: sum(moves[a, b] + emission[x, b] for a, b, x in zip((chat_format.START, *p), p, seen)) for p in product(range(3), repeat=n)}
        assert tuple(chat_format.best_path([moves + emission[x] for x in seen], chat_format.START, None)) == max(score, key=score.get)
        by_end = chat_format.run_scores(seen, emission, moves)[chat_format.START]
        assert by_end == pytest.approx([max(v for p, v in score.items() if p[-1] == end) for end in range(3)])


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")
